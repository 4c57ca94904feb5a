"""Comparing Spark results with reference rows as multisets."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

TABLES = ["change_messages", "route_rules", "patent_snapshot", "relation_snapshot"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return int(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, ref_rows, limit: int = 5) -> tuple[int, int, list]:
    got = multiset(spark_df.collect())
    exp = multiset(ref_rows)
    extra = got - exp
    missing = exp - got
    sample = list(extra.items())[:limit] + list(missing.items())[:limit]
    return sum(extra.values()), sum(missing.values()), sample
