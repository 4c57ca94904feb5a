"""Tables with named columns, and lateness summaries that can be combined in any grouping."""

from __future__ import annotations

import datetime
import random

from ledgerline.operators import lateness
from ledgerline.operators.routing import RouteRules
from ledgerline.streaming.datasets import DatasetTables
from tests.feed_builders import feed_of, message


def test_columns_only_grow_and_never_shift_values(spark, tmp_folder):
    rules = RouteRules.from_rows([(1, "t_cases", "cases")])
    tables = DatasetTables(spark, tmp_folder)
    steps = [[message(data=[{"id": "1", "b": "x"}]), message(data=[{"other": "y"}], table="t_x")],
             [message(data=[{"a": "new", "id": "2", "type": "own"}, {"id": "3", "ID": " ", "b": None}])],
             [message(data=[{"id": "4", "n": 5, "deep": {"k": [1]}}])]]
    for batch, values in enumerate(steps):
        for _ in range(2):  # a batch that arrives again changes nothing
            tables.append(feed_of(spark, values, first_offset=10 * batch), rules, batch)
    cases = tables.table("cases")
    assert cases.columns == ["partition_date", "op_es", "op_type", "op_table_name", "b", "id", "ID", "a", "type", "deep", "n"]
    assert {tuple(r)[4:] for r in cases.collect()} == {
        ("x", "1", None, None, None, None, None), (None, "2", None, "new", "own", None, None),
        (None, "3", " ", None, None, None, None), (None, "4", None, None, None, '{"k":[1]}', "5")}
    assert {tuple(r) for r in tables.fill_report().where("route = 'cases'").collect()} == {
        ("cases", c, 4, n) for c, n in (("b", 1), ("id", 4), ("ID", 1), ("a", 1), ("type", 1), ("deep", 1), ("n", 1))}
    assert [tuple(r)[4:] for r in tables.table("unknow").collect()] == [("y",)]


def test_combined_days_keep_the_error_of_the_quantiles(spark, tmp_folder):
    rng, start = random.Random(2), datetime.datetime(2026, 3, 1)
    arrivals = [start + datetime.timedelta(minutes=rng.randrange(20_000)) for _ in range(6000)]
    lags = [int(rng.paretovariate(1) * 1000) - 1500 for _ in arrivals]
    rows = [("r", t, int(t.replace(tzinfo=datetime.UTC).timestamp() * 1000) - lag, 2) for t, lag in zip(arrivals, lags, strict=True)]
    facts = spark.createDataFrame([*rows, ("r", start, None, 1), ("none", start, 10 ** 17, 1)], "route string, kafka_ts timestamp, es_ms long, images int")
    early, late = (lateness.line_lags(facts.where(c)) for c in ("kafka_ts < '2026-03-08'", "kafka_ts >= '2026-03-08'"))
    for part in (early, late, late):  # a day that is added again replaces itself
        lateness.store_summaries(part, tmp_folder)
    [got] = lateness.combined_lateness(lateness.read_summaries(spark, tmp_folder)).collect()
    assert (got.route, got.lines, got.min_ms, got.max_ms) == ("r", 12_000, min(lags), max(lags))
    for name, p in lateness.QUANTILES.items():
        assert sum(x < got[name] for x in lags) <= (p + 0.005) * len(lags)
        assert sum(x <= got[name] for x in lags) >= (p - 0.005) * len(lags)
