"""Small hand-made change feeds for tests.

All messages built here are made up for the tests; they only follow the
envelope layout of the captured feed.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.feed import FEED_SCHEMA

BASE = {"data": [{"z": "1", "a": "x"}], "es": 1609459199999, "isDdl": False,
        "table": "t_cases", "type": "INSERT"}

ARRIVAL = datetime.datetime(2021, 1, 2, 0, 0, 0)


def message(**changes) -> str:
    msg = dict(BASE)
    for k, v in changes.items():
        if v is _ABSENT:
            msg.pop(k, None)
        else:
            msg[k] = v
    return json.dumps(msg, ensure_ascii=False, separators=(",", ":"))


class _Absent:
    pass


_ABSENT = _Absent()
ABSENT = _ABSENT


def feed_of(spark: SparkSession, values: list[str | None], partition: int = 0,
            first_offset: int = 0) -> DataFrame:
    rows = [(partition, first_offset + i, ARRIVAL, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)
