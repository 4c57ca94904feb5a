"""Archive upkeep: file caps, compaction, one-day rebuilds, strict mode, start positions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import archive as arc
from ledgerline.plans import common, feed
from ledgerline.sources.feed import distinct_records
from tests.feed_builders import feed_of, message


def test_strict_mode_raises(spark, tables):
    with pytest.raises(arc.RejectedRecordError):
        feed.rejected_messages(spark, tables, strict=True)


def test_every_record_has_exactly_one_fate(spark, tables):
    dec = arc.decoded_records(distinct_records(common.feed(spark, tables)))
    assert dec.where(F.col("status").isNull()).count() == 0
    total = distinct_records(common.feed(spark, tables)).count()
    assert dec.count() == total
    assert dec.groupBy("status").count().agg(F.sum("count")).first()[0] == total


def test_archive_options(spark, tables):
    # Made-up messages: a deletion with braces in a value, and one that cannot be archived.
    rules = common.rules(spark, tables)
    good = message(type="DELETE", data=[{"id": "1", "note": "{x}"}])
    line = arc.archive_output(feed_of(spark, [good]), rules, delete_flag=True, braces=True).first()["line"]
    assert line.split("|")[1] == "1" and line.endswith("|1|x")
    with pytest.raises(Exception, match="rejected: not_json"):
        arc.archive_output(feed_of(spark, [good, "not json"]), rules, strict=True).collect()
