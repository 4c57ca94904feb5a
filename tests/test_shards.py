"""Shard families: no limit on their number, and keys quoted as each database expects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import common, feed, tables


def test_union_keeps_every_shard(spark, small_tables, tmp_folder):
    rows = common.relations(spark, small_tables).limit(3).withColumn("source_table", F.lit("t_patents_relations_new_16"))
    rows.write.parquet(f"{tmp_folder}/relation_snapshot.parquet")
    assert [r["shard"] for r in tables.union_shards_job(spark, tmp_folder).collect()] == [16, 16, 16]


def test_line_jobs_agree_with_each_other(spark, small_tables):
    """Images, cleaned values, flagged and brace-free lines all describe the same changed rows."""
    key = ["kafka_partition", "msg_offset", "pos"]
    images = feed.flatten_row_images(spark, small_tables).select(*key, "type", "image")
    lines = feed.encode_change_lines(spark, small_tables).withColumnRenamed("line", "plain")
    flagged = feed.delete_flag(spark, small_tables).withColumnRenamed("line", "flagged")
    bare = feed.strip_braces_job(spark, small_tables).withColumnRenamed("line", "bare")
    rows = images.join(lines, key).join(flagged, key).join(bare, key).collect()
    assert len(rows) == images.count() == lines.count() > 0
    for r in rows:
        es, _, rest = r["plain"].split("|", 2)
        assert r["flagged"] == f"{es}|{int(r['type'] == 'DELETE')}|{rest}"
        assert r["bare"] == r["plain"].replace("{", "").replace("}", "")
    cleaned = feed.scrub_control_chars_job(spark, small_tables)
    assert cleaned.where(F.col("value").rlike("[\t\n\r]")).isEmpty()
    assert cleaned.count() == sum(len(r["image"]) for r in rows)
