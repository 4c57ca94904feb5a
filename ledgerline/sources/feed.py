"""The change feed: records read from a message topic, or a stored copy of it.

A record is ``(kafka_partition, msg_offset, kafka_ts, value)``. Within a
partition the offset grows with arrival, and ``(kafka_partition, msg_offset)``
identifies a record: two stored rows with the same position are copies of one
delivery and count once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = "kafka_partition int, msg_offset bigint, kafka_ts timestamp, value string"
RECORD_KEY = ["kafka_partition", "msg_offset"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A stored feed (Parquet) as a batch DataFrame."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or one file) of stored feed Parquet as a stream; new files are picked up as they land.

    A single file is read by watching its folder for that file name only.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_topic_stream(spark: SparkSession, topic: str, starting_offsets: str = "earliest",
                      options: dict[str, str] | None = None) -> DataFrame:
    """A topic read with the Kafka source, as feed records.

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's JSON form of
    per-partition offsets; ``options`` are passed through unchanged (for
    example ``kafka.bootstrap.servers`` and the ``kafka.sasl.*`` settings).
    The streaming checkpoint, not a consumer group, records progress.
    """
    reader = (spark.readStream.format("kafka")
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def resolve_latest(spark: SparkSession, feed_path: str, marker: str) -> dict[str, int]:
    """Per-partition first offsets for a ``latest`` start, fixed at the first start.

    The first call records, beside the job's checkpoint, one past the highest
    offset of every partition stored so far (one row per partition); later
    calls, after a restart, read the same offsets back.
    """
    from ledgerline.session import path_exists
    if path_exists(spark, marker):
        rows = spark.read.schema("kafka_partition int, first_offset bigint").json(marker).collect()
    else:
        starts = (read_feed(spark, feed_path).groupBy("kafka_partition")
                  .agg((F.max("msg_offset") + 1).alias("first_offset")))
        starts.coalesce(1).write.mode("overwrite").json(marker)
        rows = spark.read.schema("kafka_partition int, first_offset bigint").json(marker).collect()
    return {str(r.kafka_partition): int(r.first_offset) for r in rows}


def start_filter(df: DataFrame, start: str | dict) -> DataFrame:
    """Keep the records at or after a start position, for stored feeds.

    ``start`` is ``earliest``, or a mapping (or its JSON text) from partition
    number to first offset; partitions not named start at their beginning.
    For ``latest``, resolve the offsets first with ``resolve_latest``.
    """
    if start == "earliest":
        return df
    if start == "latest":
        raise ValueError("resolve 'latest' to offsets with resolve_latest first")
    offsets = json.loads(start) if isinstance(start, str) else dict(start)
    if offsets and all(isinstance(v, dict) for v in offsets.values()):
        # Kafka's {"topic": {"0": 12}} form.
        merged = {}
        for v in offsets.values():
            merged.update(v)
        offsets = merged
    cond = F.lit(True)
    for part, first in offsets.items():
        cond = cond & ~((F.col("kafka_partition") == int(part)) & (F.col("msg_offset") < int(first)))
    return df.where(cond)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record position; stored copies of a record are dropped.

    Copies are whole-row copies of one delivery, and every column derived
    here is a function of the record, so on a batch frame grouping on all
    columns removes them: a hash aggregation that combines before its
    shuffle. Call it after projecting to the columns that are needed, so the
    shuffle moves as few bytes as possible. On a stream only the positions
    are kept as state; a live topic never repeats one, so it is only needed
    for stored copies of a feed.
    """
    if df.isStreaming:
        return df.dropDuplicates(RECORD_KEY)
    return df.distinct()
