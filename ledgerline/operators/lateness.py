"""How late changes arrive, from one mergeable summary per dataset and arrival day.

A summary holds exact counts and extremes and a quantile sketch, a few kilobytes whatever the
day held. A new day is added without reading earlier records again, and days can be
combined in any order and grouping with the same error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.days import MAX_MILLIS, MIN_MILLIS, utc_day_of_timestamp

# Sketch size. Ranks are right to within about 0.2 %.
SKETCH_SIZE = 2000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
SUMMARY_SCHEMA = "route string, lines bigint, min_ms bigint, max_ms bigint, sketch binary, arrival_day string"


def line_lags(messages: DataFrame) -> DataFrame:
    """``route, arrival_day, lag_ms`` of every archived line with a usable event time; negative if it arrived before its time.

    ``messages`` has one row per kept message, with its ``route``, ``es_ms``, ``kafka_ts`` and number of ``images``.
    """
    usable = messages.where(F.col("es_ms").between(F.lit(MIN_MILLIS), F.lit(MAX_MILLIS)))
    lag = F.unix_millis("kafka_ts") - F.col("es_ms")
    return usable.select("route", utc_day_of_timestamp(F.col("kafka_ts")).alias("arrival_day"),
                         F.explode(F.array_repeat(lag, F.col("images"))).alias("lag_ms"))


def store_summaries(lags: DataFrame, root: str) -> None:
    """Write one summary per dataset and arrival day of ``lags``; a day that is there already is replaced."""
    (lags.groupBy("route", "arrival_day")
     .agg(F.count(F.lit(1)).alias("lines"), F.min("lag_ms").alias("min_ms"), F.max("lag_ms").alias("max_ms"),
          F.expr(f"kll_sketch_agg_bigint(lag_ms, {SKETCH_SIZE})").alias("sketch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(root))


def combined_lateness(summaries: DataFrame) -> DataFrame:
    """``route, lines, min_ms, max_ms, p50_ms, p90_ms, p99_ms`` over all days of ``summaries``."""
    whole = summaries.groupBy("route").agg(
        F.sum("lines").alias("lines"), F.min("min_ms").alias("min_ms"), F.max("max_ms").alias("max_ms"),
        F.expr("kll_merge_agg_bigint(sketch)").alias("sketch"))
    return whole.select(
        "route", "lines", "min_ms", "max_ms",
        *[F.expr(f"kll_sketch_get_quantile_bigint(sketch, {p}D)").alias(name) for name, p in QUANTILES.items()])


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(root)
