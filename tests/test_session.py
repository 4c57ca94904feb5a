"""Session helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.session import keep_result


def test_a_small_result_is_kept_in_few_partitions(spark):
    setting, shuffle = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", spark.conf.get("spark.sql.shuffle.partitions")
    before = spark.conf.get(setting)
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        kept = keep_result(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
        assert kept.count() == 100
        assert kept.rdd.getNumPartitions() < 150 and spark.conf.get(setting) == before
        kept.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
