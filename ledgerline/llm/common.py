"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import scratch_path, table_path

MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 1_000
# Bits of the filter that is sent to every task: 16 MB at most.
FILTER_BITS = 1 << 27


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation, and gives the
    optimizer the table's true size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def likely_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is in ``wanted``, and few others, without shuffling any row.

    The wanted keys are marked in a bitmap of bounded size that every task gets. Keys that
    share a bit let other rows pass, so an ordinary join must follow; it shuffles what is left.
    """
    bit, block, marks = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1, fresh_name(rows, "block"), fresh_name(rows, "marks")
    place = F.bitmap_bit_position(bit)
    # Bits are shuffled, not the half-filled bitmaps of every task.
    bits = wanted.select(F.bitmap_bucket_number(bit).alias(block), place.alias("place")).repartition(block)
    bitmap = bits.groupBy(block).agg(F.bitmap_construct_agg("place").alias(marks))
    byte = F.conv(F.hex(F.substring(marks, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return (rows.withColumn(block, F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), block)
            .where(marked).select(*rows.columns))


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which holds one row per ``key`` and its row count ``size``.

    A group above 1/10,000 of all rows counts as hot. There can be at most
    10,000 of those, so they are broadcast and their rows stay where they are;
    all other rows take an ordinary join, in which no key is large. ``groups``
    is read several times, so pass a stored table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    limit = max(MIN_HOT_ROWS, total // MAX_HOT_KEYS)
    if groups.where(F.col(size) > limit).isEmpty():
        return rows.join(groups, key)
    hot = F.broadcast(groups.where(F.col(size) > limit))
    cold = groups.where(F.col(size) <= limit)
    return (rows.join(hot, key)
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key)))
