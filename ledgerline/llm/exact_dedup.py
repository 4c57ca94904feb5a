"""Exact deduplication: a Bloom filter of repeated hashes decides which rows have to meet.

First pass: every row sets two cells of a counting filter, taken from the hash
of its text; the cells that were hit more than once become a bitmap. Second
pass: a row whose cells are both in the bitmap may have a copy. Only those
rows are shuffled and compared by their full SHA-256; all others are unique
for certain and pass straight through.

The bitmap has at most ``2**MAX_FILTER_BITS`` bits (64 MiB), so broadcasting it
is safe at any corpus size. Beyond the size it is made for, more rows take the
shuffled path, and the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import attach_groups, fresh_name, read_table, stored, text_or_empty

MIN_FILTER_BITS = 20
MAX_FILTER_BITS = 29
BITS_PER_ROW = 32


def _cells(sha: Column, bits: int) -> list[Column]:
    """The two filter cells of a text, counted from 1."""
    h, mask = F.xxhash64(sha), F.lit((1 << bits) - 1).cast("long")
    return [h.bitwiseAND(mask) + 1, F.shiftrightunsigned(h, 64 - bits) + 1]


def repeated_cells(hashes: DataFrame, sha: str, bits: int) -> DataFrame:
    """The cells hit more than once, as 4 KiB bitmaps: ``bucket``, ``bitmap``."""
    hits = (hashes.select(F.explode(F.array_distinct(F.array(*_cells(F.col(sha), bits)))).alias("cell"))
            .groupBy("cell").count().where("count > 1"))
    return (hits.groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")))


def split_by_filter(rows: DataFrame, sha: str, cells: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have a copy, and those that have none."""
    flag = fresh_name(rows, "_may_repeat")
    marked = rows.withColumn(flag, F.lit(True))
    for i, cell in enumerate(_cells(F.col(sha), bits)):
        bucket, bitmap = fresh_name(rows, f"_bucket{i}"), fresh_name(rows, f"_bitmap{i}")
        at = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(F.col(bitmap), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0
        side = F.broadcast(cells.select(F.col("bucket").alias(bucket), F.col("bitmap").alias(bitmap)))
        marked = (marked.join(side, F.bitmap_bucket_number(cell) == F.col(bucket), "left")
                  .withColumn(flag, F.col(flag) & F.coalesce(is_set, F.lit(False)))
                  .drop(bucket, bitmap))
    return marked.where(F.col(flag)).drop(flag), marked.where(~F.col(flag)).drop(flag)


def _filter_bits(rows: int) -> int:
    return min(MAX_FILTER_BITS, max(MIN_FILTER_BITS, (rows * BITS_PER_ROW).bit_length()))


def _copy_groups(hashes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """For a stored table of ``doc_id``, ``text_sha256``: possible copies, their groups, and unique rows."""
    bits = _filter_bits(hashes.count())
    cells = stored(repeated_cells(hashes, "text_sha256", bits), "repeated-cells")
    maybe, unique = split_by_filter(hashes, "text_sha256", cells, bits)
    groups = (maybe.groupBy("text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return maybe, stored(groups, "copy-groups"), unique


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which document of its equal texts stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Texts are compared byte for byte; a null text counts as empty, and empty
    texts are equal to each other. The largest ``doc_id`` of a group stays. If
    a row is repeated with the same ``doc_id``, each copy counts in
    ``group_size`` and shares the decision. An empty table gives no rows;
    other columns are ignored.
    """
    hashes = stored(docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256")), "text-hashes")
    maybe, groups, unique = _copy_groups(hashes)
    alone = unique.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                          F.lit(True).alias("kept"), "text_sha256")
    grouped = (attach_groups(maybe, groups, "text_sha256", "group_size")
               .select("doc_id", "keep_id", "group_size",
                       F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a document with a larger ``doc_id`` has too.

    Rows that the filter shows to be unique are never shuffled. All columns
    stay as they are, and the rules are those of :func:`mark_copies`.
    """
    hashes = stored(docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256")), "text-hashes")
    bits = _filter_bits(hashes.count())
    cells = stored(repeated_cells(hashes, "text_sha256", bits), "repeated-cells")
    sha = fresh_name(docs, "_text_sha256")
    maybe, unique = split_by_filter(docs.withColumn(sha, F.sha2(text_or_empty(), 256)), sha, cells, bits)
    candidates, _ = split_by_filter(hashes, "text_sha256", cells, bits)
    keepers = (candidates.groupBy(F.col("text_sha256").alias("_sha")).agg(F.max("doc_id").alias("_keep_id")))
    kept = maybe.join(keepers, (maybe[sha] == keepers["_sha"])
                      & maybe["doc_id"].eqNullSafe(keepers["_keep_id"]), "left_semi")
    return unique.unionByName(kept).drop(sha)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all texts of ``documents``, and the document that stays for each."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
