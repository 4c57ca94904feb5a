"""Typed changelogs of captured tables and their current state.

A captured table is presented as a changelog: every snapshot row as a
version of phase 0, then every feed image of the table as a version of
phase 1 ordered by ``(msg_offset, pos)``. The current state keeps, per row
key, the highest version and drops the row when that version is a delete.

The reduction is an aggregation (``max_by`` over the version) rather than a
sort of the whole log: it runs partially before the shuffle, so a row key
with many versions costs one buffered row per task, not a sort of all of
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_KEY = ["source_table", "id"]
VERSION = ["phase", "msg_offset", "pos"]
SNAPSHOT_OP = "snapshot"
DELETE_OP = "DELETE"


def typed_image_columns(image: Column, columns: list[tuple[str, str]]) -> list[Column]:
    """The image's value for each column, cast to the column's type (bad numbers become null)."""
    out = []
    for name, typ in columns:
        v = F.try_element_at(image, F.lit(name))
        out.append((v.try_cast(typ) if typ != "string" else v).alias(name))
    return out


def feed_changes(images: DataFrame, table_pattern: str, columns: list[tuple[str, str]],
                 distinct: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Changelog rows (phase 1) from row images of tables whose name fully matches a pattern.

    Images without an integer ``id`` are dropped. ``distinct`` removes stored
    copies of a record, after the filter so that only the family's changes
    are shuffled. ``keep`` names further columns of ``images`` to carry along.
    """
    rows = images.where(F.col("table_name").rlike(r"\A(?:" + table_pattern + r")\z")).select(
        F.col("kafka_partition"),
        F.col("table_name").alias("source_table"),
        F.lit(1).alias("phase"),
        F.col("msg_offset"),
        F.col("pos").cast("int").alias("pos"),
        F.col("type").alias("op"),
        *keep,
        *typed_image_columns(F.col("image"), columns),
    ).where(F.col("id").isNotNull())
    if distinct:
        rows = rows.distinct()
    return rows.drop("kafka_partition")


def snapshot_changes(snapshot: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Snapshot rows as changelog rows of phase 0."""
    return snapshot.select(
        F.col("source_table"), F.lit(0).alias("phase"),
        F.lit(None).cast("bigint").alias("msg_offset"), F.lit(None).cast("int").alias("pos"),
        F.lit(SNAPSHOT_OP).alias("op"),
        *[F.col(name).cast(typ).alias(name) for name, typ in columns])


def changelog(snapshot: DataFrame, images: DataFrame, table_pattern: str,
              columns: list[tuple[str, str]], distinct: bool = False) -> DataFrame:
    """Snapshot rows first, then every feed change of the family, as one typed log."""
    return snapshot_changes(snapshot, columns).unionByName(
        feed_changes(images, table_pattern, columns, distinct))


def version_history(log: DataFrame, columns: list[str], at: str) -> DataFrame:
    """Every version that a row went through, with the time span in which it held.

    ``log`` is a changelog whose ``columns`` are the row's values and whose ``at`` is a
    change's time. A change that alters no value opens no version; a deletion ends the
    open one. Adds ``version_no`` (from 1, also across deletions), ``valid_from``,
    ``valid_to`` and ``is_current``. One sort by row and version serves every step, and
    it spills to disk for a row with very many changes.
    """
    order = Window.partitionBy(*ROW_KEY).orderBy(*VERSION)
    values, deleted = F.struct(*columns), F.col("op").eqNullSafe(DELETE_OP)
    steps = (log.withColumn("_deleted", deleted)
             .withColumn("_was_absent", F.lag(deleted, 1, True).over(order))
             .withColumn("_same", values.eqNullSafe(F.lag(values).over(order)))
             .where(F.when(F.col("_deleted"), ~F.col("_was_absent")).otherwise(F.col("_was_absent") | ~F.col("_same"))))
    spans = (steps.withColumn("version_no", F.sum((~F.col("_deleted")).cast("int")).over(order).cast("int"))
             .withColumn("valid_from", F.col(at))
             .withColumn("valid_to", F.lead(at).over(order))
             .withColumn("is_current", F.lead(F.lit(True)).over(order).isNull()))
    return spans.where(~F.col("_deleted")).drop("_deleted", "_was_absent", "_same")


def version_struct() -> Column:
    return F.struct(*[F.col(c) for c in VERSION])


def latest_versions(log: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """The highest version of each row key, deletes included."""
    payload = [c for c in log.columns if c not in key]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), version_struct()).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in payload])


def current_state(log: DataFrame, key: list[str] = ROW_KEY) -> DataFrame:
    """Live rows: the latest version of each row key, unless it is a delete."""
    return latest_versions(log, key).where(F.col("op").isNull() | (F.col("op") != DELETE_OP))


def order_struct() -> Column:
    """Row order used to pick one row per business key: version, then source table, then id."""
    return F.struct(version_struct(), F.col("source_table"), F.col("id"))
