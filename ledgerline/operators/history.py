"""The history of every search document: what the index held at the end of each day.

The index has one state per day. Each version of a patent or relation row is current over a span of
states, and a document shows the highest row among those current at the time. Instead of comparing
spans with each other, every span is cut into aligned blocks of 1, 2, 4, ... states. The highest
row of a block is a plain aggregate, which also holds for a key with very many rows, and leaves
at most two blocks per state and key. The row shown in a state is the highest of the blocks around it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.changelog import DELETE_OP, ROW_KEY, VERSION, version_struct
from ledgerline.schemas import JOIN_KEY, PATENT_COLUMNS, column_names, document_columns


def version_spans(log: DataFrame, end: int) -> DataFrame:
    """Live versions of a changelog with the states in which they are current: from ``since`` to before ``until``.

    ``log`` has the ``state`` in which each change first shows. A row shows its highest version so
    far, so a change that arrives after a later one never shows.
    """
    values = [c for c in log.columns if c not in (*ROW_KEY, "state")]
    daily = (log.groupBy(*ROW_KEY, "state").agg(F.max_by(F.struct(*values), version_struct()).alias("v"))
             .select(*ROW_KEY, F.col("state").alias("since"), "v.*"))
    order = Window.partitionBy(*ROW_KEY).orderBy("since")
    highest = F.max(version_struct()).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (daily.withColumn("_highest", highest).where(F.col("_highest").isNull() | (version_struct() > F.col("_highest")))
            .withColumn("until", F.coalesce(F.lead("since").over(order), F.lit(end))).drop("_highest")
            .where(~F.col("op").eqNullSafe(DELETE_OP)))


def _blocks(end: int) -> Column:
    """The aligned blocks that make up the span from ``since`` to ``until``, as ``start`` and ``size``."""
    blocks, size = [], 1
    while size <= end:
        first, last = F.ceil(F.col("since") / size).cast("int"), F.floor(F.col("until") / size).cast("int")
        for odd, at in ((first, first), (last, last - 1)):
            blocks.append(F.when((first < last) & (odd % 2 == 1), F.struct((at * size).alias("start"), F.lit(size).alias("size"))))
        size *= 2
    return F.array_compact(F.array(*blocks))


def _highest_by_key(spans: DataFrame, end: int, shown: Column, name: str) -> DataFrame:
    """Per key the blocks of states with the highest row in each."""
    rows = spans.where(F.col(JOIN_KEY).isNotNull()).select(
        F.col(JOIN_KEY).alias("_key"), F.struct(version_struct().alias("version"), *ROW_KEY, shown).alias("top"),
        F.explode(_blocks(end)).alias("block"))
    return (rows.groupBy("_key", "block").agg(F.max("top").alias("top"))
            .groupBy("_key").agg(F.collect_list(F.struct("block.start", (F.col("block.start") + F.col("block.size")).alias("stop"), "top")).alias(name)))


def _shown(blocks: str, state: Column) -> Column:
    around = F.filter(blocks, lambda b: (b["start"] <= state) & (state < b["stop"]))
    return F.array_max(F.transform(around, lambda b: b["top"]))


def document_history(patents: DataFrame, relations: DataFrame, first_day: datetime.date | None, last_state: int) -> DataFrame:
    """Every document with the days between which the index held it: the 48 fields, ``valid_from``, ``valid_to``.

    ``patents`` and ``relations`` are changelogs with a ``state``: 0 for snapshots, 1 for changes of
    ``first_day``, and so on up to ``last_state``. ``valid_from`` is null for documents of the
    snapshots and ``valid_to`` for current ones.
    """
    end = 1 << last_state.bit_length()
    versions = version_spans(patents, end)
    holders = version_spans(relations.select(*ROW_KEY, *VERSION, "op", "state", JOIN_KEY, "eid"), end)
    keys = (_highest_by_key(versions, end, F.col("since"), "patents")
            .join(_highest_by_key(holders, end, F.col("eid"), "holders"), "_key", "left"))
    edges = F.concat(*[F.flatten(F.transform(F.coalesce(side, F.array()), lambda b: F.array(b["start"], b["stop"])))
                       for side in (F.col("patents"), F.col("holders"))])
    states = (keys.withColumn("_state", F.explode(F.array_distinct(edges))).where(F.col("_state") <= last_state)
              .select("_key", "_state", _shown("patents", F.col("_state")).alias("p"), _shown("holders", F.col("_state"))["eid"].alias("eid"))
              .select("_key", "_state", "eid", *[F.col(f"p.{c}").alias(f"_{c}") for c in (*ROW_KEY, "since")]))
    columns = column_names(PATENT_COLUMNS)
    rows = versions.select(F.col("source_table").alias("_source_table"), F.col("id").alias("_id"), F.col("since").alias("_since"), *columns)
    order = Window.partitionBy("_key").orderBy("_state")
    document = F.when(F.col("_id").isNotNull(), F.struct(*column_names(document_columns())))
    runs = (states.join(rows, ["_source_table", "_id", "_since"], "left").select("_key", "_state", document.alias("doc"))
            .withColumn("_same", F.col("doc").eqNullSafe(F.lag("doc").over(order))).where(~F.col("_same") | (F.col("_state") == 0))
            .withColumn("_next", F.lead("_state").over(order)).where("doc IS NOT NULL"))

    def day(state: str) -> Column:
        return F.when(F.col(state) > 0, F.date_add(F.lit(first_day).cast("date"), F.col(state) - 1))

    return runs.select("doc.*", day("_state").alias("valid_from"), day("_next").alias("valid_to"))


def documents_as_of(history: DataFrame, day: datetime.date) -> DataFrame:
    """The whole index as it was at the end of ``day``."""
    held = F.coalesce(F.col("valid_from") <= F.lit(day), F.lit(True)) & F.coalesce(F.col("valid_to") > F.lit(day), F.lit(True))
    return history.where(held).drop("valid_from", "valid_to")
