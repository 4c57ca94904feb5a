"""The patent-to-company left join and the keyed search documents built from it.

The join key ``request_num_standard`` is declared but not enforced on either
side, so the join can fan out. Two shapes are offered:

* ``left_enrich_join`` keeps every matching pair (n matches give n rows);
* ``documents`` keeps one document per key: the highest live patent row and
  the ``eid`` of the highest live relation. It reduces each side to one row
  per key *before* joining (an aggregation that runs partially before the
  shuffle), so a key held by millions of relations never fans out and never
  lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changelog import order_struct
from ledgerline.operators.joins import DEFAULT_HOT_ROWS, balanced_left_join
from ledgerline.schemas import JOIN_KEY, PATENT_COLUMNS, column_names, document_columns


def left_enrich_join(patents: DataFrame, relations: DataFrame, key: str = JOIN_KEY,
                     hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every (patent row, matching relation row) pair; unmatched patents once with nulls.

    Keys compare as exact text and a null key never matches. Only the
    relation columns the result needs are read from the right side. Keys
    with more than ``hot_rows`` relations are spread over many tasks (see
    ``joins.balanced_left_join``).
    """
    right = relations.select(F.col(key).alias("_rkey"), F.col("source_table").alias("r_source_table"),
                             F.col("id").alias("r_id"), "eid")
    left = patents.select(F.col("source_table").alias("p_source_table"), F.col("id").alias("p_id"), key)
    return (balanced_left_join(left, right, key, "_rkey", hot_rows)
            .select("p_source_table", "p_id", key, "r_source_table", "r_id", "eid"))


def project_documents(patents: DataFrame, relations: DataFrame, key: str = JOIN_KEY,
                      hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each joined row shaped as a 48-field document (fan-out kept)."""
    right = relations.select(F.col(key).alias("_rkey"), F.col("eid").alias("_eid"), "source_table", "id") \
        .select("_rkey", "_eid", F.col("source_table").alias("_rst"), F.col("id").alias("_rid"))
    joined = balanced_left_join(patents, right, key, "_rkey", hot_rows)
    return joined.select(F.col("_eid").alias("eid"), *column_names(PATENT_COLUMNS))


def best_patent_per_key(patents: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """The highest live patent row per non-null key (version, source table, id)."""
    cols = column_names(PATENT_COLUMNS)
    best = (patents.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c).alias(c) for c in cols if c != key]), order_struct()).alias("_p"),
                 F.count(F.lit(1)).alias("patent_rows")))
    return best.select(key, *[F.col(f"_p.{c}").alias(c) for c in cols if c != key], "patent_rows")


def best_relation_per_key(relations: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """The ``eid`` of the highest live relation per non-null key."""
    return (relations.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.col("eid"), order_struct()).alias("eid"),
                 F.count(F.lit(1)).alias("relation_rows")))


def documents(patents: DataFrame, relations: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """One search document per non-null key of live patents: ``eid`` then the 47 patent columns."""
    p = best_patent_per_key(patents, key)
    r = best_relation_per_key(relations, key).select(F.col(key).alias("_rkey"), "eid")
    doc = p.join(r, p[key] == r["_rkey"], "left")
    return doc.select(*column_names(document_columns()))


def holdings(patents: DataFrame, relations: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """``eid, status``: one row per document and company that has a live relation to it.

    Several relations of a company to one document count once. The status is the document's.
    """
    status = (patents.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_pkey"))
              .agg(F.max_by("status", order_struct()).alias("status")))
    held = relations.where(F.col(key).isNotNull() & F.col("eid").isNotNull()).select(key, "eid").distinct()
    return held.join(status, held[key] == status["_pkey"]).select("eid", "status")


def summed_changes(changes: DataFrame) -> DataFrame:
    """Signed ``change`` added up per company and status; groups that come to zero disappear."""
    return (changes.groupBy("eid", "status").agg(F.sum("change").alias("change"))
            .where(F.col("change") != 0))


def outdated_copies(relations: DataFrame, docs: DataFrame, columns: list[str], key: str = JOIN_KEY) -> DataFrame:
    """Relations whose copied ``columns`` differ from the document of their key.

    One row per relation and differing column: ``source_table, id, column_name, copied_value,
    current_value``. Null equals only null.
    """
    current = docs.select(F.col(key).alias("_dkey"), *[F.col(c).alias(f"_d_{c}") for c in columns])
    copied = relations.where(F.col(key).isNotNull()).select("source_table", "id", key, *columns)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("copied_value"), F.col(f"_d_{c}").alias("current_value"))
                      for c in columns])
    differing = F.filter(cells, lambda x: ~x["copied_value"].eqNullSafe(x["current_value"]))
    return (copied.join(current, F.col(key) == F.col("_dkey"))
            .select("source_table", "id", F.explode(differing).alias("x")).select("source_table", "id", "x.*"))


def with_versions(df: DataFrame) -> DataFrame:
    """Give snapshot-only rows the snapshot version (phase 0) so ordering applies to them."""
    out = df
    for c, v in (("phase", F.lit(0)), ("msg_offset", F.lit(None).cast("bigint")),
                 ("pos", F.lit(None).cast("int"))):
        if c not in out.columns:
            out = out.withColumn(c, v)
    return out


def document_json(docs: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """``(doc_key, body)``: the document as a JSON object of all 48 fields, nulls kept."""
    cols = column_names(document_columns())
    body = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return docs.select(F.col(key).alias("doc_key"), body.alias("body"))


def document_changes(before: DataFrame, after: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Index actions that turn ``before`` into ``after``: insert, delete or update per key."""
    cols = column_names(document_columns())
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("b"))
    a = after.select(F.col(key).alias("_k"), F.struct(*cols).alias("a"))
    j = b.join(a, "_k", "full_outer")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    action = (F.when(F.col("b").isNull(), F.lit("insert"))
              .when(F.col("a").isNull(), F.lit("delete"))
              .when(differs, F.lit("update")))
    return j.select(F.col("_k").alias(key), action.alias("action")).where(F.col("action").isNotNull())


def orphan_relations(patents: DataFrame, relations: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Live relations whose non-null key matches no live patent."""
    keys = patents.where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct()
    rel = relations.where(F.col(key).isNotNull())
    return (rel.join(keys, rel[key] == keys["_k"], "left_anti")
            .select("source_table", "id", key, "eid"))


def conflicting_keys(patents: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Keys held by two or more live patent rows, with the row the index keeps."""
    agg = (patents.where(F.col(key).isNotNull())
           .groupBy(key)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.max_by(F.struct("source_table", "id"), order_struct()).alias("_kept")))
    return agg.where(F.col("rows") > 1).select(
        key, F.col("rows").cast("bigint"), F.col("_kept.source_table").alias("kept_source_table"),
        F.col("_kept.id").alias("kept_id"))


def key_rejects(patents: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Live patent rows with a null key (an empty key is still a key)."""
    return patents.where(F.col(key).isNull()).select("source_table", "id")


def join_fanout(patents: DataFrame, relations: DataFrame, key: str = JOIN_KEY) -> DataFrame:
    """Per key of live patents: patent rows, relation rows and the rows the left join gives."""
    p = patents.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("patents"))
    r = (relations.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_rkey"))
         .agg(F.count(F.lit(1)).alias("relations")))
    j = p.join(r, p[key] == r["_rkey"], "left")
    rel = F.coalesce(F.col("relations"), F.lit(0))
    return j.select(key, F.col("patents").cast("bigint"), rel.cast("bigint").alias("relations"),
                    (F.col("patents") * F.greatest(rel, F.lit(1))).cast("bigint").alias("joined_rows"))
