"""Jobs over the captured shard families: scans, changelogs and current state."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import archive as arc
from ledgerline.operators import changelog as cl
from ledgerline.plans import common
from ledgerline.schemas import (PATENT_COLUMNS, PATENT_TABLE_PATTERN, RELATION_COLUMNS,
                                RELATION_TABLE_PATTERN, column_names)
from ledgerline.sources.shards import shard_number


def sharded_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All patent shards under one schema, each row tagged with its shard number."""
    p = common.patents(spark, tables_dir)
    return p.select(shard_number(F.col("source_table")).alias("shard"), *column_names(PATENT_COLUMNS),
                    "source_table")


def union_shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All relation shards as one view with an explicit column list, read in a single scan."""
    cols = column_names(RELATION_COLUMNS) + ["source_table"]
    view = common.relations(spark, tables_dir).select(*cols)
    view.createOrReplaceTempView("patent_relations")
    return view.select(shard_number(F.col("source_table")).alias("shard"), *cols)


def feed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row images of the kept feed messages, stored copies included.

    Copies of a record carry the same versions, so reducing to the latest
    version per row gives the same result with or without them; jobs that
    list changes remove copies after filtering to the rows they need, which
    shuffles far less than removing them from the raw feed.
    """
    return arc.row_images(common.feed(spark, tables_dir))


def patent_changelog(spark: SparkSession, tables_dir: str, images: DataFrame | None = None) -> DataFrame:
    images = feed_images(spark, tables_dir) if images is None else images
    return cl.changelog(common.patents(spark, tables_dir), images, PATENT_TABLE_PATTERN, PATENT_COLUMNS)


def relation_changelog(spark: SparkSession, tables_dir: str, images: DataFrame | None = None) -> DataFrame:
    images = feed_images(spark, tables_dir) if images is None else images
    return cl.changelog(common.relations(spark, tables_dir), images, RELATION_TABLE_PATTERN, RELATION_COLUMNS)


def cdc_table_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patent family as a typed changelog: snapshot rows, then every feed change."""
    log = cl.changelog(common.patents(spark, tables_dir), feed_images(spark, tables_dir),
                       PATENT_TABLE_PATTERN, PATENT_COLUMNS, distinct=True)
    rest = [c for c in column_names(PATENT_COLUMNS) if c != "id"]
    return log.select("source_table", "id", "phase", "msg_offset", "pos", "op", *rest)


def patent_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of all patent shards after the feed."""
    live = cl.current_state(patent_changelog(spark, tables_dir))
    return live.select(*column_names(PATENT_COLUMNS), "source_table")


def patent_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every patent row, with the event times between which it held."""
    columns = column_names(PATENT_COLUMNS)
    changes = cl.feed_changes(feed_images(spark, tables_dir), PATENT_TABLE_PATTERN, PATENT_COLUMNS,
                              distinct=True, keep=("es_ms",))
    log = cl.snapshot_changes(common.patents(spark, tables_dir), PATENT_COLUMNS) \
        .unionByName(changes, allowMissingColumns=True)
    return cl.version_history(log, columns, "es_ms").select(
        "source_table", "id", "version_no", "valid_from", "valid_to", "is_current", *[c for c in columns if c != "id"])


def relation_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of all relation shards after the feed."""
    live = cl.current_state(relation_changelog(spark, tables_dir))
    return live.select(*column_names(RELATION_COLUMNS), "source_table")


def live_states(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Live patent and relation rows (with their versions) after the feed."""
    images = feed_images(spark, tables_dir)
    return (cl.current_state(patent_changelog(spark, tables_dir, images)),
            cl.current_state(relation_changelog(spark, tables_dir, images)))


def changelog_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest image per (table, row id) across every captured table; deletes remove the row."""
    images = feed_images(spark, tables_dir)
    log = images.select(
        "table_name", F.try_element_at(F.col("image"), F.lit("id")).alias("id"),
        F.lit(1).alias("phase"), "msg_offset", "pos", F.col("type").alias("op"), "image")
    log = log.where(F.col("table_name").isNotNull() & F.col("id").isNotNull())
    live = cl.current_state(log, key=["table_name", "id"])
    return live.select("table_name", "id", "image", "msg_offset", "pos")


def join_key_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed updates that change a patent's or relation's application number."""
    images = arc.row_images(common.feed(spark, tables_dir), with_old=True)
    pattern = r"\A(?:" + PATENT_TABLE_PATTERN + "|" + RELATION_TABLE_PATTERN + r")\z"
    upd = images.where((F.col("type") == "UPDATE") & F.col("table_name").rlike(pattern))
    old = F.try_element_at(F.from_json(F.col("old"), "array<map<string,string>>"),
                           (F.col("pos") + 1).cast("int"))
    moves = (upd.withColumn("_old", old)
             .where(F.map_contains_key(F.col("_old"), F.lit("request_num_standard")))
             .select("kafka_partition", F.col("table_name").alias("source_table"),
                     F.try_element_at(F.col("image"), F.lit("id")).try_cast("bigint").alias("id"),
                     F.try_element_at(F.col("_old"), F.lit("request_num_standard")).alias("old_key"),
                     F.try_element_at(F.col("image"), F.lit("request_num_standard")).alias("new_key"),
                     "msg_offset", "pos"))
    return moves.distinct().drop("kafka_partition")


# Reference queries (DuckDB) over the stored tables, for checking the jobs above.
def _family_ctes(prefix: str, snapshot: str, pattern: str, columns) -> str:
    typed = ", ".join(
        (f"TRY_CAST(image->>'{c}' AS BIGINT) AS {c}" if t == "bigint" else f"image->>'{c}' AS {c}")
        for c, t in columns)
    names = ", ".join(c for c, _ in columns)
    return f""",
{prefix}chg AS (
    SELECT table_name AS source_table, 1 AS phase, msg_offset, pos, type AS op, {typed}
    FROM img WHERE regexp_full_match(table_name, '{pattern}')
),
{prefix}log AS (
    SELECT source_table, 0 AS phase, CAST(NULL AS BIGINT) AS msg_offset, CAST(NULL AS INTEGER) AS pos,
        'snapshot' AS op, {names}
    FROM {snapshot}
    UNION ALL
    SELECT source_table, phase, msg_offset, pos, op, {names} FROM {prefix}chg WHERE id IS NOT NULL
),
{prefix}live AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_table, id
            ORDER BY phase DESC, msg_offset DESC NULLS LAST, pos DESC NULLS LAST) AS rn
        FROM {prefix}log)
    WHERE rn = 1 AND op IS DISTINCT FROM 'DELETE'
)"""


LIVE_CTES = (common.FEED_CTES.rstrip()
             + _family_ctes("p", "patent_snapshot", PATENT_TABLE_PATTERN, PATENT_COLUMNS)
             + _family_ctes("r", "relation_snapshot", RELATION_TABLE_PATTERN, RELATION_COLUMNS) + "\n")



def _cdc_sql() -> str:
    rest = ", ".join(c for c, _ in PATENT_COLUMNS if c != "id")
    return LIVE_CTES + f"""
SELECT source_table, id, phase, msg_offset, pos, op, {rest} FROM plog
"""


CDC_TABLE_SOURCE_SQL = _cdc_sql()


def _history_sql() -> str:
    names = column_names(PATENT_COLUMNS)
    typed = ", ".join(f"TRY_CAST(image->>'{c}' AS BIGINT) AS {c}" if t == "bigint" else f"image->>'{c}' AS {c}"
                      for c, t in PATENT_COLUMNS)
    return common.FEED_CTES + f"""
, log AS (
    SELECT source_table, -1 AS msg_offset, 0 AS pos, CAST(NULL AS BIGINT) AS es, 'snapshot' AS op, {", ".join(names)}
    FROM patent_snapshot
    UNION ALL
    SELECT table_name, msg_offset, pos, es_ms, type, {typed}
    FROM img WHERE regexp_full_match(table_name, '{PATENT_TABLE_PATTERN}') AND TRY_CAST(image->>'id' AS BIGINT) IS NOT NULL
),
marked AS (
    SELECT *, coalesce(op = 'DELETE', false) AS gone, lag(coalesce(op = 'DELETE', false), 1, true) OVER w AS was_gone,
        row({", ".join(names)})::VARCHAR IS NOT DISTINCT FROM lag(row({", ".join(names)})::VARCHAR) OVER w AS same
    FROM log WINDOW w AS (PARTITION BY source_table, id ORDER BY msg_offset, pos)
),
spans AS (
    SELECT *, CAST(count(*) FILTER (NOT gone) OVER w AS INTEGER) AS version_no, lead(es) OVER w AS valid_to,
        lead(1) OVER w IS NULL AS is_current
    FROM marked WHERE CASE WHEN gone THEN NOT was_gone ELSE was_gone OR NOT same END
    WINDOW w AS (PARTITION BY source_table, id ORDER BY msg_offset, pos)
)
SELECT source_table, id, version_no, es AS valid_from, valid_to, is_current, {", ".join(c for c in names if c != "id")}
FROM spans WHERE NOT gone
"""


PATENT_VERSION_HISTORY_SQL = _history_sql()

JOIN_KEY_MOVES_SQL = common.FEED_CTES + r"""
, o AS (
    SELECT *, (j->'old')->pos AS old_image FROM img
    WHERE type = 'UPDATE'
      AND (regexp_full_match(table_name, 't_patents_new_\d+')
           OR regexp_full_match(table_name, 't_patents_relations_new_\d+'))
)
SELECT table_name AS source_table, TRY_CAST(image->>'id' AS BIGINT) AS id,
    old_image->>'request_num_standard' AS old_key, image->>'request_num_standard' AS new_key, msg_offset, pos
FROM o WHERE json_type(old_image, '$.request_num_standard') IS NOT NULL
"""

SHARDED_TABLE_SCAN_SQL = (
    "SELECT CAST(split_part(source_table, '_', -1) AS INTEGER) AS shard, "
    + ", ".join(column_names(PATENT_COLUMNS)) + ", source_table FROM patent_snapshot")

UNION_SHARDS_SQL = (
    "SELECT CAST(split_part(source_table, '_', -1) AS INTEGER) AS shard, "
    + ", ".join(column_names(RELATION_COLUMNS)) + ", source_table FROM relation_snapshot")
