"""Batch jobs of the search index: joins, documents and the checks around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changelog as cl
from ledgerline.operators import documents as docs
from ledgerline.operators.history import document_history
from ledgerline.plans import common
from ledgerline.plans.tables import feed_images, live_states
from ledgerline.plans.tables import LIVE_CTES
from ledgerline.schemas import JOIN_KEY, PATENT_TABLE_PATTERN, RELATION_TABLE_PATTERN
from ledgerline.schemas import PATENT_COLUMNS as _PC
from ledgerline.schemas import RELATION_COLUMNS as _RC
from ledgerline.session import scratch_path


def left_enrich_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patent snapshot left-joined to relation snapshot on the application number."""
    return docs.left_enrich_join(common.patents(spark, tables_dir), common.relations(spark, tables_dir))


def project_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined snapshot row as a 48-field document."""
    return docs.project_documents(common.patents(spark, tables_dir), common.relations(spark, tables_dir))


def snapshot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index built from the two snapshots alone."""
    p = docs.with_versions(common.patents(spark, tables_dir))
    r = docs.with_versions(common.relations(spark, tables_dir))
    return docs.documents(p, r)


def current_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index after the whole feed, computed in one batch."""
    p, r = live_states(spark, tables_dir)
    return docs.documents(p, r)


def document_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search document with the UTC days between which the index held it, written as a table."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("kafka_ts") / F.lit(86_400_000_000)).cast("int"))
    first, last = common.feed(spark, tables_dir).agg(F.min(day), F.max(day)).first()
    last_state = (last - first).days + 1 if first else 0
    images = feed_images(spark, tables_dir).withColumn("state", F.coalesce(F.datediff(day, F.lit(first).cast("date")) + 1, F.lit(last_state)))

    def log(snapshot: DataFrame, pattern: str, columns: list[tuple[str, str]]) -> DataFrame:
        return (cl.snapshot_changes(snapshot, columns).withColumn("state", F.lit(0))
                .unionByName(cl.feed_changes(images, pattern, columns, keep=("state",))))

    path = scratch_path(spark, "document_history")
    document_history(log(common.patents(spark, tables_dir), PATENT_TABLE_PATTERN, _PC),
                     log(common.relations(spark, tables_dir), RELATION_TABLE_PATTERN, _RC), first, last_state).write.parquet(path)
    return spark.read.parquet(path)


def document_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each final document as its JSON body keyed by application number."""
    return docs.document_json(current_documents(spark, tables_dir))


def document_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index actions between the snapshot index and the index after the feed."""
    return docs.document_changes(snapshot_documents(spark, tables_dir), current_documents(spark, tables_dir))


def orphan_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, r = live_states(spark, tables_dir)
    return docs.orphan_relations(p, r)


def conflicting_document_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, _ = live_states(spark, tables_dir)
    return docs.conflicting_keys(p)


def document_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, _ = live_states(spark, tables_dir)
    return docs.key_rejects(p)


def join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, r = live_states(spark, tables_dir)
    return docs.join_fanout(p, r)


# What a relation copies from its patent when it is linked. `brief` is left out, since relations shorten it.
_OWN = {"id", "related_companies", "source", "url", "u_tags", "is_history", "create_time", "row_update_time", JOIN_KEY, "brief"}
COPIED_COLUMNS = [c for c, _ in _RC if c in dict(_PC) and c not in _OWN]


def relation_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outdated patent details in live relations, with the values that bring them up to date."""
    live_p, live_r = live_states(spark, tables_dir)
    return docs.outdated_copies(live_r, docs.documents(live_p, live_r), COPIED_COLUMNS)


def maintained_join_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The left join of live patents and live relations after the feed, computed in one batch."""
    p, r = live_states(spark, tables_dir)
    return docs.left_enrich_join(p, r)


# Reference queries (DuckDB) over the stored tables, for checking the jobs above.
_ORDER = "phase DESC, msg_offset DESC NULLS LAST, pos DESC NULLS LAST, source_table DESC, id DESC"


def _documents_sql(p: str, r: str) -> str:
    return f"""
, bp AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_num_standard ORDER BY {_ORDER}) AS rn
        FROM {p} WHERE request_num_standard IS NOT NULL) WHERE rn = 1
),
br AS (
    SELECT request_num_standard, eid FROM (
        SELECT *, row_number() OVER (PARTITION BY request_num_standard ORDER BY {_ORDER}) AS rn
        FROM {r} WHERE request_num_standard IS NOT NULL) WHERE rn = 1
)
SELECT br.eid, {", ".join("bp." + c for c, _ in _PC)}
FROM bp LEFT JOIN br ON bp.request_num_standard = br.request_num_standard
"""


PATENT_CURRENT_STATE_SQL = LIVE_CTES + f"""
SELECT {", ".join(c for c, _ in _PC)}, source_table FROM plive
"""

RELATION_CURRENT_STATE_SQL = LIVE_CTES + f"""
SELECT {", ".join(c for c, _ in _RC)}, source_table FROM rlive
"""

LEFT_ENRICH_JOIN_SQL = r"""
SELECT p.source_table AS p_source_table, p.id AS p_id, p.request_num_standard,
    r.source_table AS r_source_table, r.id AS r_id, r.eid
FROM patent_snapshot p LEFT JOIN relation_snapshot r ON p.request_num_standard = r.request_num_standard
"""

SNAPSHOT_DOCUMENTS_SQL = r"""
WITH ps AS (
    SELECT *, 0 AS phase, CAST(NULL AS BIGINT) AS msg_offset, CAST(NULL AS INTEGER) AS pos FROM patent_snapshot
),
rs AS (
    SELECT *, 0 AS phase, CAST(NULL AS BIGINT) AS msg_offset, CAST(NULL AS INTEGER) AS pos FROM relation_snapshot
)""" + _documents_sql("ps", "rs")

SEARCH_INDEX_SYNC_SQL = LIVE_CTES + _documents_sql("plive", "rlive")

MAINTAINED_LEFT_JOIN_SQL = LIVE_CTES + r"""
SELECT p.source_table AS p_source_table, p.id AS p_id, p.request_num_standard,
    r.source_table AS r_source_table, r.id AS r_id, r.eid
FROM plive p LEFT JOIN rlive r ON p.request_num_standard = r.request_num_standard
"""

RELATION_REFRESH_SQL = LIVE_CTES + f"""
, doc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY request_num_standard ORDER BY {_ORDER}) AS rn
        FROM plive WHERE request_num_standard IS NOT NULL) WHERE rn = 1
)
""" + " UNION ALL ".join(f"""
SELECT r.source_table, r.id, '{c}' AS column_name, r.{c} AS copied_value, d.{c} AS current_value
FROM rlive r JOIN doc d USING (request_num_standard) WHERE r.{c} IS DISTINCT FROM d.{c}""" for c in COPIED_COLUMNS)

COMPANY_PORTFOLIO_SYNC_SQL = LIVE_CTES + f"""
, doc AS (
    SELECT request_num_standard, status FROM (
        SELECT *, row_number() OVER (PARTITION BY request_num_standard ORDER BY {_ORDER}) AS rn
        FROM plive WHERE request_num_standard IS NOT NULL) WHERE rn = 1
),
holder AS (SELECT DISTINCT request_num_standard, eid FROM rlive WHERE eid IS NOT NULL)
SELECT eid, status, count(*) AS patents FROM doc JOIN holder USING (request_num_standard) GROUP BY ALL
"""

ORPHAN_RELATIONS_SQL = LIVE_CTES + r"""
SELECT r.source_table, r.id, r.request_num_standard, r.eid FROM rlive r
WHERE r.request_num_standard IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM plive p WHERE p.request_num_standard = r.request_num_standard)
"""

CONFLICTING_DOCUMENT_KEYS_SQL = LIVE_CTES + f"""
SELECT request_num_standard, count(*) AS rows,
    arg_max(source_table, (phase, coalesce(msg_offset, -1), coalesce(pos, -1), source_table, id)) AS kept_source_table,
    arg_max(id, (phase, coalesce(msg_offset, -1), coalesce(pos, -1), source_table, id)) AS kept_id
FROM plive WHERE request_num_standard IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

DOCUMENT_KEY_REJECTS_SQL = LIVE_CTES + r"""
SELECT source_table, id FROM plive WHERE request_num_standard IS NULL
"""

JOIN_FANOUT_SQL = LIVE_CTES + r"""
, pc AS (SELECT request_num_standard, count(*) AS patents FROM plive
         WHERE request_num_standard IS NOT NULL GROUP BY 1),
rc AS (SELECT request_num_standard, count(*) AS relations FROM rlive
       WHERE request_num_standard IS NOT NULL GROUP BY 1)
SELECT pc.request_num_standard, pc.patents, coalesce(rc.relations, 0) AS relations,
    pc.patents * greatest(coalesce(rc.relations, 0), 1) AS joined_rows
FROM pc LEFT JOIN rc ON pc.request_num_standard = rc.request_num_standard
"""

PROJECT_DOCUMENTS_SQL = f"""
SELECT r.eid, {", ".join("p." + c for c, _ in _PC)}
FROM patent_snapshot p LEFT JOIN relation_snapshot r ON p.request_num_standard = r.request_num_standard
"""
