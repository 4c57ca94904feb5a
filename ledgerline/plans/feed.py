"""Record-level jobs over the change feed: decoding, filtering, lines, fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import envelope as env
from ledgerline.functions.days import event_day
from ledgerline.functions.lines import delimited_field, scrub_control_chars, strip_braces
from ledgerline.operators import archive as arc
from ledgerline.operators import reports
from ledgerline.plans import common
from ledgerline.session import scratch_path
from ledgerline.sources.feed import distinct_records, read_feed_stream
from ledgerline.streaming.positions import SeenPositions, start_coverage


def _distinct_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(common.feed(spark, tables_dir))


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope header fields as sent, and the image count, per JSON-object record."""
    dec = env.decode_envelopes(common.feed(spark, tables_dir).select("kafka_partition", "msg_offset", "value"))
    out = dec.where(F.col("env_ok")).select(
        "kafka_partition", "msg_offset", "is_ddl", "es", "type", "table_name", "database",
        F.col("data_len").cast("int").alias("images"))
    return distinct_records(out)


def drop_ddl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-change messages only: the DDL flag reads exactly false (JSON boolean or text)."""
    dec = env.decode_envelopes(common.feed(spark, tables_dir).select("kafka_partition", "msg_offset", "value"))
    out = dec.where(F.col("env_ok") & (F.col("is_ddl") == "false")) \
        .select("kafka_partition", "msg_offset", "table_name")
    return distinct_records(out)


def ddl_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-change messages dropped by the archive."""
    return reports.ddl_messages(common.feed(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Records the archive cannot process, with a reason; ``strict`` raises instead."""
    rejects = distinct_records(arc.rejected_records(common.feed(spark, tables_dir)))
    if strict:
        arc.raise_on_rejects(rejects)
    return rejects


def archive_rejects_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per reason and table name, for daily triage of the rejects output."""
    return reports.rejects_by_table(common.feed(spark, tables_dir).select("kafka_partition", "msg_offset", "value"))


def flatten_row_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row image of each kept message, with the message's header."""
    images = arc.row_images(_distinct_feed(spark, tables_dir))
    return images.select("kafka_partition", "msg_offset", "pos",
                         F.col("es_ms").alias("es"), "type", "table_name", "image")


def scrub_control_chars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per image column, value with tab, line feed and carriage return removed."""
    images = arc.row_images(_distinct_feed(spark, tables_dir))
    return images.select("kafka_partition", "msg_offset", "pos",
                         F.explode("image").alias("column", "value")) \
        .withColumn("value", scrub_control_chars(F.col("value")))


def _lines(spark, tables_dir, **kw) -> DataFrame:
    rules = common.rules(spark, tables_dir)
    return arc.archive_lines(_distinct_feed(spark, tables_dir), rules, keep_position=True, **kw)


def encode_change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive line of every image."""
    images = arc.with_line(arc.row_images(_distinct_feed(spark, tables_dir)))
    return images.select("kafka_partition", "msg_offset", "pos", "line")


def delete_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines with the operation replaced by a delete flag (1 or 0)."""
    images = arc.with_line(arc.row_images(_distinct_feed(spark, tables_dir)), delete_flag=True)
    return images.select("kafka_partition", "msg_offset", "pos", "line")


def strip_braces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines with every curly brace deleted."""
    images = arc.with_line(arc.row_images(_distinct_feed(spark, tables_dir)))
    return images.select("kafka_partition", "msg_offset", "pos", strip_braces(F.col("line")).alias("line"))


def delimited_field_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 0 (event time) and 2 (table name) of each archive line."""
    images = arc.with_line(arc.row_images(_distinct_feed(spark, tables_dir)))
    return images.select("kafka_partition", "msg_offset", "pos",
                         delimited_field(F.col("line"), 0).alias("es_field"),
                         delimited_field(F.col("line"), 2).alias("table_field"))


def event_day_bucket(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Event-day partition names of each kept message, in UTC and in a second zone."""
    kept = arc.kept_messages(common.feed(spark, tables_dir).select("kafka_partition", "msg_offset", "value"))
    out = kept.select("kafka_partition", "msg_offset",
                      event_day(F.col("es_ms"), "UTC").alias("day_utc"),
                      event_day(F.col("es_ms"), zone).alias("day_shanghai"))
    return distinct_records(out)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message texts delivered at more than one position."""
    return reports.duplicate_deliveries(common.feed(spark, tables_dir))


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset ranges of each topic partition that have arrived; what lies between two ranges is lost or late."""
    base = scratch_path(spark, "coverage")
    records = read_feed_stream(spark, common.feed_path(tables_dir))
    start_coverage(records, f"{base}/ranges", f"{base}/checkpoint").awaitTermination()
    return SeenPositions(spark, f"{base}/ranges").ranges()


def column_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column that an update changed, with its value before and after, for auditors."""
    return reports.column_changes(common.feed(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct column layouts per source table."""
    return reports.schema_drift(common.feed(spark, tables_dir))


# Reference queries (DuckDB) over the stored tables, for checking the jobs above.
REJECTED_MESSAGES_SQL = r"""
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, value FROM change_messages
),
c AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT' AS is_obj FROM rec
),
d AS (
    SELECT *,
        CASE WHEN is_obj THEN json_type(value, '$.isDdl') END AS ddl_t,
        CASE WHEN is_obj THEN value->>'$.isDdl' END AS ddl_v,
        CASE WHEN is_obj THEN json_type(value, '$.data') END AS data_t,
        CASE WHEN is_obj THEN json_type(value, '$.es') END AS es_t,
        CASE WHEN is_obj THEN value->>'$.es' END AS es_v
    FROM c
),
r AS (
    SELECT kafka_partition, msg_offset, value,
        CASE
            WHEN NOT coalesce(is_obj, false) THEN 'not_json'
            WHEN ddl_t IS NULL THEN 'no_isddl'
            WHEN ddl_t = 'NULL' OR ddl_v <> 'false' THEN NULL
            WHEN NOT (data_t = 'ARRAY' AND json_array_length(value, '$.data') > 0
                      AND NOT list_bool_or(list_transform(json_extract(value, '$.data[*]'),
                                                          lambda x: json_type(x) <> 'OBJECT'))) THEN 'bad_data'
            WHEN NOT (es_t IS NULL OR es_t = 'NULL' OR es_t IN ('BIGINT', 'UBIGINT')
                      OR (es_t = 'VARCHAR' AND regexp_full_match(es_v, '-?[0-9]+'))) THEN 'bad_es'
        END AS reason
    FROM d
)
SELECT kafka_partition, msg_offset, value, reason FROM r WHERE reason IS NOT NULL
"""

DROP_DDL_SQL = common.FEED_CTES + r"""
SELECT kafka_partition, msg_offset, table_name FROM cls2 WHERE ddl_pass
"""

DDL_MESSAGES_SQL = common.FEED_CTES + r"""
SELECT kafka_partition, msg_offset, table_name, database, type, sql, es_v AS es
FROM cls2 WHERE ddl_t IS NOT NULL AND NOT ddl_pass
"""

DECODE_ENVELOPES_SQL = common.FEED_CTES + r"""
SELECT kafka_partition, msg_offset, ddl_v AS is_ddl, es_v AS es, type, table_name, database,
    CASE WHEN data_t = 'ARRAY' THEN CAST(json_array_length(j, '$.data') AS INTEGER) END AS images
FROM cls2
"""

ENCODE_CHANGE_LINES_SQL = common.FEED_CTES + r"""
SELECT kafka_partition, msg_offset, pos, line FROM lined
"""

DELIMITED_FIELD_SQL = common.FEED_CTES + r"""
SELECT kafka_partition, msg_offset, pos,
    string_split(line, '|')[1] AS es_field, string_split(line, '|')[3] AS table_field
FROM lined
"""

EVENT_DAY_BUCKET_SQL = common.FEED_CTES + r"""
SELECT kafka_partition, msg_offset,
    CASE WHEN es_ms BETWEEN -62135596800000 AND 253402300799999
         THEN strftime(epoch_ms(es_ms), '%Y%m%d') ELSE '111' END AS day_utc,
    CASE WHEN es_ms BETWEEN -62135596800000 AND 253402300799999
         THEN strftime(timezone('Asia/Shanghai', epoch_ms(es_ms)::TIMESTAMPTZ), '%Y%m%d') ELSE '111' END
         AS day_shanghai
FROM kept
"""

COLUMN_CHANGE_LOG_SQL = common.FEED_CTES + r"""
, o AS (
    SELECT *, (j->'old')->pos AS old_image FROM img WHERE type = 'UPDATE' AND json_type(j, '$.old') = 'ARRAY'
),
k AS (SELECT *, unnest(json_keys(old_image)) AS column_name FROM o WHERE json_type(old_image) = 'OBJECT')
SELECT kafka_partition, msg_offset, pos, column_name, table_name, image->>'id' AS id, es_ms AS es,
    old_image->>column_name AS old_value, image->>column_name AS new_value
FROM k
"""

SCHEMA_DRIFT_REPORT_SQL = common.FEED_CTES + r"""
SELECT table_name, array_to_string(json_keys(image), ',') AS layout, count(*) AS images,
    min(msg_offset) AS first_offset
FROM img WHERE table_name IS NOT NULL
GROUP BY 1, 2
"""

FEED_COVERAGE_SQL = r"""
WITH position AS (SELECT kafka_partition, msg_offset, count(*) AS n FROM change_messages GROUP BY ALL),
run AS (SELECT *, msg_offset - row_number() OVER (PARTITION BY kafka_partition ORDER BY msg_offset) AS island FROM position)
SELECT kafka_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, sum(n) AS deliveries
FROM run GROUP BY kafka_partition, island
"""

DUPLICATE_DELIVERIES_SQL = r"""
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, value
    FROM change_messages WHERE value IS NOT NULL
)
SELECT arg_min(kafka_partition, (kafka_partition, msg_offset)) AS kafka_partition,
    arg_min(msg_offset, (kafka_partition, msg_offset)) AS first_offset, count(*) AS copies
FROM rec GROUP BY value HAVING count(*) > 1
"""

ARCHIVE_REJECTS_BY_TABLE_SQL = r"""
WITH r AS (""" + REJECTED_MESSAGES_SQL + r""")
SELECT reason,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value->>'$.table' END AS table_name,
    count(*) AS records, min(msg_offset) AS first_offset
FROM r GROUP BY 1, 2
"""
