"""Table access shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.routing import RouteRules
from ledgerline.schemas import PATENT_COLUMNS, RELATION_COLUMNS, ddl
from ledgerline.session import table_path
from ledgerline.sources.feed import read_feed

FEED_TABLE = "change_messages"
RULES_TABLE = "route_rules"
PATENT_TABLE = "patent_snapshot"
RELATION_TABLE = "relation_snapshot"

RULES_SCHEMA = "rule_no int, pattern string, db_name string, destination string"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, FEED_TABLE))


def feed_path(tables_dir: str) -> str:
    return table_path(tables_dir, FEED_TABLE)


def rules_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RULES_SCHEMA).parquet(table_path(tables_dir, RULES_TABLE))


def rules(spark: SparkSession, tables_dir: str) -> RouteRules:
    return RouteRules.from_dataframe(rules_df(spark, tables_dir))


def patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ddl(PATENT_COLUMNS) + ", source_table string") \
        .parquet(table_path(tables_dir, PATENT_TABLE))


def relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ddl(RELATION_COLUMNS) + ", source_table string") \
        .parquet(table_path(tables_dir, RELATION_TABLE))


# DuckDB SQL stating, from the stored tables alone, which records the archive
# keeps and what their row images are. Used as the opening of the reference
# queries that check the Spark jobs; the views are named after the tables.
FEED_CTES = r"""
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, kafka_ts, value
    FROM change_messages
),
obj AS (
    SELECT kafka_partition, msg_offset, kafka_ts, value, value::JSON AS j
    FROM rec
    WHERE CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'
),
cls AS (
    SELECT *,
        json_type(j, '$.isDdl') AS ddl_t, j->>'$.isDdl' AS ddl_v,
        json_type(j, '$.data') AS data_t,
        json_type(j, '$.es') AS es_t, j->>'$.es' AS es_v,
        j->>'$.table' AS table_name, j->>'$.type' AS type, j->>'$.database' AS database, j->>'$.sql' AS sql
    FROM obj
),
cls2 AS (
    SELECT *,
        (ddl_t IS NOT NULL AND ddl_t <> 'NULL' AND ddl_v = 'false') AS ddl_pass,
        (data_t = 'ARRAY' AND json_array_length(j, '$.data') > 0
            AND NOT list_bool_or(list_transform(json_extract(j, '$.data[*]'),
                                                lambda x: json_type(x) <> 'OBJECT'))) AS data_ok,
        (es_t IS NULL OR es_t = 'NULL' OR es_t IN ('BIGINT', 'UBIGINT')
            OR (es_t = 'VARCHAR' AND regexp_full_match(es_v, '-?[0-9]+'))) AS es_ok
    FROM cls
),
kept AS (
    SELECT *, TRY_CAST(es_v AS BIGINT) AS es_ms
    FROM cls2 WHERE ddl_pass AND data_ok AND es_ok
),
img AS (
    SELECT k.*, CAST(u.ord - 1 AS INTEGER) AS pos, u.image AS image
    FROM kept k, unnest(json_extract(k.j, '$.data[*]')) WITH ORDINALITY AS u(image, ord)
),
lined AS (
    SELECT *,
        coalesce(CAST(es_ms AS VARCHAR), 'null') || '|' || coalesce(type, 'null') || '|'
        || coalesce(table_name, 'null')
        || array_to_string(list_transform(json_keys(image), lambda k: '|' || coalesce(
               replace(replace(replace(image->>k, chr(9), ''), chr(10), ''), chr(13), ''), 'null')), '')
           AS line,
        CASE WHEN es_ms BETWEEN -62135596800000 AND 253402300799999
             THEN strftime(epoch_ms(es_ms), '%Y%m%d') ELSE '111' END AS partition_date
    FROM img
),
rule AS (
    SELECT t.table_name, min(r.rule_no) AS rule_no
    FROM (SELECT DISTINCT table_name FROM kept WHERE table_name IS NOT NULL) t
    JOIN route_rules r ON regexp_full_match(t.table_name, r.pattern)
    GROUP BY t.table_name
),
routed AS (
    SELECT l.*, rule.rule_no, coalesce(r.destination, 'unknow') AS route
    FROM lined l
    LEFT JOIN rule ON l.table_name = rule.table_name
    LEFT JOIN route_rules r ON r.rule_no = rule.rule_no
)
"""
