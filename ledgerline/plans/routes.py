"""Routing and archive volume reports, computed from one small row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import lateness, reports
from ledgerline.plans import common
from ledgerline.session import scratch_path


def _facts(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    feed = common.feed(spark, tables_dir).select("kafka_partition", "msg_offset", "kafka_ts", "value")
    return reports.message_facts(feed, common.rules(spark, tables_dir), zone)


def route_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table name of kept changes with its rule number and archive dataset."""
    return reports.table_routes(_facts(spark, tables_dir))


def unmatched_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table names that fall to the catch-all dataset, with message and line counts."""
    return reports.unmatched_tables(_facts(spark, tables_dir))


def route_rule_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per routing rule, including rules that received none."""
    return reports.rule_traffic(_facts(spark, tables_dir), common.rules_df(spark, tables_dir))


def table_change_volume(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Changed rows per archive dataset, operation and event day."""
    return reports.change_volume(_facts(spark, tables_dir, zone))


def archive_partition_counts(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Lines and messages per archive dataset and event day."""
    return reports.partition_counts(_facts(spark, tables_dir, zone))


def late_event_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines filed under an event day earlier than their arrival day."""
    return reports.late_placements(_facts(spark, tables_dir))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late the lines of each dataset arrive, combined from one stored summary per dataset and arrival day."""
    root = scratch_path(spark, "lateness")
    lateness.store_summaries(lateness.line_lags(_facts(spark, tables_dir)), root)
    return lateness.combined_lateness(lateness.read_summaries(spark, root))


# Reference queries (DuckDB) over the stored tables, for checking the jobs above.
ARCHIVE_PARTITION_COUNTS_SQL = common.FEED_CTES + r"""
SELECT route, partition_date, count(*) AS lines,
    count(DISTINCT (kafka_partition, msg_offset)) AS messages
FROM routed GROUP BY 1, 2
"""

ROUTE_BY_TABLE_SQL = common.FEED_CTES + r"""
SELECT t.table_name, rule.rule_no, coalesce(r.destination, 'unknow') AS route
FROM (SELECT DISTINCT table_name FROM kept WHERE table_name IS NOT NULL) t
LEFT JOIN rule ON rule.table_name = t.table_name
LEFT JOIN route_rules r ON r.rule_no = rule.rule_no
"""

UNMATCHED_ROUTE_SQL = common.FEED_CTES + r"""
SELECT table_name, count(DISTINCT (kafka_partition, msg_offset)) AS messages, count(*) AS lines
FROM routed WHERE rule_no IS NULL GROUP BY 1
"""

ROUTE_RULE_TRAFFIC_SQL = common.FEED_CTES + r"""
, per AS (
    SELECT rule_no, count(DISTINCT table_name) AS table_names, count(*) AS lines
    FROM routed WHERE rule_no IS NOT NULL GROUP BY 1
)
SELECT r.rule_no, r.destination, coalesce(p.table_names, 0) AS table_names, coalesce(p.lines, 0) AS lines
FROM route_rules r LEFT JOIN per p ON p.rule_no = r.rule_no
"""

TABLE_CHANGE_VOLUME_SQL = common.FEED_CTES + r"""
SELECT route, type, partition_date, count(*) AS changes FROM routed GROUP BY 1, 2, 3
"""

LATE_EVENT_PLACEMENT_SQL = common.FEED_CTES + r"""
SELECT route, partition_date, strftime(timezone('UTC', kafka_ts), '%Y%m%d') AS arrival_date, count(*) AS lines
FROM routed
WHERE partition_date <> '111' AND partition_date < strftime(timezone('UTC', kafka_ts), '%Y%m%d')
GROUP BY 1, 2, 3
"""

CHANGE_ARCHIVE_SQL = common.FEED_CTES + r"""
SELECT route, partition_date, line FROM routed
"""
