"""From change records to routed, day-partitioned archive lines.

Every step here is a narrow transformation (parse, explode, project), so the
whole archive transformation runs without a shuffle; only removing stored
copies of a record needs one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import envelope as env
from ledgerline.functions.days import event_day, utc_day_of_timestamp
from ledgerline.functions.lines import delete_flag_op, encode_line, strip_braces
from ledgerline.operators.routing import RouteRules

ARCHIVE_COLUMNS = ["route", "partition_date", "line"]


def decoded_records(feed: DataFrame, with_old: bool = False) -> DataFrame:
    """Feed records with their decoded envelope and classification (one row per record)."""
    return env.classify(env.decode_envelopes(feed, with_old=with_old))


def kept_messages(feed: DataFrame, with_old: bool = False) -> DataFrame:
    """Decoded messages the archive keeps, with ``es_ms`` (epoch ms or null)."""
    return env.kept_messages(env.decode_envelopes(feed, with_old=with_old))


def row_images(feed: DataFrame, with_old: bool = False) -> DataFrame:
    """One row per row image of every kept message (``pos`` from 0, ``image``)."""
    return env.row_images(kept_messages(feed, with_old=with_old))


def with_route_and_day(df: DataFrame, rules: RouteRules, zone: str = "UTC") -> DataFrame:
    """Add ``rule_no``, ``route`` and ``partition_date`` to kept messages or images."""
    return (df.withColumn("rule_no", rules.rule_no(F.col("table_name")))
              .withColumn("route", rules.destination(F.col("rule_no")))
              .withColumn("partition_date", event_day(F.col("es_ms"), zone)))


def with_line(images: DataFrame, delete_flag: bool = False, braces: bool = False) -> DataFrame:
    """Add the encoded ``line`` of each image.

    ``delete_flag`` writes ``1``/``0`` in place of the operation and
    ``braces`` deletes every curly brace from the line; both are off in the
    archive by default.
    """
    op = delete_flag_op(F.col("type")) if delete_flag else F.col("type")
    line = encode_line(env.es_decimal(F.col("es")), op, F.col("table_name"), F.col("image"))
    if braces:
        line = strip_braces(line)
    return images.withColumn("line", line)


def archive_lines(feed: DataFrame, rules: RouteRules, zone: str = "UTC",
                  delete_flag: bool = False, braces: bool = False,
                  keep_position: bool = False) -> DataFrame:
    """``(route, partition_date, line)`` for every image of every kept message.

    ``feed`` must already hold one row per record position.
    """
    images = with_line(with_route_and_day(row_images(feed), rules, zone), delete_flag, braces)
    cols = (["kafka_partition", "msg_offset", "pos"] if keep_position else []) + ARCHIVE_COLUMNS
    return images.select(*cols)


# Dataset, inside the archive root, that holds quarantined records as JSON lines.
QUARANTINE_ROUTE = "_quarantine"


def archive_output(feed: DataFrame, rules: RouteRules, zone: str = "UTC", delete_flag: bool = False,
                   braces: bool = False, strict: bool = False) -> DataFrame:
    """Archive lines and quarantine entries of every record, from a single parse.

    Output ``(kafka_partition, msg_offset, pos, route, partition_date, line)``:
    one row per image of a kept message (as ``archive_lines``), and one row
    per rejected record under the ``_quarantine`` route, filed by arrival day,
    whose line is a JSON object with the record's position, raw value and
    reason. DDL messages give no rows. With ``strict`` a rejected record fails the
    job instead. ``delete_flag`` and ``braces`` are those of ``with_line``.
    """
    dec = env.classify(env.decode_envelopes(feed)).withColumn("es_ms", env.es_millis(F.col("es")))
    if braces:  # the cleaned line decides the route
        dec = dec.withColumn("table_name", strip_braces(F.col("table_name")))
    dec = with_route_and_day(dec, rules, zone)
    # Kept messages explode into their images; a rejected record into one
    # placeholder row that becomes its quarantine entry; DDL into nothing.
    items = (F.when(F.col("status") == env.KEPT, F.col("data"))
             .when(F.col("status") == env.REJECTED,
                   F.array(F.create_map().cast("map<string,string>"))))
    rows = dec.select("kafka_partition", "msg_offset", "kafka_ts", "value", "reason", "status", "route",
                      "partition_date", "es", "type", "table_name", F.posexplode(items).alias("pos", "image"))
    kept = F.col("status") == env.KEPT
    entry = F.to_json(F.struct("kafka_partition", "msg_offset", "value", "reason"))
    if strict:
        entry = F.raise_error(F.concat_ws(" ", F.lit("record"), "kafka_partition", "msg_offset", F.lit("rejected:"), "reason"))
    lines = with_line(rows, delete_flag, braces)
    return lines.select(
        "kafka_partition", "msg_offset", F.col("pos").cast("int").alias("pos"),
        F.when(kept, F.col("route")).otherwise(F.lit(QUARANTINE_ROUTE)).alias("route"),
        F.when(kept, F.col("partition_date")).otherwise(utc_day_of_timestamp(F.col("kafka_ts")))
         .alias("partition_date"),
        F.when(kept, F.col("line")).otherwise(entry).alias("line"))


def rejected_records(feed: DataFrame) -> DataFrame:
    """Records the archive cannot process, with their raw value and a reason."""
    return (decoded_records(feed)
            .where(F.col("status") == env.REJECTED)
            .select("kafka_partition", "msg_offset", F.col("value"), "reason"))


class RejectedRecordError(RuntimeError):
    """Raised in strict mode when the feed holds a record that cannot be archived."""


def raise_on_rejects(rejects: DataFrame) -> None:
    """Strict mode: fail on the first rejected record."""
    first = rejects.limit(1).collect()
    if first:
        r = first[0]
        raise RejectedRecordError(
            f"record {r['kafka_partition']}:{r['msg_offset']} rejected: {r['reason']}")
