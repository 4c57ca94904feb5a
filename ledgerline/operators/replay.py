"""Repairing quarantined records and archiving their changes after all.

Three repairs apply together: a missing ``isDdl`` counts as false where the operation is a row change;
white space around the event time is removed, and an event time that is still no integer counts as
missing; elements of ``data`` that are no objects are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import envelope as env
from ledgerline.operators import archive as arc
from ledgerline.operators import archive_store as store
from ledgerline.operators.routing import RouteRules
from ledgerline.session import scratch_path

ROW_CHANGES = ["INSERT", "UPDATE", "DELETE"]
POSITION = ["kafka_partition", "msg_offset"]


def repaired_lines(rejects: DataFrame, rules: RouteRules, zone: str = "UTC") -> DataFrame:
    """Archive lines of those ``rejects`` (positions and ``value``) that can be repaired.

    Returns ``kafka_partition, msg_offset, pos, route, partition_date, line``; ``pos`` is the
    image's place in ``data`` as sent. A record beyond repair gives no row.
    """
    dec = env.decode_envelopes(rejects.select(*POSITION, "value"))
    row_change = F.when(F.col("has_isddl"), F.col("is_ddl") == "false").otherwise(F.col("type").isin(ROW_CHANGES))
    es = F.trim("es", F.lit(" \t\r\n"))
    elements = env.data_elements(F.col("value"))
    images = (dec.where(F.col("env_ok") & row_change).withColumn("es", F.when(env.es_is_integer(es), es))
              .select(*POSITION, "es", "type", "table_name", F.posexplode(elements).alias("pos", "element"))
              .where("element IS NOT NULL")
              .withColumn("image", F.from_json("element", "map<string,string>")).withColumn("es_ms", env.es_millis(F.col("es"))))
    return arc.with_line(arc.with_route_and_day(images, rules, zone)).select(*POSITION, "pos", *arc.ARCHIVE_COLUMNS)


def replay_rejected(spark: SparkSession, root: str, rules: RouteRules, zone: str = "UTC") -> DataFrame:
    """Move what can be repaired from an archive's quarantine to its datasets; return the lines added.

    The lines appear and their records leave the quarantine in one step, so a second or repeated
    run adds nothing. Other records stay in quarantine with their reason.
    """
    before = store.snapshot(spark, root)
    held = (store.stored_lines(spark, root, before).where(F.col("route") == arc.QUARANTINE_ROUTE)
            .select(*store.FOLDER, "line", F.from_json("line", "kafka_partition int, msg_offset bigint, value string").alias("q"))
            .select(*store.FOLDER, "line", "q.*"))
    path = scratch_path(spark, "replayed")
    repaired_lines(held, rules, zone).write.parquet(path)
    lines = spark.read.parquet(path)
    done = lines.select(*POSITION).distinct()
    left = held.join(done, POSITION, "left_semi").select(store.folder_name().alias("folder")).distinct()
    if folders := [r.folder for r in left.collect()]:
        rest = held.where(store.folder_name().isin(folders)).join(done, POSITION, "left_anti")
        store.write_archive(lines.select(*arc.ARCHIVE_COLUMNS).unionByName(rest.select(*arc.ARCHIVE_COLUMNS)), root,
                            replaced=before, folders=folders)
    return lines
