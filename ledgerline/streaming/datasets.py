"""Every archive dataset as a table with named columns.

Archive lines are positional: when the source adds or drops a column, later lines shift.
Here each value is stored under its column's name instead. A dataset's columns are
listed in a layout that only grows. A column keeps its number for ever, so files
written before it existed read as null there, and a column that the source has dropped stays.

    <root>/layout/batch=N                                       columns first seen in batch N
    <root>/rows/route=<dataset>/partition_date=<day>/batch=N    the rows, columns by number
    <root>/published/batch=N                                    written last

Column names are data: they may differ in case or spaces only, or be named like a
header field. Numbers in place of names keep them apart in the files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.envelope import es_decimal
from ledgerline.operators import archive as arc
from ledgerline.operators.folders import write_new_folders
from ledgerline.operators.routing import RouteRules
from ledgerline.schemas import AUDIT_HEADER_COLUMNS
from ledgerline.session import path_exists
from ledgerline.streaming.positions import SeenPositions

LAYOUT_SCHEMA = "route string, column_name string, column_no int, batch int"
PARTITIONS = ["route", "partition_date", "batch"]


class DatasetTables:
    """The tables of all datasets under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def layout(self, before: int | None = None) -> DataFrame:
        """``route, column_name, column_no``: every column of every table, optionally before a batch."""
        path = f"{self.root}/layout"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LAYOUT_SCHEMA).drop("batch")
        found = self.spark.read.schema(LAYOUT_SCHEMA).parquet(path)
        return (found if before is None else found.where(F.col("batch") < before)).drop("batch")

    def _widen(self, images: DataFrame, batch_id: int) -> None:
        """Number the columns that this batch is the first to hold, after those that a table has."""
        known = self.layout(before=batch_id)
        new = (images.select("route", F.explode(F.map_keys("image")).alias("column_name")).distinct()
               .join(known, ["route", "column_name"], "left_anti"))
        taken = known.groupBy("route").agg(F.count(F.lit(1)).alias("taken"))
        number = F.row_number().over(Window.partitionBy("route").orderBy("column_name")) - 1 + F.coalesce("taken", F.lit(0))
        (new.join(taken, "route", "left").select("route", "column_name", number.cast("int").alias("column_no"))
         .write.mode("overwrite").parquet(f"{self.root}/layout/batch={batch_id}"))

    def append(self, records: DataFrame, rules: RouteRules, batch_id: int, zone: str = "UTC") -> None:
        """Add the images of a batch of feed records. Repeating the batch gives the same files."""
        images = (arc.with_route_and_day(arc.row_images(records), rules, zone)
                  .select("route", "partition_date", es_decimal(F.col("es")).alias("op_es"), F.col("type").alias("op_type"),
                          F.col("table_name").alias("op_table_name"), "image").persist(StorageLevel.DISK_ONLY))
        try:
            repeated = path_exists(self.spark, f"{self.root}/layout/batch={batch_id}")
            self._widen(images, batch_id)
            layout = self.layout(before=batch_id + 1)
            names = layout.groupBy("route").agg(F.array_sort(F.collect_list(F.struct("column_no", "column_name"))).alias("names"))
            values = F.transform("names", lambda n: F.try_element_at("image", n["column_name"]))
            rows = images.join(names, "route", "left").select(*PARTITIONS[:2], *AUDIT_HEADER_COLUMNS, values.alias("v"))
            rows = (rows.select(*AUDIT_HEADER_COLUMNS, *[F.get("v", F.lit(i)).alias(f"c{i}") for i in range(_width(layout))],
                                *PARTITIONS[:2], F.lit(batch_id).alias("batch")).hint("rebalance", *PARTITIONS[:2]))
            if repeated:  # its first try may have left folders behind, which are replaced
                (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS)
                 .parquet(f"{self.root}/rows"))
            else:
                write_new_folders(rows, f"{self.root}/rows", PARTITIONS, "parquet")
        finally:
            images.unpersist()
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.root}/published/batch={batch_id}")

    def _rows(self, width: int) -> DataFrame:
        columns = [*AUDIT_HEADER_COLUMNS, *(f"c{i}" for i in range(width)), *PARTITIONS[:2]]
        last = self.spark.read.schema("id bigint, batch int").parquet(f"{self.root}/published").agg(F.max("batch")).first()[0]
        stored = self.spark.read.schema(", ".join(f"{c} string" for c in columns) + ", batch int").parquet(f"{self.root}/rows")
        return stored.where(F.col("batch") <= last)

    def table(self, route: str) -> DataFrame:
        """One dataset as a table: ``partition_date``, the change's ``op_es, op_type, op_table_name``, then its columns by name.

        Names are those of the source. Where two differ in case only, set
        ``spark.sql.caseSensitive`` to tell them apart in a query.
        """
        names = [r.column_name for r in self.layout().where(F.col("route") == route).orderBy("column_no").collect()]
        rows = self._rows(len(names)).where(F.col("route") == route)
        return rows.select("partition_date", *AUDIT_HEADER_COLUMNS, *[F.col(f"c{i}").alias(n) for i, n in enumerate(names)])

    def fill_report(self) -> DataFrame:
        """``route, column_name, table_rows, filled``: how many rows of its table have a value in each column."""
        layout = self.layout()
        width = _width(layout)
        counts = self._rows(width).groupBy("route").agg(F.count(F.lit(1)).alias("table_rows"),
                                                        F.array(*[F.count(f"c{i}") for i in range(width)]).alias("counts"))
        return (counts.select("route", "table_rows", F.posexplode("counts").alias("column_no", "filled"))
                .join(layout, ["route", "column_no"]).select("route", "column_name", "table_rows", "filled"))


def _width(layout: DataFrame) -> int:
    """The number of columns of the widest table."""
    return (layout.agg(F.max("column_no")).first()[0] or 0) + 1


def start_datasets(spark: SparkSession, records: DataFrame, rules: RouteRules, root: str, checkpoint: str, zone: str = "UTC",
                   trigger: str | None = "available_now", distinct_positions: bool = True) -> StreamingQuery:
    """Keep the dataset tables under ``root`` current from a stream of feed records.

    ``distinct_positions`` drops stored copies of a record; a live topic never repeats one.
    """
    tables, seen = DatasetTables(spark, root), SeenPositions(spark, f"{checkpoint.rstrip('/')}_positions")

    def store(batch: DataFrame, batch_id: int) -> None:
        tables.append(seen.unseen(batch, batch_id) if distinct_positions else batch, rules, batch_id, zone)

    writer = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger in (None, "available_now") else writer.trigger(processingTime=trigger)
    return writer.start()
