"""A lasting table of accepted sales records, kept by month and brought up to date by new and re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import validation as V
from tabulon.session import folder_names, run_folder
from tabulon.sources import sales_files as sf
from tabulon.sources.tables import read_table

FIELDS = ["month", "file_name", "pos", "region", "amount", "category"]
RECORDS = "month string, file_name string, pos int, region string, amount double, category string"
MONTHS = "month string, generation int, rows bigint, total double"
DELIVERIES = "file_name string, received_at timestamp"


class SalesTable:
    """Records below ``folder``, of which each update writes only the months that it changes.

    An update is a generation: the changed months' records, and a list that names for every month the generation
    holding its records. The finished list is the commit, so an update that was cut short has no effect and is done
    again. Earlier generations can still be read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def generation(self) -> int:
        """Number of the last finished update, from 0; -1 for a new table."""
        lists = f"{self.folder}/months"
        return max((int(name) for name in folder_names(self.spark, lists) if "_SUCCESS" in folder_names(self.spark, f"{lists}/{name}")), default=-1)

    def months(self, generation: int) -> DataFrame:
        """Per month with records: the generation that holds them, their number and the sum of their amounts."""
        if generation < 0:
            return self.spark.createDataFrame([], MONTHS)
        return self.spark.read.schema(MONTHS).parquet(f"{self.folder}/months/{generation}")

    def records(self, generation: int) -> DataFrame:
        """The accepted records of the latest deliveries at that generation."""
        if generation < 0:
            return self.spark.createDataFrame([], RECORDS)
        # Folders are named by a digest, since a month is free text.
        stored = self.spark.read.schema(f"{RECORDS}, generation int, month_key string").parquet(f"{self.folder}/records")
        return stored.join(self.months(generation), ["month", "generation"], "left_semi").select(FIELDS)

    def apply(self, files: DataFrame) -> None:
        """Replace the records of every file in ``files`` by those of its latest delivery, if that is new to the table.

        Deliveries applied before, or older than one applied, are not parsed again. Files that are not one JSON array
        have no records; they and the rejected records are written beside the table with their reasons.
        """
        spark, last = self.spark, self.generation()
        number = last + 1
        new = sf.latest_deliveries(files)
        if last >= 0:
            applied = spark.read.schema(DELIVERIES).parquet(*[f"{self.folder}/deliveries/{n}" for n in range(number)])
            newest = applied.groupBy("file_name").agg(F.max("received_at").alias("applied_at"))
            new = new.join(newest, "file_name", "left").where("applied_at is null or received_at > applied_at").drop("applied_at")
        deliveries = self._written(new.select("file_name", "received_at"), "deliveries", number)
        if deliveries.isEmpty():
            return
        scan = sf.scan_records(new)
        self._written(scan.bad_files, "bad_files", number)
        checked = self._written(V.quarantine(scan.records), "checked", number)
        incoming, stored = V.accepted_records(checked).select(FIELDS), self.records(last)
        outgoing = stored.join(deliveries, "file_name", "left_semi").select(FIELDS)
        differing = incoming.exceptAll(outgoing).unionByName(outgoing.exceptAll(incoming))
        changed = self._written(differing.select("month").distinct(), "changed", number)
        now = stored.join(deliveries, "file_name", "left_anti").unionByName(incoming).join(changed, "month", "left_semi")
        (now.withColumn("month_key", F.md5("month")).hint("rebalance", "month_key")
         .write.mode("overwrite").partitionBy("month_key").parquet(f"{self.folder}/records/generation={number}"))
        totals = now.groupBy("month").agg(F.lit(number).alias("generation"), F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total"))
        self._written(self.months(last).join(changed, "month", "left_anti").unionByName(totals), "months", number)

    def _written(self, rows: DataFrame, name: str, number: int) -> DataFrame:
        path = f"{self.folder}/{name}/{number}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def changes(self, before: int, after: int) -> DataFrame:
        """Per month with records at either generation: rows and totals at both, and whether an update changed it."""
        side = lambda number, name: self.months(number).select(
            "month", F.col("generation").alias(f"generation_{name}"), F.col("rows").alias(f"rows_{name}"), F.col("total").alias(f"total_{name}"))
        both = side(before, "before").join(side(after, "after"), "month", "full")
        return both.withColumn("changed", ~F.col("generation_before").eqNullSafe(F.col("generation_after"))).fillna(
            0, ["rows_before", "total_before", "rows_after", "total_after"]).select(
            "month", "rows_before", "total_before", "rows_after", "total_after", "changed")


def sales_table_update(spark: SparkSession, base: str, cut: str = "2024-07-01 00:00:00Z") -> DataFrame:
    """Months that the deliveries since ``cut`` change in the table of accepted records written before them."""
    files, table = read_table(spark, base, "sales_files"), SalesTable(spark, run_folder(spark, "sales_table"))
    since = F.col("received_at") >= F.lit(cut).cast("timestamp")
    table.apply(files.where(~since))
    before = table.generation()
    table.apply(files.where(since))
    return table.changes(before, table.generation())
