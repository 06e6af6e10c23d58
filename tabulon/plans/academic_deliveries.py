"""Late rows of the academic load files, found from the log of their deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.ranking import dense_ids
from tabulon.plans.academic import TABLES

COMPLETE = "_complete"


def applied_batches(log: DataFrame) -> DataFrame:
    """batch_no and applied_at_delivery: the delivery by which it and all lower batches were declared complete.

    Batches that are never applied have no row.
    """
    declared = log.groupBy("batch_no").agg(F.min(F.when(F.col("table_name") == COMPLETE, F.col("delivery_no"))).alias("declared"))
    # One row per load file.
    lower = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    return (declared.withColumn("applied_at_delivery", F.max("declared").over(lower))
            .withColumn("open", F.count_if(F.col("declared").isNull()).over(lower))
            .where("open = 0").select("batch_no", "applied_at_delivery"))


def late_rows(staged: dict[str, DataFrame], log: DataFrame) -> DataFrame:
    """Staged rows that a delivery brought after their load file was applied, with that delivery."""
    portions = Window.partitionBy("table_name", "batch_no").orderBy("delivery_no")
    late = (log.where(F.col("table_name") != COMPLETE).withColumn("last", F.sum("row_count").over(portions))
            .withColumn("first", F.col("last") - F.col("row_count") + 1)
            .join(applied_batches(log), "batch_no").where("delivery_no > applied_at_delivery and row_count > 0"))

    def of(table: str, rows: DataFrame) -> DataFrame:
        own = late.where(F.col("table_name") == table)
        wanted = rows.select("load_seq", "batch_no").join(own.select("batch_no").distinct(), "batch_no", "left_semi")
        placed = dense_ids(wanted, "load_seq", "place", by=("batch_no",))
        return placed.join(own, "batch_no").where("place between first and last").select(
            "table_name", "load_seq", "batch_no", "delivery_no", "received_at", "applied_at_delivery")

    return reduce(DataFrame.unionByName, (of(table, rows) for table, rows in staged.items()))


def academic_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Staged academic rows that arrive after their load file was already applied."""
    read = lambda table: spark.read.parquet(f"{base}/{table}.parquet")
    return late_rows({table: read(table) for table in TABLES}, read("academic_deliveries"))
