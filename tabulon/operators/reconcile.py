"""Reconciliation of two loads of the same data, metric by metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.cleaning import duplicate_count


class MismatchError(ValueError):
    """Two loads that must agree do not."""


def profile_metrics(df: DataFrame, data_columns: list[str]) -> DataFrame:
    """(metric, column_name, value as text): shape, types, null counts, duplicates.

    Rows, columns and per-column nulls come from one aggregate pass; duplicates
    need one grouping over the data columns.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = [F.struct(F.lit("rows").alias("metric"), F.lit("*").alias("column_name"),
                        F.col("_rows").cast("string").alias("value")),
               F.struct(F.lit("columns").alias("metric"), F.lit("*").alias("column_name"),
                        F.lit(str(len(df.columns))).alias("value"))]
    for i, c in enumerate(df.columns):
        entries.append(F.struct(F.lit("type").alias("metric"), F.lit(c).alias("column_name"),
                                F.lit(types[c]).alias("value")))
    for i, c in enumerate(df.columns):
        entries.append(F.struct(F.lit("nulls").alias("metric"), F.lit(c).alias("column_name"),
                                F.col(f"_n{i}").cast("string").alias("value")))
    shape = counts.select(F.inline(F.array(*entries)))
    dups = duplicate_count(df, data_columns).select(
        F.lit("duplicate_rows").alias("metric"), F.lit("*").alias("column_name"),
        F.col("duplicate_rows").cast("string").alias("value"))
    return shape.unionByName(dups)


def compare_tables(left: DataFrame, right: DataFrame, data_columns: list[str]) -> DataFrame:
    """Full outer join of both profiles on (metric, column_name) with an ``equal`` flag."""
    a = profile_metrics(left, data_columns).withColumnRenamed("value", "left_value")
    b = profile_metrics(right, data_columns).withColumnRenamed("value", "right_value")
    joined = a.join(b, ["metric", "column_name"], "full")
    return joined.select("metric", "column_name", "left_value", "right_value",
                         F.coalesce(F.col("left_value") == F.col("right_value"), F.lit(False))
                         .alias("equal"))
