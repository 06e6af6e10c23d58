"""Grouped summaries: class shares, class means, positive rates, argmax rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.text import pct, round_half_away


def class_distribution(df: DataFrame, class_column: str) -> DataFrame:
    """Rows and percent (2 places) of each non-null class."""
    counts = df.where(F.col(class_column).isNotNull()).groupBy(class_column).agg(
        F.count(F.lit(1)).alias("rows"))
    # The window spans the aggregated classes only, never the table.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(class_column, F.col("rows").cast("bigint"),
                         pct(F.col("rows"), total).alias("pct"))


def group_means(df: DataFrame, group_column: str, columns: list[tuple[str, str]],
                places: int = 2) -> DataFrame:
    """Mean of each column per group, rounded half away from zero."""
    return df.groupBy(group_column).agg(*[
        round_half_away(F.avg(F.col(col).cast("double")), places).alias(name)
        for name, col in columns])


def positive_rate(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Per group: rows, positives and positive percent (2 places)."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 F.sum(F.col(label)).cast("bigint").alias("positives"))
            .withColumn("positive_pct", pct(F.col("positives"), F.col("rows"))))


def rate_with_support(df: DataFrame, key: str, label: str, min_rows: int) -> DataFrame:
    """Positive percent per group, flagging groups below ``min_rows`` (kept, not dropped)."""
    return (positive_rate(df, [key], label)
            .select(key, "rows", "positive_pct", (F.col("rows") >= min_rows).alias("included")))


def argmax_row(df: DataFrame, value: Column, tie_break: list[Column]) -> DataFrame:
    """The row with the largest ``value`` (nulls never win); ties by ``tie_break``."""
    return df.where(value.isNotNull()).orderBy(value.desc(), *tie_break).limit(1)
