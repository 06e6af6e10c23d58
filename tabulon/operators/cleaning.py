"""Cleaning: class checks, binary label, fill, first-copy dedup and postconditions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """A table breaks a rule that must hold before the next step may run."""


@dataclass
class CleanResult:
    """The clean table and the figures recorded while cleaning it."""

    rows: DataFrame
    stats: dict


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the null count of every listed column, in one pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def first_copies(df: DataFrame, data_columns: list[str], order_columns: list[str]) -> DataFrame:
    """Keep the first row of every group of rows equal in ``data_columns``.

    Nulls compare equal (they group together).  "First" is the smallest
    ``order_columns`` tuple.  The aggregate is partial on the map side, so a
    value repeated on a third of the table shuffles one row per partition.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_columns])).alias("_first")
    grouped = df.groupBy(*data_columns).agg(first)
    return grouped.select(*[F.col(f"_first.{c}").alias(c) for c in order_columns], *data_columns)


def duplicate_count(df: DataFrame, data_columns: list[str]) -> DataFrame:
    """One row: rows, distinct rows over ``data_columns`` (nulls equal) and the surplus."""
    per_group = df.groupBy(*data_columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_group.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def binary_label(col, positive: str):
    """1 when the value equals ``positive``, else 0 (the domain is checked first)."""
    return F.when(col == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def clean_labelled(df: DataFrame, *, label_column: str, classes: tuple[str, str],
                   fill_columns: list[str], fill_value: str, data_columns: list[str],
                   order_columns: list[str], label_name: str) -> CleanResult:
    """Check classes, add the 0/1 label, fill categories, drop later copies, verify.

    ``classes`` is (negative, positive).  Raises :class:`DataQualityError` when a
    class value is null or unknown, when a class is absent, or when a null is
    left after filling.  One aggregate pass gathers every check and the
    before-figures; the dedup is the single shuffle of the table.
    """
    negative, positive = classes
    label = F.col(label_column)
    unfilled = [c for c in data_columns if c not in fill_columns]
    checks = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(label.isNull() | ~label.isin(negative, positive)).alias("bad_class"),
        F.count_if(label == positive).alias("positives"),
        F.count_if(label == negative).alias("negatives"),
        *[F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in data_columns],
    ).first()
    if checks["bad_class"]:
        raise DataQualityError(f"{checks['bad_class']} rows have a null or unknown {label_column}")
    if checks["rows"] and (checks["positives"] == 0 or checks["negatives"] == 0):
        raise DataQualityError(f"{label_column} lacks a class: both {classes} must occur")
    if checks["rows"] == 0:
        raise DataQualityError("the table is empty")
    nulls_before = {c: checks[f"null__{c}"] for c in data_columns}
    nulls_after = {c: nulls_before[c] for c in unfilled}
    if any(nulls_after.values()):
        left = {c: n for c, n in nulls_after.items() if n}
        raise DataQualityError(f"nulls remain after filling: {left}")
    labelled = df.withColumn(label_name, binary_label(label, positive)).fillna(
        fill_value, subset=fill_columns)
    deduped = first_copies(labelled, data_columns + [label_name], order_columns)
    stats = {
        "rows_before": checks["rows"],
        "nulls_before": sum(nulls_before.values()),
        "nulls_before_by_column": nulls_before,
        "nulls_after": 0,
    }
    return CleanResult(deduped, stats)


def clean_postconditions(df: DataFrame, data_columns: list[str], label_name: str) -> dict:
    """Verify a clean table: no nulls, no duplicate rows, labels exactly {0, 1}."""
    data_columns = list(data_columns) + ([label_name] if label_name not in data_columns else [])
    per_group = df.groupBy(*data_columns).agg(F.count(F.lit(1)).alias("_n"))
    summary = per_group.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in data_columns]) == 1,
                     F.col("_n")).otherwise(0)).alias("rows_with_null"),
        F.collect_set(F.col(label_name)).alias("labels"),
    ).first()
    if summary["rows_with_null"]:
        raise DataQualityError(f"{summary['rows_with_null']} clean rows hold a null")
    if summary["rows"] != summary["distinct_rows"]:
        raise DataQualityError("the clean table has duplicate rows")
    if sorted(summary["labels"]) != [0, 1]:
        raise DataQualityError(f"labels are {sorted(summary['labels'])}, not [0, 1]")
    return {"rows_after": summary["rows"]}
