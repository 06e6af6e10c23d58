"""Profiling operators: missing values, counts, describes, cardinality, schema.

Column lists are ``(output_name, column)`` pairs, so callers report names of
their choosing (for example a field's written name) while reading table columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.text import pct
from tabulon.operators.ranking import exact_quantiles

Named = list[tuple[str, str]]


def _long_form(df: DataFrame, columns: Named, extra: list[str] | None = None) -> DataFrame:
    """(column_name, value[, extra...]) with one row per input row and column."""
    extra = extra or []
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(col).cast("string").alias("value"))
                      for name, col in columns])
    return df.select(*extra, F.inline(pairs))


def missing_summary(df: DataFrame, columns: Named) -> DataFrame:
    """Null count and percent per column that has nulls, plus a '*' grand total row."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(col).isNull()).alias(f"_n{i}") for i, (_, col) in enumerate(columns)])
    per_column = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(i).alias("_pos"),
                                    F.col(f"_n{i}").alias("null_count"),
                                    F.col("_rows").alias("_denominator"))
                           for i, (name, _) in enumerate(columns)])
    total = F.struct(F.lit("*").alias("column_name"), F.lit(len(columns)).alias("_pos"),
                     sum((F.col(f"_n{i}") for i in range(len(columns))), F.lit(0)).alias("null_count"),
                     (F.col("_rows") * len(columns)).alias("_denominator"))
    rows = agg.where(F.col("_rows") > 0).select(F.inline(F.concat(per_column, F.array(total))))
    return (rows.where((F.col("null_count") > 0) | (F.col("column_name") == "*"))
            .select("column_name", F.col("null_count").cast("bigint"),
                    pct(F.col("null_count"), F.col("_denominator")).alias("null_pct"),
                    "_pos")
            .orderBy(F.col("null_count").desc(), "_pos").drop("_pos"))


def value_counts(df: DataFrame, columns: Named) -> DataFrame:
    """Rows of every value of each column; null is its own group."""
    return (_long_form(df, columns).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def distinct_ranked(df: DataFrame, column: str, name: str = "value") -> DataFrame:
    """Distinct non-null values with their 1-based rank in ascending (UTF-8 byte) order.

    The window runs over the distinct values only, a domain-sized set.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias(name)).distinct()
    return values.withColumn("rank", F.row_number().over(Window.orderBy(name)))


def head_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n sort, never a full one)."""
    return df.orderBy(*order).limit(n)


def describe_numeric(df: DataFrame, columns: Named) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max.

    One aggregate pass for all columns, and one for the quartiles (see
    :func:`tabulon.operators.ranking.exact_quantiles`).
    """
    aggs = []
    for i, (_, col) in enumerate(columns):
        c = F.col(col).cast("double")
        aggs += [F.count(c).alias(f"count{i}"), F.avg(c).alias(f"mean{i}"),
                 F.stddev_samp(c).alias(f"std{i}"), F.min(c).alias(f"min{i}"),
                 F.max(c).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(name).alias("column_name"), F.col(f"count{i}").cast("bigint").alias("count"),
        F.col(f"mean{i}").alias("mean"),
        F.when(F.col(f"count{i}") >= 2, F.col(f"std{i}")).alias("std"),
        F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max")) for i, (name, _) in enumerate(columns)])
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    return wide.select(F.inline(rows)).join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
        F.col("q2").alias("q75"), "max")


def describe_categorical(df: DataFrame, columns: Named, order: list[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value and its frequency.

    A tie for the most frequent value goes to the value whose first row comes
    first in ``order``.  Values are counted without looking at ``order``; first
    rows are only sought for values that tie at the top.
    """
    counted = (_long_form(df, columns).where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    per_column = counted.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).cast("bigint").alias("unique"), F.max("n").alias("freq"))
    leaders = counted.join(per_column.select("column_name", F.col("freq").alias("n")), ["column_name", "n"])
    ties = leaders.groupBy("column_name").agg(F.count(F.lit(1)).alias("tied"), F.min("value").alias("value"))
    tied = leaders.join(ties.where("tied > 1").select("column_name"), "column_name", "left_semi")
    firsts = (_long_form(df, columns, order).join(tied.select("column_name", "value"), ["column_name", "value"], "left_semi")
              .groupBy("column_name").agg(F.min_by("value", F.struct(*order)).alias("first")))
    return (per_column.join(ties, "column_name").join(firsts, "column_name", "left")
            .select("column_name", "count", "unique", F.coalesce("first", "value").alias("top"), F.col("freq").cast("bigint").alias("freq")))


def cardinality(df: DataFrame, columns: Named) -> DataFrame:
    """Exact distinct non-null values per column."""
    return (_long_form(df, columns).where(F.col("value").isNotNull())
            .select("column_name", "value").distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_count")))


def approx_cardinality(df: DataFrame, columns: Named, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per column (relative standard deviation ``rsd``).

    One sketch per column, built on the long form so that the plan holds a
    single aggregate whatever the number of columns.
    """
    return (_long_form(df, columns).groupBy("column_name")
            .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct")))


def approx_quantiles(df: DataFrame, columns: Named, accuracy: int = 10000) -> DataFrame:
    """Quartiles and median from Greenwald-Khanna sketches; rank error 1 / accuracy."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    wide = df.agg(*[F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias(f"q{i}")
                    for i, (_, col) in enumerate(columns)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.get(F.col(f"q{i}"), 0).alias("q25"),
                 F.get(F.col(f"q{i}"), 1).alias("q50"), F.get(F.col(f"q{i}"), 2).alias("q75"))
        for i, (name, _) in enumerate(columns)])))


def schema_profile(df: DataFrame, columns: Named) -> DataFrame:
    """Per column: position, Spark type name, numeric or categorical role, non-null count."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(col)).alias(f"nn{i}") for i, (_, col) in enumerate(columns)])
    numeric = ("bigint", "int", "smallint", "tinyint", "double", "float")
    entries = []
    for i, (name, col) in enumerate(columns):
        type_name = types[col].simpleString()
        role = "numeric" if type_name in numeric or type_name.startswith("decimal") else "categorical"
        entries.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(type_name).alias("data_type"), F.lit(role).alias("role"),
            F.col(f"nn{i}").cast("bigint").alias("non_null"), F.col("_rows").cast("bigint").alias("rows")))
    return wide.select(F.inline(F.array(*entries)))
