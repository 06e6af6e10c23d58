"""How values go together with a class, and how far new values depart from old ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.ranking import in_ranges, total_below

Named = list[tuple[str, str]]


def value_counts(rows: DataFrame, columns: Named, kind: str, by: list[str]) -> DataFrame:
    """(by, column_name, value, n) of every value that isn't null, read as ``kind``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(c).cast(kind).alias("value")) for name, c in columns])
    return (rows.select(*by, F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def chi_square_tail(chi2: Column, df: Column) -> Column:
    """Chance that a chi-square variable with ``df`` degrees of freedom is at least ``chi2``.

    The regularised upper incomplete gamma function comes from Apache Commons Math, which ships with Spark.
    """
    return F.reflect(F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                     df / F.lit(2.0), chi2 / F.lit(2.0)).cast("double")


def class_association(rows: DataFrame, columns: Named, label: str) -> DataFrame:
    """Pearson's chi-square test of each column against the 0/1 ``label``, ranked by Cramér's V.

    Nulls don't count. A cell is a value with a class; it is small if fewer than 5 rows are expected in it. A column of
    one value has no p-value. Ties keep the order of ``columns``. Only counts per value are joined, never rows.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(c).cast("string").alias("value")) for name, c in columns])
    counted = (rows.select(label, F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("column_name", "value")
               .agg(F.count_if(F.col(label) == 1).alias("n1"), F.count_if(F.col(label) == 0).alias("n0")))
    totals = counted.groupBy("column_name").agg(F.sum("n1").alias("all1"), F.sum("n0").alias("all0"))
    n = (F.col("all1") + F.col("all0")).cast("double")
    chi2, small = F.lit(0.0), F.lit(0)
    for side in "10":
        expected = (F.col("n1") + F.col("n0")) * F.col(f"all{side}") / n
        chi2 += F.coalesce(F.try_divide((F.col(f"n{side}") - expected) ** 2, expected), F.lit(0.0))
        small += (expected < 5).cast("int")
    tests = (counted.join(totals, "column_name").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("levels"), F.sum(chi2).alias("chi2"), F.sum(small).cast("bigint").alias("small_cells"), F.max(n).alias("n"))
        .withColumn("df", F.col("levels") - 1)
        .withColumn("p_value", F.when(F.col("df") > 0, chi_square_tail(F.col("chi2"), F.col("df"))))
        .withColumn("cramers_v", F.least(F.lit(1.0), F.sqrt(F.col("chi2") / F.col("n")))))
    place = F.array_position(F.array(*[F.lit(name) for name, _ in columns]), F.col("column_name"))
    # Ranks a list of columns, never table rows.
    rank = F.row_number().over(Window.orderBy(F.col("cramers_v").desc(), place))
    return tests.select("column_name", "levels", "chi2", "df", "p_value", (F.col("p_value") < 0.05).alias("significant"),
                        "small_cells", "cramers_v", rank.alias("rank"))


def feature_drift(old: DataFrame, new: DataFrame, numeric: Named, categorical: Named, by: str) -> DataFrame:
    """Per group ``by`` of the new rows and column: rows, nulls, rows of unseen values, and distance from the old rows.

    The distance is Kolmogorov's for numbers (the largest gap between the shares of values at most v) and the total
    variation for text. A number is unseen outside the old range, a text if no old row has it. Both tables are counted
    per value first. The old shares only change at old values and the new ones at new values, so the largest gap lies at
    a new value or just before it, and old values are never joined to every group.
    """
    n, seen, below, old_below = F.col("n"), F.col("seen"), F.col("below"), F.col("old_below")
    key = ["column_name", "value"]

    def with_totals(new_counts: DataFrame, old_counts: DataFrame, joined: DataFrame) -> DataFrame:
        old_total = old_counts.groupBy("column_name").agg(F.sum("n").cast("double").alias("old_total"))
        new_total = new_counts.groupBy(by, "column_name").agg(F.sum("n").cast("double").alias("new_total"))
        return joined.join(new_total, [by, "column_name"]).join(old_total, "column_name", "left")

    share = lambda count, total: F.try_divide(count, F.col(total))
    # Numbers.
    new_counts, old_counts = value_counts(new, numeric, "double", [by]), value_counts(old, numeric, "double", [])
    values = (old_counts.unionByName(new_counts.select(*key, F.lit(0).cast("bigint").alias("n")))
              .groupBy(*key).agg(F.sum("n").alias("seen")))
    placed = total_below(in_ranges(values, key, "feature_drift"), ["column_name"], "value", "seen", "old_below")
    joined = total_below(new_counts.join(placed, key), [by, "column_name"], "value", "n", "below")
    gap = F.greatest(F.abs(share(below + n, "new_total") - share(old_below + seen, "old_total")),
                     F.abs(share(below, "new_total") - share(old_below, "old_total")))
    outside = (seen == 0) & ((old_below == 0) | (old_below == F.col("old_total")))
    numbers = with_totals(new_counts, old_counts, joined).groupBy(by, "column_name").agg(
        F.sum(F.when(outside, n).otherwise(0)).alias("unseen"), F.max(gap).alias("distance"))
    # Text.
    new_counts, old_counts = value_counts(new, categorical, "string", [by]), value_counts(old, categorical, "string", [])
    joined = new_counts.join(old_counts.withColumnRenamed("n", "seen"), key, "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    old_share = share(seen, "old_total")
    moved = (F.sum(F.abs(share(n, "new_total") - old_share)) + 1 - F.sum(old_share)) / 2
    texts = with_totals(new_counts, old_counts, joined).groupBy(by, "column_name").agg(
        F.sum(F.when(seen == 0, n).otherwise(0)).alias("unseen"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), moved)).alias("distance"))

    columns = [*numeric, *categorical]
    sizes = new.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null{i}") for i, (_, c) in enumerate(columns)])
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"null{i}").alias("nulls")) for i, (name, _) in enumerate(columns)]
    return (sizes.select(by, "rows", F.inline(F.array(*entries))).join(numbers.unionByName(texts), [by, "column_name"], "left")
            .select(by, "column_name", "rows", "nulls", F.coalesce("unseen", F.lit(0)).cast("bigint").alias("unseen"), "distance"))
