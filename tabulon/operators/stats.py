"""Statistics: Pearson correlations, Welch's t-test with Cohen's d, distributions.

Everything is one or two aggregate passes; only a handful of scalars (ranges,
per-class moments) reach the driver to parameterise the next pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.cleaning import DataQualityError
from tabulon.operators.ranking import exact_quantiles


# ---------------------------------------------------------------------------
# Correlation.

def _pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; null for < 2 rows or zero variance."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Long-form matrix (x, y, r) over all ordered pairs, diagonal included.

    Each unordered pair is aggregated once, in a single pass, and mirrored; the
    diagonal is exactly 1 when the column varies.
    """
    aggs, entries = [], []
    for i, (_, a) in enumerate(columns):
        for j, (_, b) in enumerate(columns):
            if j >= i:
                aggs.append(_pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{i}_{j}"))
    wide = df.agg(*aggs)
    for i, (na, _) in enumerate(columns):
        for j, (nb, _) in enumerate(columns):
            key = f"r{min(i, j)}_{max(i, j)}"
            r = F.col(key)
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            entries.append(F.struct(F.lit(na).alias("x"), F.lit(nb).alias("y"), r.alias("r")))
    return wide.select(F.inline(F.array(*entries)))


def target_correlations(df: DataFrame, features: list[tuple[str, str]], target: str) -> DataFrame:
    """Each feature's r with ``target``, ranked by |r| (nulls last, ties by list order)."""
    wide = df.agg(*[_pearson(F.col(col).cast("double"), F.col(target).cast("double")).alias(f"r{i}")
                    for i, (_, col) in enumerate(features)])
    rows = wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"r{i}").alias("r"), F.lit(i).alias("_pos"))
        for i, (name, _) in enumerate(features)])))
    # Ranks a feature-sized list, never table rows.
    order = Window.orderBy(F.abs("r").desc_nulls_last(), "_pos")
    return rows.withColumn("rank", F.row_number().over(order)).drop("_pos")


# ---------------------------------------------------------------------------
# Welch's t-test and Cohen's d.

def effect_label(d: Column) -> Column:
    """Size label of Cohen's d by its absolute value."""
    a = F.abs(d)
    return (F.when(a < 0.2, "very small").when(a < 0.5, "small").when(a < 0.8, "medium")
            .otherwise("large"))


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student t tail: the regularised incomplete beta I_x(df/2, 1/2), x = df/(df+t^2).

    Evaluated by Apache Commons Math on the JVM, which ships with Spark.
    """
    x = dof / (dof + t * t)
    return F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x, dof / 2.0, F.lit(0.5)).cast("double")


def welch_ttest(df: DataFrame, value: str, group: str, high=1, low=0,
                variable_name: str | None = None) -> DataFrame:
    """Welch's two-sided t-test of ``value`` between ``group == high`` and ``group == low``.

    Rows with a null value are dropped.  Raises when a group has fewer than 2
    rows or the pooled deviation is 0 or not finite.
    """
    v = F.col(value).cast("double")
    g = F.col(group)
    present = df.where(F.col(value).isNotNull())
    m = present.agg(
        F.count_if(g == high).alias("n1"), F.count_if(g == low).alias("n0"),
        F.avg(F.when(g == high, v)).alias("mean1"), F.avg(F.when(g == low, v)).alias("mean0"),
        F.stddev_samp(F.when(g == high, v)).alias("sd1"), F.stddev_samp(F.when(g == low, v)).alias("sd0"),
    ).first()
    if m["n1"] < 2 or m["n0"] < 2:
        raise DataQualityError(f"each group needs 2 rows; got n1={m['n1']}, n0={m['n0']}")
    pooled = math.sqrt(((m["n1"] - 1) * m["sd1"] ** 2 + (m["n0"] - 1) * m["sd0"] ** 2)
                       / (m["n1"] + m["n0"] - 2))
    if pooled == 0 or not math.isfinite(pooled):
        raise DataQualityError(f"pooled deviation is {pooled}; Cohen's d is undefined")
    spark = df.sparkSession
    base = spark.createDataFrame(
        [(variable_name or value, m["n1"], m["n0"], m["mean1"], m["mean0"], m["sd1"], m["sd0"])],
        "variable string, n1 bigint, n0 bigint, mean1 double, mean0 double, sd1 double, sd0 double")
    a = F.col("sd1") ** 2 / F.col("n1")
    b = F.col("sd0") ** 2 / F.col("n0")
    diff = F.col("mean1") - F.col("mean0")
    t = diff / F.sqrt(a + b)
    dof = (a + b) ** 2 / (a ** 2 / (F.col("n1") - 1) + b ** 2 / (F.col("n0") - 1))
    pooled_sd = F.sqrt(((F.col("n1") - 1) * F.col("sd1") ** 2 + (F.col("n0") - 1) * F.col("sd0") ** 2)
                       / (F.col("n1") + F.col("n0") - 2))
    out = base.select("*", diff.alias("mean_diff"), t.alias("t"), dof.alias("df"),
                      (diff / pooled_sd).alias("cohens_d"))
    out = out.withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df")))
    return out.select("variable", "n1", "n0", "mean1", "mean0", "sd1", "sd0", "mean_diff", "t", "df",
                      "p_value", (F.col("p_value") < 0.05).alias("significant"), "cohens_d",
                      effect_label(F.col("cohens_d")).alias("effect_label"))


# ---------------------------------------------------------------------------
# Distributions.

def _range(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    r = df.agg(F.min(F.col(column).cast("double")).alias("lo"),
               F.max(F.col(column).cast("double")).alias("hi")).first()
    return r["lo"], r["hi"]


def equal_width_bin(x: Column, lo: float, width: float, bins: int) -> Column:
    """1-based bin of ``x`` for edges lo + i * width; the last bin also holds the maximum.

    The arithmetic guess is corrected against the edges themselves, so a value
    exactly on an edge always lands in the bin that starts there.
    """
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1))
    start = F.lit(lo) + guess * F.lit(width)
    end = F.lit(lo) + (guess + 1) * F.lit(width)
    fixed = (F.when(x < start, guess - 1)
             .when((x >= end) & (guess < bins - 1), guess + 1)
             .otherwise(guess))
    return (F.greatest(F.least(fixed, F.lit(bins - 1)), F.lit(0)) + 1).cast("int")


def class_histogram(df: DataFrame, value: str, class_column: str, bins: int,
                    measure: str) -> DataFrame:
    """Equal-width histogram per class on bins shared by all classes, empty bins included.

    ``measure`` is 'density' (rows / (class rows * width)) or 'share' (rows / class rows).
    When every value is equal there is one bin of width 1.
    """
    present = df.where(F.col(value).isNotNull())
    lo, hi = _range(present, value)
    if lo is None:
        schema = (f"{class_column} string, bin int, bin_start double, bin_end double, rows bigint, "
                  f"{measure} double")
        return df.sparkSession.createDataFrame([], schema)
    if hi == lo:
        bins, width = 1, 1.0
    else:
        width = (hi - lo) / bins
    x = F.col(value).cast("double")
    binned = present.select(F.col(class_column), equal_width_bin(x, lo, width, bins).alias("bin"))
    counts = binned.groupBy(class_column, "bin").agg(F.count(F.lit(1)).alias("rows"))
    classes = counts.groupBy(class_column).agg(F.sum("rows").alias("_class_rows"))
    grid = classes.select(class_column, "_class_rows",
                          F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, [class_column, "bin"], "left").fillna(0, subset=["rows"])
    bin_start = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    bin_end = F.lit(hi) if bins == 1 else F.lit(lo) + F.col("bin") * F.lit(width)
    if measure == "density":
        m = F.col("rows") / (F.col("_class_rows") * F.lit(width))
    else:
        m = F.col("rows") / F.col("_class_rows")
    return full.select(class_column, "bin", bin_start.alias("bin_start"), bin_end.alias("bin_end"),
                       F.col("rows").cast("bigint"), m.cast("double").alias(measure))


def gaussian_kde(df: DataFrame, value: str, class_column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per class with Scott's bandwidth, on a shared grid.

    Values are first counted per (class, value); each distinct value then adds
    its weighted kernel to the ``points`` grid cells, and cells are summed.  The
    work is grid size times distinct values, independent of the row count.
    """
    present = df.where(F.col(value).isNotNull())
    lo, hi = _range(present, value)
    spark = df.sparkSession
    schema = f"{class_column} string, point int, x double, density double"
    if lo is None:
        return spark.createDataFrame([], schema)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    x = F.col(value).cast("double")
    moments = present.groupBy(class_column).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(x).alias("_s"))
    bandwidth = F.when((F.col("_n") >= 2) & (F.col("_s") > 0),
                       F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    moments = moments.withColumn("_h", bandwidth)
    counts = present.groupBy(class_column, x.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    # Per-class moments are one row per class: a broadcast of a domain-sized table.
    weighted = counts.join(F.broadcast(moments), class_column)
    grid = F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_i")
    expanded = weighted.where(F.col("_h").isNotNull()).select(
        class_column, "_v", "_c", "_n", "_h", grid)
    # Evenly spaced with both ends included: the last point is the maximum itself.
    grid_x = F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("point") * F.lit(step))
    z = (grid_x - F.col("_v")) / F.col("_h")
    contrib = F.col("_c") * F.exp(-(z * z) / 2.0)
    sums = expanded.groupBy(class_column, "point").agg(F.sum(contrib).alias("_sum"))
    full = (moments.select(class_column, "_n", "_h",
                           F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_i"))
            .join(sums, [class_column, "point"], "left"))
    density = F.when(F.col("_h").isNotNull(),
                     F.coalesce(F.col("_sum"), F.lit(0.0))
                     / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))))
    return full.select(class_column, F.col("point").cast("int"), grid_x.alias("x"),
                       density.cast("double").alias("density"))


def box_stats(df: DataFrame, value: str, class_column: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per class (exact quartiles)."""
    present = df.where(F.col(value).isNotNull())
    v = F.col(value).cast("double")
    quart = exact_quantiles(present, [(value, value)], [0.25, 0.5, 0.75], by=class_column).select(
        class_column, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    # One row per class: a domain-sized broadcast.
    joined = present.select(class_column, v.alias("_v")).join(F.broadcast(quart), class_column)
    whiskers = joined.groupBy(class_column).agg(
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < low_fence) | (F.col("_v") > high_fence)).cast("bigint").alias("outliers"))
    return quart.join(whiskers, class_column).select(
        class_column, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")
