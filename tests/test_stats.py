"""Statistics against NumPy brute force and tabulated values."""

import math

import numpy as np
import pytest

from tabulon.operators import stats
from tabulon.operators.cleaning import DataQualityError


def frame(spark, rows):
    return spark.createDataFrame(rows, "g string, label int, x double, y double")


ROWS = [("a", 1, 1.0, 2.0), ("a", 1, 2.0, None), ("a", 1, 4.0, 7.0), ("b", 0, 3.0, 1.0), ("b", 0, 3.0, 5.0),
        ("b", 0, 10.0, 2.0), ("b", 0, None, 3.0), ("a", 1, 7.0, 7.5)]


def test_correlation_matrix_pairwise_complete(spark):
    df = frame(spark, ROWS).withColumn("c", F_lit_one())
    out = {(r.x, r.y): r.r for r in stats.correlation_matrix(df, [("x", "x"), ("y", "y"), ("c", "c")]).collect()}
    pairs = [(x, y) for _, _, x, y in ROWS if x is not None and y is not None]
    xs, ys = np.array(pairs).T
    assert out[("x", "y")] == pytest.approx(np.corrcoef(xs, ys)[0, 1])
    assert out[("x", "y")] == out[("y", "x")]
    assert out[("x", "x")] == 1.0 and out[("c", "c")] is None and out[("x", "c")] is None


def F_lit_one():
    from pyspark.sql import functions as F
    return F.lit(1.0)


def test_target_correlation_rank_and_nulls(spark):
    df = frame(spark, ROWS).withColumn("c", F_lit_one())
    rows = stats.target_correlations(df, [("x", "x"), ("c", "c"), ("y", "y")], "label").collect()
    ranks = {r.feature: (r.rank, r.r) for r in rows}
    assert ranks["c"][1] is None and ranks["c"][0] == 3


def test_p_value_matches_table(spark):
    out = spark.range(1).select(stats.student_t_two_sided_p(F_lit(2.228139), F_lit(10.0)).alias("p")).first().p
    assert out == pytest.approx(0.05, abs=1e-6)


def F_lit(v):
    from pyspark.sql import functions as F
    return F.lit(v)


def test_welch_against_formulas(spark):
    rng = np.random.default_rng(7)
    a, b = rng.normal(45, 10, 40), rng.normal(39, 12, 55)
    rows = [("h", 1, float(v), None) for v in a] + [("l", 0, float(v), None) for v in b]
    r = stats.welch_ttest(frame(spark, rows), "x", "label").first()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    pooled = math.sqrt(((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2))
    assert r.t == pytest.approx(t) and r.df == pytest.approx(dof)
    assert r.cohens_d == pytest.approx((a.mean() - b.mean()) / pooled)
    assert r.significant == (r.p_value < 0.05)


@pytest.mark.parametrize("d,label", [(0.1, "very small"), (0.2, "small"), (0.3, "small"), (0.5, "medium"),
                                     (0.6, "medium"), (0.8, "large"), (-0.9, "large")])
def test_effect_labels(spark, d, label):
    assert spark.range(1).select(stats.effect_label(F_lit(d))).first()[0] == label


def test_welch_needs_two_rows_per_group(spark):
    with pytest.raises(DataQualityError):
        stats.welch_ttest(frame(spark, [("a", 1, 1.0, None), ("b", 0, 2.0, None), ("b", 0, 3.0, None)]), "x", "label")


def test_histograms_cover_every_value_and_integrate_to_one(spark):
    df = frame(spark, ROWS)
    dens = stats.class_histogram(df, "x", "g", 3, "density").collect()
    width = (10.0 - 1.0) / 3
    for g in ("a", "b"):
        rows = [r for r in dens if r.g == g]
        assert len(rows) == 3
        assert sum(r.density * width for r in rows) == pytest.approx(1.0)
    by = {(r.g, r.bin): r.rows for r in dens}
    assert by[("a", 1)] == 2 and by[("a", 2)] == 1 and by[("a", 3)] == 1   # 4.0 sits on the edge of bin 2
    assert by[("b", 3)] == 1                                               # the maximum lands in the last bin
    const = stats.class_histogram(frame(spark, [("a", 1, 5.0, None), ("b", 0, 5.0, None)]), "x", "g", 16, "share")
    assert [(r.bin, r.bin_start, r.bin_end, r.share) for r in const.collect()] == [(1, 5.0, 5.0, 1.0)] * 2


def test_kde_matches_brute_force(spark):
    df = frame(spark, ROWS)
    rows = stats.gaussian_kde(df, "x", "g", 5).collect()
    out = {(r.g, r.point): r.density for r in rows}
    grid = np.linspace(1.0, 10.0, 5)
    assert {r.x for r in rows if r.point == 4} == {10.0}    # the last grid point is the maximum itself
    for g in ("a", "b"):
        xs = np.array([x for gg, _, x, _ in ROWS if gg == g and x is not None])
        h = xs.std(ddof=1) * len(xs) ** (-0.2)
        for i, p in enumerate(grid):
            want = np.exp(-((p - xs) / h) ** 2 / 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
            assert out[(g, i)] == pytest.approx(want)


def test_box_stats_against_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 100.0, -50.0, 3.5]
    df = frame(spark, [("a", 1, v, None) for v in vals])
    r = stats.box_stats(df, "x", "g").first()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    iqr = q3 - q1
    inside = [v for v in vals if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    assert r.lower_whisker == min(inside) and r.upper_whisker == max(inside)
    assert r.outliers == len(vals) - len(inside)
