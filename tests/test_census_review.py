"""Class association, drift, cutoffs and feature sets against plain versions on small made-up tables."""

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabulon.operators import association, profile
from tabulon.plans import census_model as CM
from tabulon.plans import census_review


def test_association_with_a_class(spark):
    rows = [("a", "x", None, 1)] * 30 + [("a", "y", None, 0)] * 10 + [("b", "x", "u", 0)] * 20 + [("c", "y", "v", 1)] * 2
    df = spark.createDataFrame(rows, "p string, q string, r string, label int").withColumn("one", F.lit("same"))
    found = {r.column_name: r for r in association.class_association(df, [(c, c) for c in ("one", "r", "q", "p")], "label").collect()}
    n = len(rows)
    chi2 = 0
    for value in "abc":
        for label in (0, 1):
            observed = sum(r[0] == value and r[3] == label for r in rows)
            expected = sum(r[0] == value for r in rows) * sum(r[3] == label for r in rows) / n
            chi2 += (observed - expected) ** 2 / expected
    p = found["p"]
    assert (p.levels, p.df, p.small_cells, p.significant) == (3, 2, 2, True)
    assert p.chi2 == pytest.approx(chi2) and p.cramers_v == pytest.approx(math.sqrt(chi2 / n))
    assert p.p_value == pytest.approx(math.exp(-chi2 / 2))          # the tail for two degrees of freedom
    assert (found["r"].levels, found["r"].chi2, found["r"].cramers_v) == (2, pytest.approx(22), pytest.approx(1.0))
    assert (found["one"].df, found["one"].p_value, found["one"].significant, found["one"].chi2) == (0, None, None, 0)
    assert [name for name, r in sorted(found.items(), key=lambda kv: kv[1].rank)] == ["r", "p", "q", "one"]


def drift_by_hand(old, new, numeric):
    old, given = [v for v in old if v is not None], [v for v in new if v is not None]
    if not given:
        return len(new) - len(given), 0, None
    if numeric:
        share = lambda values, v: sum(x <= v for x in values) / len(values)
        distance = max(abs(share(old, v) - share(given, v)) for v in old + given)
        unseen = sum(not min(old) <= v <= max(old) for v in given)
    else:
        distance = sum(abs(old.count(v) / len(old) - given.count(v) / len(given)) for v in set(old + given)) / 2
        unseen = sum(v not in old for v in given)
    return len(new) - len(given), unseen, pytest.approx(distance)


def test_drift_equals_a_plain_version(spark):
    draw = random.Random(5)
    old = [(draw.choice([None, *range(20)]), draw.choice("abcd")) for _ in range(200)]
    new = ([("f", draw.randint(-5, 30), draw.choice("cdez")) for _ in range(90)] + [("g", 7, None)] * 3
           + [("h", None, "a")] + [("i", v, "b") for v in (25, 26)] + [("j", *row) for row in old])
    found = association.feature_drift(spark.createDataFrame(old, "x int, t string"), spark.createDataFrame(new, "file string, x int, t string"),
                                      [("number", "x")], [("text", "t")], "file")
    rows = {(r.file, r.column_name): (r.rows, r.nulls, r.unseen, r.distance) for r in found.collect()}
    assert len(rows) == 10
    for (file, column), got in rows.items():
        at = 1 if column == "number" else 2
        values = [r[at] for r in new if r[0] == file]
        assert got == (len(values), *drift_by_hand([r[at - 1] for r in old], values, column == "number")), (file, column)


def test_cutoffs_equal_a_plain_version(spark):
    draw = random.Random(2)
    scores = [(draw.choice(["train", "test"]), int(draw.random() < 0.4), p) for p in
              [k / 100 for k in range(101)] + [draw.random() for _ in range(200)] + [math.nextafter(k / 100, 1) for k in range(100)]]
    table = census_review.cutoff_table(spark.createDataFrame(scores, "split string, income_label int, probability double")).orderBy("cutoff_pct").collect()
    assert [r.cutoff_pct for r in table] == list(range(1, 100))

    def f1(split, cutoff):
        rows = [(y, p > cutoff) for s, y, p in scores if s == split]
        hits, chosen, actual = sum(y and s for y, s in rows), sum(s for _, s in rows), sum(y for y, _ in rows)
        return 2 * hits / (chosen + actual), chosen, hits / chosen if chosen else 0, hits / actual

    for row in table:
        cutoff = row.cutoff_pct / 100
        test_f1, selected, precision, recall = f1("test", cutoff)
        assert (row.train_f1, row.selected, row.precision, row.recall, row.f1) == (
            pytest.approx(f1("train", cutoff)[0]), selected, pytest.approx(precision), pytest.approx(recall), pytest.approx(test_f1))
    best = max(row.train_f1 for row in table)
    assert [r.cutoff_pct for r in table if r.chosen] == [min(r.cutoff_pct for r in table if r.train_f1 == best)]


def test_reviews_of_one_model(spark, data_dir, scratch):
    base = data_dir + "/sf0.001"
    run = CM.model_run(spark, base)
    found = {r.feature_set: r for r in census_review.census_feature_review(spark, base).collect()}
    assert {name: r.features for name, r in found.items()} == {
        "all": 14, "without fnlwgt": 13, "without education": 13, "without race and sex": 12}
    whole = CM.census_binary_metrics(spark, base).first()
    assert tuple(found["all"])[4:8] == tuple(whole) and found["all"].roc_auc == CM.census_roc_auc(spark, base).first()[0]
    # A left-out feature has no influence: the same model comes from rows in which it is spoilt.
    spoilt = CM.ModelRun(run.clean, run.split.withColumn("race", F.lit("?")).withColumn("sex", F.lit("?")), run.sizes, run.model, run.fitted)
    again = census_review.review_features(spoilt, {"without race and sex": ["race", "sex"]}, scratch + "/again").first()
    assert again == found["without race and sex"]
    table = {r.cutoff_pct: r for r in census_review.census_cutoff_choice(spark, base).collect()}
    assert (table[50].precision, table[50].recall, table[50].f1) == tuple(whole)[1:]


def test_cutoff_is_saved_with_the_model(spark, data_dir, scratch):
    run = CM.model_run(spark, data_dir + "/sf0.001")
    before = run.predictions().where("prediction = 1").count()
    census_review.with_cutoff(run.model, 0.2).save(scratch + "/model")
    scores = CM.M.score(PipelineModel.load(scratch + "/model"), run.test, ["income_label"])
    assert scores.where("(prediction = 1) != (probability > 0.2)").count() == 0
    assert scores.where("prediction = 1").count() > before == run.predictions().where("prediction = 1").count()


def test_most_frequent_values_and_ties(spark):
    rows = [(1, "b", "m", None), (2, "a", "m", None), (3, "a", "n", None), (4, "b", None, None), (5, "c", "o", None)]
    df = spark.createDataFrame(rows, "pos int, x string, y string, z string")
    found = sorted(map(tuple, profile.describe_categorical(df, [(c, c) for c in "xyz"], ["pos"]).collect()))
    assert found == [("x", 5, 3, "b", 2), ("y", 4, 3, "m", 2)]


def test_schema_and_sketches(spark):
    df = spark.range(1000).select(F.col("id").cast("double").alias("x"), F.when(F.col("id") % 2 == 0, "even").alias("t"), F.lit(1).cast("decimal(5,2)").alias("d"))
    assert list(map(tuple, profile.schema_profile(df, [("x-1", "x"), ("t", "t"), ("d", "d")]).collect())) == [
        ("x-1", 1, "double", "numeric", 1000, 1000), ("t", 2, "string", "categorical", 500, 1000), ("d", 3, "decimal(5,2)", "numeric", 1000, 1000)]
    counts = {r.column_name: r.approx_distinct for r in profile.approx_cardinality(df, [("x", "x"), ("t", "t")]).collect()}
    assert counts["t"] == 1 and counts["x"] == pytest.approx(1000, rel=0.05)
    assert tuple(profile.approx_quantiles(df, [("x", "x")]).first()) == ("x", pytest.approx(250, abs=2), pytest.approx(500, abs=2), pytest.approx(750, abs=2))
