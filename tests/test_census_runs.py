"""Cross-validation, repeated runs and the summary of a whole census run."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabulon.operators import model as M
from tabulon.plans import census as C
from tabulon.plans import census_checks as CK
from tabulon.plans import census_model as CM
from tabulon.plans import census_workflow as W


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_folds_deal_each_class_evenly(spark):
    rows = spark.range(103).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"), (F.col("id") % 3 == 0).cast("int").alias(C.LABEL))
    folds = {row.line_no: (row.fold, row.income_label) for row in CK.in_folds(rows.repartition(5), 5).collect()}
    assert len(folds) == 103 and folds == {row.line_no: (row.fold, row.income_label) for row in CK.in_folds(rows, 5).collect()}
    assert Counter(folds.values()) == {(fold, label): n // 5 + (fold <= n % 5) for label, n in ((1, 35), (0, 68)) for fold in range(1, 6)}


def test_statistics_of_a_fold_never_see_it(spark):
    """Each fold has a category and an outlier of its own, which must be missing from its training set."""
    spec = M.FeatureSpec([("n", "n")], [("k", "k")])
    rows = spark.createDataFrame([(fold, v, f"k{fold}") for fold in (1, 2, 3) for v in (1.0, 2.0, 10.0 ** fold)], "fold int, n double, k string")
    others = F.explode(F.filter(F.sequence(F.lit(1), F.lit(3)), lambda k: k != F.col("fold")))
    fitted = M.fit_features_by(rows.withColumn("trains", others), spec, "trains")
    for fold in (1, 2, 3):
        alone = M.fit_features(rows.where(F.col("fold") != fold), spec)
        assert fitted[fold] == alone and f"k{fold}" not in alone.slots["k"]


def test_cross_validation_tests_every_row_once(spark, base):
    rows = CK.census_cross_validation(spark, base).orderBy("fold").collect()
    total = C.clean(spark, base).count()
    assert [row.fold for row in rows] == [1, 2, 3, 4, 5] and sum(row.test_rows for row in rows) == total
    assert all(row.train_rows + row.test_rows == total and row.roc_auc > 0.7 for row in rows)


def test_a_recorded_run_is_repeated(spark, base):
    W.census_model_run_record(spark, base)
    before = spark.read.parquet(W.runs_path(spark)).count()
    row = W.census_model_reproduce(spark, base).first()
    assert row.reproduced and row.max_difference <= 1e-6 and row.random_state == CM.SEED
    assert spark.read.parquet(W.runs_path(spark)).count() == before + 1
    # A made-up later record of the same files, with another seed: it is the one to repeat next.
    old = spark.read.parquet(W.runs_path(spark)).limit(1).drop("recorded_at")
    W.append_run(old.withColumn("random_state", F.lit(7)))
    assert W.latest_run(W.data_files(spark, base)).random_state == 7
    assert W.latest_run(W.data_files(spark, base).select(F.slice("data_files", 1, 0).alias("data_files"))) is None


def test_summary_holds_each_result_once(spark, base):
    summary = {(row.section, row.item, row.metric): (row.value, row.text, row.model_value) for row in W.census_analysis_summary(spark, base).collect()}
    assert {section for section, _, _ in summary} == set(W.RESULTS)
    expected, compared = {}, ["census_duplicate_count", "census_schema_profile", "census_correlation_matrix", "census_income_ttest",
                              "census_age_kde", "census_rate_by_education", "census_confusion_matrix", "census_top_coefficients"]
    for name in compared:
        job, keys, from_model = W.RESULTS[name]
        for row in job(spark, base).collect():
            item = "|".join(str(row[k]).replace("-", "_") if k in W.FIELD_NAMES else str(row[k]) for k in keys) or "*"
            for metric, value in row.asDict().items():
                if metric not in keys:
                    assert (name, item, metric) not in expected
                    expected[name, item, metric] = (value, from_model)
    assert {key for key in summary if key[0] in compared} == set(expected)
    for key, (value, from_model) in expected.items():
        number, text, model_value = summary[key]
        if value is None:
            assert summary[key] == (None, None, None)
        elif from_model:
            assert (number, text) == (None, None) and model_value == (str(value).lower() if isinstance(value, bool) else model_value)
        elif isinstance(value, (bool, str)):
            assert (number, text, model_value) == (None, str(value).lower() if isinstance(value, bool) else value, None)
        else:
            assert text is model_value is None and number == pytest.approx(value, rel=1e-9)
