"""Census income model jobs: split, fitted statistics, training, scoring, metrics.

:func:`train_income_model` runs the whole fit once; the registered jobs below
share one fit per application (:func:`model_run`) and each expose one of its
results.  All statistics are fitted on training rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import model as M
from tabulon.operators.ranking import exact_roc_auc
from tabulon.plans import census as C
from tabulon.session import input_state, run_folder
from tabulon.sources import census_files as cf
from tabulon.sources.tables import table_path

SEED = 42
TEST_SHARE = 0.2
SPEC = M.FeatureSpec(numeric=[(f, cf.column_of(f)) for f in cf.NUMERIC_FIELDS],
                     categorical=[(f, cf.column_of(f)) for f in cf.CATEGORICAL_FIELDS])
KEYS = cf.KEY_COLUMNS


@dataclass
class ModelRun:
    """A fitted income model and the frames derived from it."""

    clean: DataFrame
    split: DataFrame
    sizes: dict
    model: PipelineModel
    fitted: M.FittedFeatures

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")

    def predictions(self) -> DataFrame:
        return M.score(self.model, self.test, KEYS + [C.LABEL])


def split_clean_rows(spark: SparkSession, base: str, test_share: float = TEST_SHARE, seed: int = SEED) -> tuple[DataFrame, DataFrame, dict]:
    """Clean rows and their seeded split.

    Every later step (fitted statistics, training, scoring) reads the written
    clean table and tells a row's side from its key, so lineage stays short
    and a lost executor costs a re-read only.
    """
    clean = C.clean(spark, base)
    split, sizes = M.stratified_split(clean, C.LABEL, KEYS, test_share, seed)
    return clean, split, sizes


def train_income_model(spark: SparkSession, base: str, test_share: float = TEST_SHARE, seed: int = SEED,
                       spec: M.FeatureSpec = SPEC) -> ModelRun:
    clean, split, sizes = split_clean_rows(spark, base, test_share, seed)
    train = split.where(F.col("split") == "train")
    train_counts = {c: int(n) for c, n in sizes["train_quotas"].items()}
    model, fitted = M.fit_pipeline(train, spec, C.LABEL, train_counts)
    return ModelRun(clean, split, sizes, model, fitted)


_RUNS: dict[tuple[str, str], ModelRun] = {}


def model_run(spark: SparkSession, base: str) -> ModelRun:
    """The income model of ``base``, fitted once per application and shared by the jobs below.

    Its clean rows are a written table, so the shared run holds no long
    lineage. It is fitted afresh in a new application, or when the census files have changed.
    """
    key = (spark.sparkContext.applicationId, input_state(spark, [table_path(base, "census_lines")]))
    if key not in _RUNS:
        _RUNS[key] = train_income_model(spark, base)
    return _RUNS[key]


# ---------------------------------------------------------------------------
# Registered jobs.

def census_stratified_split(spark: SparkSession, base: str) -> DataFrame:
    _, split, _ = split_clean_rows(spark, base)
    return split.select(*KEYS, C.LABEL, "split")


def _train_rows(spark, base) -> DataFrame:
    _, split, _ = split_clean_rows(spark, base)
    return split.where(F.col("split") == "train")


def census_impute_median(spark: SparkSession, base: str) -> DataFrame:
    medians = M.fit_medians(_train_rows(spark, base), SPEC)
    return spark.createDataFrame([(n, medians[n]) for n, _ in SPEC.numeric], "column_name string, median double")


def census_impute_mode(spark: SparkSession, base: str) -> DataFrame:
    modes = M.fit_modes(_train_rows(spark, base), SPEC)
    return spark.createDataFrame([(n, modes.get(n)) for n, _ in SPEC.categorical], "column_name string, mode string")


def census_standard_scale(spark: SparkSession, base: str) -> DataFrame:
    train = _train_rows(spark, base)
    means, scales = M.fit_scales(train, SPEC, M.fit_medians(train, SPEC))
    return spark.createDataFrame([(n, means[n], scales[n]) for n, _ in SPEC.numeric],
                                 "column_name string, mean double, scale double")


def census_one_hot(spark: SparkSession, base: str) -> DataFrame:
    train = _train_rows(spark, base)
    fitted = M.FittedFeatures({}, {}, {}, M.fit_modes(train, SPEC), {})
    fitted.slots = M.fit_slots(train, SPEC, fitted.modes)
    return M.slot_table(spark, SPEC, fitted)


def census_balanced_weights(spark: SparkSession, base: str) -> DataFrame:
    _, _, sizes = split_clean_rows(spark, base)
    counts = sizes["train_quotas"]
    weights = M.balanced_weights(counts)
    return spark.createDataFrame([(int(c), int(counts[c]), float(weights[c])) for c in sorted(counts)],
                                 "income_label int, train_rows bigint, weight double")


def census_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    run = model_run(spark, base)
    return M.feature_matrix(run.model, run.split, KEYS + ["split", C.LABEL])


def census_logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    run = model_run(spark, base)
    return M.coefficients(run.model, run.fitted.feature_names, spark).drop("position")


def census_top_coefficients(spark: SparkSession, base: str) -> DataFrame:
    run = model_run(spark, base)
    return M.top_coefficients(M.coefficients(run.model, run.fitted.feature_names, spark))


def census_predict_scores(spark: SparkSession, base: str) -> DataFrame:
    return model_run(spark, base).predictions()


def census_binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    return M.binary_metrics(model_run(spark, base).predictions())


def census_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return M.confusion_counts(model_run(spark, base).predictions())


def census_classification_report(spark: SparkSession, base: str) -> DataFrame:
    return M.classification_report(M.confusion_counts(model_run(spark, base).predictions()))


def census_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return exact_roc_auc(model_run(spark, base).predictions(), C.LABEL, "probability")


def roundtrip(run: ModelRun, folder: str, predictions: DataFrame | None = None) -> DataFrame:
    """Save the fitted pipeline, load it back and count differing test predictions.

    ``predictions`` are the fitted model's test predictions when already at hand.
    """
    path = os.path.join(folder, "model")
    run.model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = (predictions if predictions is not None else M.score(run.model, run.test, KEYS)).select(
        *KEYS, "probability", "prediction")
    b = M.score(reloaded, run.test, KEYS).withColumnRenamed("probability", "_p2").withColumnRenamed(
        "prediction", "_y2")
    joined = a.join(b, KEYS, "full")
    differs = ~(F.col("probability").eqNullSafe(F.col("_p2")) & F.col("prediction").eqNullSafe(F.col("_y2")))
    return joined.agg(F.count(F.lit(1)).cast("bigint").alias("test_rows"),
                      F.count_if(differs).cast("bigint").alias("mismatches")).withColumn(
        "reload_verified", F.col("mismatches") == 0)


def census_model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    run = model_run(spark, base)
    return roundtrip(run, run_folder(spark, "census_model_roundtrip"))
