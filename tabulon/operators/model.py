"""Features, class-balanced logistic regression and exact evaluation, on MLlib.

Fitted statistics (medians, centres, scales, modes and category slots) are
computed by aggregates over the training rows and stored inside pipeline
stages, so a saved :class:`PipelineModel` carries everything it needs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators import logistic
from tabulon.operators.ranking import class_quotas, exact_quantiles, seeded_hash, take_smallest_per_group


@dataclass
class FeatureSpec:
    """Feature columns as (written name, table column) pairs."""

    numeric: list[tuple[str, str]]
    categorical: list[tuple[str, str]]


@dataclass
class FittedFeatures:
    """Statistics learned from the training rows."""

    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    modes: dict[str, str]
    slots: dict[str, list[str]]
    feature_names: list[str] = field(default_factory=list)


# ---------------------------------------------------------------------------
# Split.

def stratified_split(df: DataFrame, label: str, key_columns: list[str], test_share: float,
                     seed: int) -> tuple[DataFrame, dict]:
    """Add ``split`` ('train' or 'test') with exact per-class training counts.

    Rows are ordered within their class by a seeded hash of the key, so the
    split is a function of the seed and the keys only.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = class_quotas(counts, test_share)
    hashed = df.withColumn("_h", seeded_hash(seed, key_columns))
    flagged = take_smallest_per_group(hashed, label, quotas, "_h", key_columns, "_train")
    out = flagged.withColumn("split", F.when(F.col("_train"), "train").otherwise("test")).drop("_h", "_train")
    sizes = {"train_rows": sum(quotas.values()), "test_rows": sum(counts.values()) - sum(quotas.values()),
             "class_counts": counts, "train_quotas": quotas}
    return out, sizes


# ---------------------------------------------------------------------------
# Fitted statistics.

def fit_medians(train: DataFrame, spec: FeatureSpec) -> dict[str, float]:
    """Exact median (mean of the middle pair when even) of each numeric feature."""
    return _medians(train.withColumn("_set", F.lit(0)), spec, "_set").get(0, dict.fromkeys(dict(spec.numeric)))


def fit_scales(train: DataFrame, spec: FeatureSpec, medians: dict[str, float]) -> tuple[dict, dict]:
    """Mean and population deviation (1 when 0) after median imputation."""
    return _scales(train.withColumn("_set", F.lit(0)), spec, "_set", {0: medians})[0]


def fit_modes(train: DataFrame, spec: FeatureSpec) -> dict[str, str]:
    """Most frequent non-null value per categorical feature; ties to the smallest value."""
    counts = _category_counts(train.withColumn("_set", F.lit(0)), spec, "_set").get(0, {})
    return {n: _mode(counts[n]) for n, _ in spec.categorical if counts.get(n)}


def fit_slots(train: DataFrame, spec: FeatureSpec, modes: dict[str, str]) -> dict[str, list[str]]:
    """Distinct training values (after mode imputation) per feature, in UTF-8 byte order."""
    counts = _category_counts(train.withColumn("_set", F.lit(0)), spec, "_set").get(0, {})
    return {n: _in_byte_order(counts.get(n, {})) for n, _ in spec.categorical}


def _medians(rows: DataFrame, spec: FeatureSpec, by: str, sets: Column | None = None) -> dict:
    found: dict = {}
    for r in exact_quantiles(rows, spec.numeric, [0.5], by=by, sets=sets).collect():
        found.setdefault(r[by], dict.fromkeys(dict(spec.numeric)))[r["column_name"]] = r["q0"]
    return found


def _scales(rows: DataFrame, spec: FeatureSpec, by: str, medians: dict) -> dict:
    aggs = []
    for i, (name, c) in enumerate(spec.numeric):
        median = F.lit(None).cast("double")
        for key, values in medians.items():
            median = F.when(F.col(by) == F.lit(key), F.lit(values[name])).otherwise(median)
        filled = F.coalesce(F.col(c).cast("double"), median)
        aggs += [F.avg(filled).alias(f"a{i}"), F.stddev_pop(filled).alias(f"s{i}")]
    names = list(enumerate(dict(spec.numeric)))
    return {r[by]: ({name: r[f"a{i}"] for i, name in names}, {name: r[f"s{i}"] or 1.0 for i, name in names})
            for r in rows.groupBy(by).agg(*aggs).collect()}


def _category_counts(rows: DataFrame, spec: FeatureSpec, by: str, sets: Column | None = None) -> dict:
    """Rows per value of each categorical feature, nulls left out."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(c).alias("value")) for n, c in spec.categorical])
    counted = (rows.select(by, F.inline(pairs)).where(F.col("value").isNotNull())
               .groupBy(by, "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    if sets is not None:
        counted = counted.withColumn(by, F.explode(sets)).groupBy(by, "column_name", "value").agg(F.sum("n").alias("n"))
    found: dict = {}
    for r in counted.collect():
        found.setdefault(r[by], {}).setdefault(r["column_name"], {})[r["value"]] = r["n"]
    return found


def _mode(counts: dict[str, int]) -> str:
    return min(counts, key=lambda value: (-counts[value], value.encode()))


def _in_byte_order(values) -> list[str]:
    return sorted(values, key=str.encode)


def fit_features_by(rows: DataFrame, spec: FeatureSpec, by: str, sets: Column | None = None) -> dict:
    """The statistics of each set of training rows; the sets are told apart by the column `by` and share every pass.

    Where rows belong to several sets, `sets` gives the array of them for a value of `by`. Values are then counted
    before the counts are handed to the sets.
    """
    medians = _medians(rows, spec, by, sets)
    scales = _scales(rows if sets is None else rows.withColumn(by, F.explode(sets)), spec, by, medians)
    counts = _category_counts(rows, spec, by, sets)
    fitted = {}
    for key, (means, deviations) in scales.items():
        modes = {n: _mode(values) for n, values in counts.get(key, {}).items()}
        slots = {n: _in_byte_order(counts.get(key, {}).get(n, {})) for n, _ in spec.categorical}
        fitted[key] = FittedFeatures(medians[key], means, deviations, modes, slots, feature_names(spec, slots))
    return fitted


def feature_names(spec: FeatureSpec, slots: dict[str, list[str]]) -> list[str]:
    return [f"numeric__{n}" for n, _ in spec.numeric] + [f"categorical__{n}_{v}" for n, _ in spec.categorical for v in slots[n]]


def fit_features(train: DataFrame, spec: FeatureSpec) -> FittedFeatures:
    """The statistics of one set of training rows."""
    return fit_features_by(train.withColumn("_set", F.lit(0)), spec, "_set")[0]


def slot_table(spark, spec: FeatureSpec, fitted: FittedFeatures) -> DataFrame:
    """(column_name, value, slot, feature_name), slots numbered across features."""
    rows, slot = [], 0
    for n, _ in spec.categorical:
        for v in fitted.slots[n]:
            rows.append((n, v, slot, f"categorical__{n}_{v}"))
            slot += 1
    return spark.createDataFrame(rows, "column_name string, value string, slot int, feature_name string")


# ---------------------------------------------------------------------------
# Pipeline.

def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float | None) -> str:
    """A double literal that reads back bit for bit (or NULL)."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST('{float(value)!r}' AS DOUBLE)"


def _prepare_statement(spec: FeatureSpec, fitted: FittedFeatures) -> str:
    """SQL of the imputation and scaling stage, with the fitted constants inlined."""
    parts = ["*"]
    for name, c in spec.numeric:
        parts.append(f"(coalesce(CAST(`{c}` AS DOUBLE), {_sql_double(fitted.medians[name])}) - "
                     f"{_sql_double(fitted.means[name])}) / {_sql_double(fitted.scales[name])} "
                     f"AS `_num_{c}`")
    for name, c in spec.categorical:
        mode = fitted.modes.get(name)
        fill = _sql_string(mode) if mode is not None else "NULL"
        parts.append(f"coalesce(`{c}`, {fill}) AS `_cat_{c}`")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def feature_stages(spec: FeatureSpec, fitted: FittedFeatures) -> list:
    """Imputation and scaling, one indexer and one-hot encoder per category, assembler.

    Indexers send unseen values to one extra last index, which the encoder
    drops (``dropLast``), so an unseen category encodes as all zeros.
    """
    stages = [SQLTransformer(statement=_prepare_statement(spec, fitted))]
    encoded = []
    for name, c in spec.categorical:
        stages.append(StringIndexerModel.from_labels(
            fitted.slots[name], inputCol=f"_cat_{c}", outputCol=f"_idx_{c}", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_idx_{c}", outputCol=f"_ohe_{c}", dropLast=True,
                                    handleInvalid="error"))
        encoded.append(f"_ohe_{c}")
    stages.append(VectorAssembler(inputCols=[f"_num_{c}" for _, c in spec.numeric] + encoded,
                                  outputCol="features", handleInvalid="error"))
    return stages


def balanced_weights(class_counts: dict) -> dict:
    """Row weight n / (2 * n_class) per class."""
    n = sum(class_counts.values())
    k = len(class_counts)
    return {c: n / (k * m) for c, m in class_counts.items()}


def weight_column(label: str, weights: dict):
    expr = F.lit(None).cast("double")
    for c, w in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(w)).otherwise(expr)
    return expr


def fit_pipeline(train: DataFrame, spec: FeatureSpec, label: str, class_counts: dict, c_value: float = 1.0,
                 fitted: FittedFeatures | None = None, near: dict[str, float] | None = None) -> tuple[PipelineModel, FittedFeatures]:
    """Fit features and a class-balanced L2 logistic regression on the training rows.

    The coefficients minimise |b|^2 / 2 + C * sum of weight * log loss over the features as scaled here; the intercept
    is not penalised. `fitted` holds the features' statistics if they are known already. `near` has the coefficients of
    a similar model by feature name (see :func:`named_coefficients`), from which the fit takes fewer passes to the same minimum.
    """
    fitted = fitted or fit_features(train, spec)
    features = Pipeline(stages=feature_stages(spec, fitted)).fit(train)
    numbers = F.array(*[F.col(f"_num_{c}") for _, c in spec.numeric]).cast("array<double>")
    slots = F.array(*[F.col(f"_idx_{c}") for _, c in spec.categorical]).cast("array<int>")
    prepared = features.transform(train).select(
        numbers.alias("numbers"), slots.alias("slots"), F.col(label).cast("double").alias("label"),
        weight_column(label, balanced_weights(class_counts)).alias("weight"))
    start = near and np.array([near.get(name, 0.0) for name in [*feature_names(spec, fitted.slots), "intercept"]])
    coefficients, intercept, _ = logistic.fit(
        prepared, len(spec.numeric), [len(fitted.slots[n]) for n, _ in spec.categorical], c_value, start=start)
    return PipelineModel(stages=features.stages + [linear_model(coefficients, intercept)]), fitted


def linear_model(coefficients, intercept: float) -> LogisticRegressionModel:
    """MLlib's own model with the given coefficients, so that scoring, saving and loading are MLlib's."""
    vector = _py2java(SparkContext.getOrCreate(), Vectors.dense(coefficients))
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", f"LogisticRegression_{uuid.uuid4().hex[:12]}", vector, float(intercept))
    model._resetUid(model._java_obj.uid())
    return (model.setFeaturesCol("features").setPredictionCol("_prediction").setProbabilityCol("_probability")
            .setRawPredictionCol("_raw"))


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Keep columns plus positive-class probability and 0/1 prediction."""
    out = model.transform(rows)
    return out.select(*keep, vector_to_array("_probability")[1].alias("probability"),
                      F.col("_prediction").cast("int").alias("prediction"))


def feature_matrix(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Keep columns plus the assembled feature vector as array<double>."""
    prepared = PipelineModel(stages=model.stages[:-1]).transform(rows)
    return prepared.select(*keep, vector_to_array("features").alias("features"))


def named_coefficients(model: PipelineModel, names: list[str]) -> dict[str, float]:
    """Coefficient of each feature name, and the intercept."""
    return dict(zip(names, model.stages[-1].coefficients.toArray().tolist(), strict=True)) | {"intercept": model.stages[-1].intercept}


def coefficients(model: PipelineModel, names: list[str], spark) -> DataFrame:
    """(feature_name, coefficient, position) plus an 'intercept' row (position -1)."""
    lr = model.stages[-1]
    values = lr.coefficients.toArray().tolist()
    if len(values) != len(names):
        raise ValueError(f"{len(values)} coefficients for {len(names)} feature names")
    rows = [(n, float(v), i) for i, (n, v) in enumerate(zip(names, values))]
    rows.append(("intercept", float(lr.intercept), -1))
    return spark.createDataFrame(rows, "feature_name string, coefficient double, position int")


# ---------------------------------------------------------------------------
# Evaluation.

def confusion_counts(predictions: DataFrame, label: str = "income_label",
                     prediction: str = "prediction") -> DataFrame:
    """Exactly four rows (actual, predicted, rows), zero cells included, from one pass."""
    a, p = F.col(label), F.col(prediction)
    wide = predictions.agg(*[F.count_if((a == i) & (p == j)).alias(f"c{i}{j}")
                             for i in (0, 1) for j in (0, 1)])
    cells = F.array(*[F.struct(F.lit(i).alias("actual"), F.lit(j).alias("predicted"),
                               F.col(f"c{i}{j}").cast("bigint").alias("rows"))
                      for i in (0, 1) for j in (0, 1)])
    return wide.select(F.inline(cells))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(predictions: DataFrame, label: str = "income_label",
                   prediction: str = "prediction") -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 (0 when undefined)."""
    a, p = F.col(label), F.col(prediction)
    c = predictions.agg(F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
                        F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 0) & (p == 0)).alias("tn"))
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return c.select(_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"), _ratio(tp, tp + fp).alias("precision"),
                    _ratio(tp, tp + fn).alias("recall"), _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    wide = confusion.agg(*[F.sum(F.when((F.col("actual") == i) & (F.col("predicted") == j), F.col("rows"))
                                 .otherwise(0)).alias(f"c{i}{j}") for i in (0, 1) for j in (0, 1)])
    per_class = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        per_class.append((_ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn), tp + fn))
    entries = [F.struct(F.lit(str(k)).alias("label"), pr.alias("precision"), rc.alias("recall"),
                        f1.alias("f1"), sup.cast("bigint").alias("support"))
               for k, (pr, rc, f1, sup) in enumerate(per_class)]
    total = per_class[0][3] + per_class[1][3]
    entries.append(F.struct(F.lit("macro avg").alias("label"),
                            ((per_class[0][0] + per_class[1][0]) / 2).alias("precision"),
                            ((per_class[0][1] + per_class[1][1]) / 2).alias("recall"),
                            ((per_class[0][2] + per_class[1][2]) / 2).alias("f1"),
                            total.cast("bigint").alias("support")))

    def weighted(i):
        return _ratio(per_class[0][i] * per_class[0][3] + per_class[1][i] * per_class[1][3], total)

    entries.append(F.struct(F.lit("weighted avg").alias("label"), weighted(0).alias("precision"),
                            weighted(1).alias("recall"), weighted(2).alias("f1"),
                            total.cast("bigint").alias("support")))
    return wide.select(F.inline(F.array(*entries)))


def top_coefficients(coefs: DataFrame, k: int = 10) -> DataFrame:
    """The k largest (side 'top') and k smallest ('bottom') coefficients."""
    body = coefs.where(F.col("position") >= 0)
    top = body.orderBy(F.col("coefficient").desc(), "position").limit(k)
    bottom = body.orderBy(F.col("coefficient").asc(), "position").limit(k)
    from pyspark.sql import Window
    t = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("coefficient").desc(), "position")))
    b = bottom.withColumn("rank", F.row_number().over(Window.orderBy(F.col("coefficient").asc(), "position")))
    return (t.select(F.lit("top").alias("side"), "rank", "feature_name", "coefficient")
            .unionByName(b.select(F.lit("bottom").alias("side"), "rank", "feature_name", "coefficient")))
