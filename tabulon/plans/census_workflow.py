"""The whole census run and the model's run record.

:func:`census_income_analysis` verifies the files, loads, cleans, profiles,
tests hours by income, trains and scores the model, and writes every result
to one long summary table. Runs are recorded in a lasting table and can be repeated from it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabulon.operators import aggregates, model as M
from tabulon.operators.ranking import exact_roc_auc
from tabulon.plans import census as C
from tabulon.plans import census_model as CM
from tabulon.session import checkpoint_root, folder_names, run_folder
from tabulon.sources import census_files as cf

MODEL_TYPE = "LogisticRegression"
#: Difference between two runs' metrics up to which they count as the same.
SAME_QUALITY = 1e-6


RESULT_SCHEMA = ("train_rows bigint, test_rows bigint, accuracy double, precision double, recall double, "
                 "f1 double, roc_auc double, reload_verified boolean")
RESULT_FIELDS = [f.split()[0] for f in RESULT_SCHEMA.split(", ")]


def model_results(spark: SparkSession, run: CM.ModelRun, folder: str) -> DataFrame:
    """One row: split sizes, test metrics, exact ROC AUC and the reload check.

    Each part is a one-row aggregate; its scalars are gathered on the driver.
    """
    preds = run.predictions().persist()
    metrics = M.binary_metrics(preds).first().asDict()
    auc = exact_roc_auc(preds, C.LABEL, "probability").first()["roc_auc"]
    reload = CM.roundtrip(run, folder, preds).first()["reload_verified"]
    preds.unpersist()
    row = (int(run.sizes["train_rows"]), int(run.sizes["test_rows"]), metrics["accuracy"],
           metrics["precision"], metrics["recall"], metrics["f1"], auc, bool(reload))
    return spark.createDataFrame([row], RESULT_SCHEMA)


def data_files(spark: SparkSession, base: str) -> DataFrame:
    """One row: name and SHA-256 digest of every census file, in order of the names."""
    files = F.struct(F.col("file_name").alias("filename"), "sha256")
    return cf.file_digests(C.lines(spark, base)).agg(F.array_sort(F.collect_list(files)).alias("data_files"))


def run_record(files: DataFrame, results: DataFrame, test_share: float = CM.TEST_SHARE, seed: int = CM.SEED,
               spec: M.FeatureSpec = CM.SPEC) -> DataFrame:
    """The run record: data digests, seed, test share, features, sizes and metrics."""
    values = results.first().asDict()
    types = dict(f.split() for f in RESULT_SCHEMA.split(", "))
    numeric, categorical = (F.array(*[F.lit(name) for name, _ in part]).cast("array<string>") for part in (spec.numeric, spec.categorical))
    return files.select(
        F.lit(MODEL_TYPE).alias("model_type"), "data_files", F.lit(seed).alias("random_state"),
        F.lit(test_share).cast("double").alias("test_size"), numeric.alias("numeric_features"),
        categorical.alias("categorical_features"),
        *[F.lit(values[k]).cast(types[k]).alias(k) for k in RESULT_FIELDS])


def runs_path(spark: SparkSession) -> str:
    """The lasting table of runs, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "tables", "census_model_runs")


def append_run(record: DataFrame) -> str:
    """Append a run record, with the time, to the table of runs."""
    path = runs_path(record.sparkSession)
    record.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)
    return path


def latest_run(files: DataFrame) -> Row | None:
    """The latest recorded run over exactly these data files, of this or an earlier session."""
    spark = files.sparkSession
    if not folder_names(spark, runs_path(spark)):
        return None
    runs = spark.read.option("mergeSchema", "true").parquet(runs_path(spark))
    if "recorded_at" not in runs.columns:
        runs = runs.withColumn("recorded_at", F.lit(None).cast("timestamp"))
    return runs.join(files, "data_files", "left_semi").orderBy(F.desc_nulls_last("recorded_at")).first()


def census_income_model(spark: SparkSession, base: str) -> DataFrame:
    """Train, evaluate, save and reload the income model; record the run."""
    run = CM.train_income_model(spark, base)
    folder = run_folder(spark, "census_income_model")
    results = model_results(spark, run, folder)
    results.write.mode("overwrite").parquet(os.path.join(folder, "results"))
    results = spark.read.parquet(os.path.join(folder, "results"))
    append_run(run_record(data_files(spark, base), results))
    return results


def census_model_run_record(spark: SparkSession, base: str) -> DataFrame:
    """Train and evaluate once, append the run record to the table of runs, return it."""
    run = CM.train_income_model(spark, base)
    folder = run_folder(spark, "census_model_run_record")
    record = run_record(data_files(spark, base), model_results(spark, run, folder))
    record.write.mode("overwrite").parquet(os.path.join(folder, "record"))
    record = spark.read.parquet(os.path.join(folder, "record"))
    append_run(record)
    return record


def census_model_reproduce(spark: SparkSession, base: str) -> DataFrame:
    """Repeat the latest recorded run over the present census files from its record, and compare the two.

    A run is made and recorded first if there is none. The repeated run joins the table of runs.
    """
    folder = run_folder(spark, "census_model_reproduce")
    data_files(spark, base).write.parquet(os.path.join(folder, "files"))
    files = spark.read.parquet(os.path.join(folder, "files"))
    if (old := latest_run(files)) is None:
        append_run(run_record(files, model_results(spark, CM.train_income_model(spark, base), os.path.join(folder, "first"))))
        old = latest_run(files)
    spec = M.FeatureSpec(*([(name, cf.column_of(name)) for name in names] for names in (old["numeric_features"], old["categorical_features"])))
    run = CM.train_income_model(spark, base, old["test_size"], old["random_state"], spec)
    results = model_results(spark, run, folder)
    append_run(run_record(files, results, old["test_size"], old["random_state"], spec))
    new = results.first()
    difference = max(abs(old[name] - new[name]) for name in ("accuracy", "precision", "recall", "f1", "roc_auc"))
    same = difference <= SAME_QUALITY and all(old[name] == new[name] for name in ("train_rows", "test_rows"))
    return spark.createDataFrame(
        [(len(old["data_files"]), old["random_state"], new["train_rows"], new["test_rows"], old["f1"], new["f1"], difference, same)],
        "files bigint, random_state int, train_rows bigint, test_rows bigint, recorded_f1 double, repeated_f1 double, "
        "max_difference double, reproduced boolean")


def shared_model_results(spark: SparkSession, base: str) -> DataFrame:
    """Results of the model that all model jobs share; the run is recorded."""
    results = model_results(spark, CM.model_run(spark, base), run_folder(spark, "census_shared_model"))
    append_run(run_record(data_files(spark, base), results))
    return results


#: Results of a whole run in order: the job of each, its key columns, and whether the model decides it.
RESULTS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], list[str], bool]] = {
    "census_manifest_check": (C.census_manifest_check, ["filename"], False),
    "census_missing_summary": (C.census_missing_summary, ["column_name"], False),
    "census_duplicate_count": (C.census_duplicate_count, [], False),
    "census_class_distribution": (C.census_class_distribution, ["income"], False),
    "census_class_means": (C.census_class_means, ["income"], False),
    "census_numeric_describe": (C.census_numeric_describe, ["column_name"], False),
    "census_categorical_describe": (C.census_categorical_describe, ["column_name"], False),
    "census_cardinality": (C.census_cardinality, ["column_name"], False),
    "census_schema_profile": (C.census_schema_profile, ["column_name"], False),
    "census_correlation_matrix": (C.census_correlation_matrix, ["x", "y"], False),
    "census_target_correlations": (C.census_target_correlations, ["feature"], False),
    "census_income_ttest": (C.census_income_ttest, ["variable"], False),
    "census_age_histogram": (C.census_age_histogram, ["income", "bin"], False),
    "census_age_kde": (C.census_age_kde, ["income", "point"], False),
    "census_education_histogram": (C.census_education_histogram, ["income", "bin"], False),
    "census_hours_box_stats": (C.census_hours_box_stats, ["income"], False),
    "census_rate_by_education": (C.census_rate_by_education, ["education", "education_num"], False),
    "census_rate_by_workclass": (C.census_rate_by_workclass, ["workclass"], False),
    "census_income_model": (shared_model_results, [], True),
    "census_confusion_matrix": (CM.census_confusion_matrix, ["actual", "predicted"], True),
    "census_classification_report": (CM.census_classification_report, ["label"], True),
    "census_top_coefficients": (CM.census_top_coefficients, ["side", "rank"], True),
}
#: Key columns that name a census field; items spell those like the table's columns.
FIELD_NAMES = {"column_name", "x", "y", "feature", "variable"}


def long_form(section: str, result: DataFrame, keys: list[str], from_model: bool) -> DataFrame:
    """(section, item, metric, value, text, model_value): one row for each column of each row that is no key.

    An item is the row's key values joined by '|', or '*' without a key. Numbers are in value and other results in
    text, but those of the model, which a later fit may change, are all in model_value. A null result keeps its row.
    """
    parts = [F.translate(F.col(k), "-", "_") if k in FIELD_NAMES else F.col(k).cast("string") for k in keys]
    cells = []
    for field in result.schema:
        if field.name in keys:
            continue
        column, number = F.col(field.name), isinstance(field.dataType, NumericType)
        cells.append(F.struct(
            F.lit(field.name).alias("metric"), (column if number and not from_model else F.lit(None)).cast("double").alias("value"),
            (column if not number and not from_model else F.lit(None)).cast("string").alias("text"),
            (column if from_model else F.lit(None)).cast("string").alias("model_value")))
    return result.select(F.lit(section).alias("section"), (F.concat_ws("|", *parts) if keys else F.lit("*")).alias("item"), F.inline(F.array(*cells)))


def analyse(spark: SparkSession, base: str, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every result of a whole run, each written below `folder`, and the summary table of them all.

    The jobs share one load, one clean table and one fitted model. Any failed data check stops the run.
    """
    saved, summary = {}, None
    for name, (job, keys, from_model) in RESULTS.items():
        job(spark, base).write.parquet(os.path.join(folder, name))
        saved[name] = spark.read.parquet(os.path.join(folder, name))
        part = long_form(name, saved[name], keys, from_model)
        summary = part if summary is None else summary.unionByName(part)
    summary.write.parquet(os.path.join(folder, "summary"))
    return saved, spark.read.parquet(os.path.join(folder, "summary"))


def census_analysis_summary(spark: SparkSession, base: str) -> DataFrame:
    """Every quality, profile, test, distribution and model result of a whole census run, one row each."""
    return analyse(spark, base, run_folder(spark, "census_analysis_summary"))[1]


def census_income_analysis(spark: SparkSession, base: str) -> DataFrame:
    """The whole census run; returns one row of headline figures.

    Files are verified against the manifest before loading; invalid ones are reported and still load. Any failed data
    check (unknown class, nulls left after filling, a test that cannot run) raises and stops the run. Every result is
    written under the run folder, together with the summary table.
    """
    saved, _ = analyse(spark, base, run_folder(spark, "census_income_analysis"))
    ttest, model = saved["census_income_ttest"].first(), saved["census_income_model"].first()
    rows_loaded, rows_clean = C.loaded(spark, base).count(), C.clean(spark, base).count()
    positive = saved["census_class_distribution"].where(F.col("income") == C.POSITIVE_CLASS).first()
    top = aggregates.argmax_row(saved["census_rate_by_education"], F.col("positives") / F.col("rows"),
                                [F.col("education_num"), F.col("education")]).first()
    strongest = C.strongest_feature_from(saved["census_target_correlations"]).first()
    headline = [(saved["census_manifest_check"].where("valid").count(), rows_loaded, rows_clean, rows_loaded - rows_clean,
                 C.missing_values_total(C.loaded(spark, base)), positive["pct"] if positive else None,
                 top["education"] if top else None, strongest["feature"] if strongest else None,
                 ttest["t"], ttest["p_value"], ttest["cohens_d"], model["accuracy"], model["f1"], model["roc_auc"])]
    return spark.createDataFrame(headline, (
        "files_valid bigint, rows_loaded bigint, rows_clean bigint, duplicates_removed bigint, "
        "missing_values bigint, positive_pct double, top_education string, strongest_feature string, "
        "t double, p_value double, cohens_d double, accuracy double, f1 double, roc_auc double"))
