"""Reviews of the census income model: its features, its cutoff, and new data beside the data it was fitted on."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators import association
from tabulon.operators import model as M
from tabulon.operators.ranking import exact_roc_auc
from tabulon.plans import census as C
from tabulon.plans import census_model as CM
from tabulon.session import run_folder
from tabulon.sources import census_files as cf
from tabulon.sources.tables import read_table

#: Features left out in each refit of the model.
FEATURE_SETS = {"all": [], "without fnlwgt": ["fnlwgt"], "without education": ["education"], "without race and sex": ["race", "sex"]}


def census_category_tests(spark: SparkSession, base: str) -> DataFrame:
    """Association of each categorical feature with the income class, strongest first."""
    return association.class_association(C.clean(spark, base), CM.SPEC.categorical, C.LABEL)


def census_drift_check(spark: SparkSession, base: str) -> DataFrame:
    """How far each feature of each new extract departs from the clean rows behind the income model."""
    rows, _ = cf.parse_lines(read_table(spark, base, "census_holdout_lines"))
    new = rows.fillna(C.FILL_VALUE, subset=C.FILLED_COLUMNS)
    return association.feature_drift(C.clean(spark, base), new, CM.SPEC.numeric, CM.SPEC.categorical, "file_name")


def review_features(run: CM.ModelRun, sets: dict[str, list[str]], folder: str) -> DataFrame:
    """Test metrics of the model fitted again without the features that each set leaves out.

    Medians, scales and categories are each feature's own, so those of the whole model serve every set, and each fit
    begins at the whole model's coefficients. The scores of each set are written below ``folder``.
    """
    spark = run.clean.sparkSession
    counts = {label: int(n) for label, n in run.sizes["train_quotas"].items()}
    near = M.named_coefficients(run.model, run.fitted.feature_names)
    found = []
    for number, (name, left_out) in enumerate(sets.items()):
        spec = M.FeatureSpec(*[[pair for pair in pairs if pair[0] not in left_out] for pairs in (CM.SPEC.numeric, CM.SPEC.categorical)])
        model = M.fit_pipeline(run.train, spec, C.LABEL, counts, fitted=run.fitted, near=near)[0] if left_out else run.model
        M.score(model, run.test, [C.LABEL]).write.parquet(f"{folder}/{number}")
        scores = spark.read.parquet(f"{folder}/{number}")
        found.append((name, len(spec.numeric) + len(spec.categorical), run.sizes["train_rows"], run.sizes["test_rows"],
                      *M.binary_metrics(scores).first(), exact_roc_auc(scores, C.LABEL, "probability").first()[0]))
    return spark.createDataFrame(found, "feature_set string, features int, train_rows bigint, test_rows bigint, accuracy double, "
                                        "precision double, recall double, f1 double, roc_auc double")


def census_feature_review(spark: SparkSession, base: str) -> DataFrame:
    """Whether the income model needs sampling weight, the education text, race and sex."""
    return review_features(CM.model_run(spark, base), FEATURE_SETS, run_folder(spark, "census_feature_review"))


def cutoff_table(scores: DataFrame) -> DataFrame:
    """F1 on training rows, and selected rows, precision, recall and F1 on test rows, at cutoffs of 1 to 99 percent.

    ``scores`` has split, income_label and probability. A row is selected at a cutoff below its probability. Rows are
    counted by the highest cutoff that selects them, so that only a hundred counts per class are spread over cutoffs.
    The cutoff of the highest training F1 is chosen, the smallest of several.
    """
    p, guess = F.col("probability"), F.floor(F.col("probability") * 100)
    above = lambda pct: p > pct / F.lit(100.0)
    highest = F.when(above(guess + 1), guess + 1).when(above(guess), guess).otherwise(guess - 1)
    training, positive = F.col("split") == "train", F.col(C.LABEL) == 1
    counted = scores.groupBy(F.greatest(F.lit(0), F.least(F.lit(99), highest)).cast("int").alias("highest")).agg(
        F.count_if(training & positive).alias("train_hits"), F.count_if(training).alias("train_rows"),
        F.count_if(~training & positive).alias("hits"), F.count_if(~training).alias("rows"))
    names = ["train_hits", "train_rows", "hits", "rows"]
    # Every row is selected at a cutoff of 0, which gives the number of positives.
    spread = counted.select(F.explode(F.sequence(F.lit(0), "highest")).alias("cutoff_pct"), *names)
    cutoffs = scores.sparkSession.range(100).select(F.col("id").cast("int").alias("cutoff_pct"))
    at = cutoffs.join(spread.groupBy("cutoff_pct").agg(*[F.sum(c).alias(c) for c in names]), "cutoff_pct", "left").fillna(0)
    ratio = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    train_hits, train_rows, hits, rows = map(F.col, names)
    train_positives, positives = (F.max(c).over(Window.partitionBy()) for c in (train_hits, hits))
    table = at.select(
        "cutoff_pct", ratio(2 * train_hits, train_rows + train_positives).alias("train_f1"), rows.alias("selected"),
        ratio(hits, rows).alias("precision"), ratio(hits, positives).alias("recall"),
        ratio(2 * hits, rows + positives).alias("f1")).where("cutoff_pct > 0")
    best = F.row_number().over(Window.orderBy(F.col("train_f1").desc(), "cutoff_pct"))
    return table.withColumn("chosen", best == 1)


def with_cutoff(model: PipelineModel, cutoff: float) -> PipelineModel:
    """The model with another decision cutoff, which is saved and loaded with it."""
    return PipelineModel(stages=[*model.stages[:-1], model.stages[-1].copy().setThreshold(cutoff)])


def census_cutoff_choice(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of the income model as its cutoff moves; the model is saved with the chosen cutoff."""
    run, folder = CM.model_run(spark, base), run_folder(spark, "census_cutoff_choice")
    cutoff_table(M.score(run.model, run.split, ["split", C.LABEL])).write.parquet(f"{folder}/cutoffs")
    table = spark.read.parquet(f"{folder}/cutoffs")
    with_cutoff(run.model, table.where("chosen").first()["cutoff_pct"] / 100).save(f"{folder}/model")
    return table
