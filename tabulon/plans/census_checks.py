"""Census checks beyond the test split: the written clean table, hold-out extracts, groups of people, cross-validation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import model as M
from tabulon.operators.cleaning import DataQualityError, binary_label
from tabulon.operators.ranking import exact_roc_auc, places_in_groups, seeded_hash
from tabulon.plans import census as C
from tabulon.plans import census_model as CM
from tabulon.session import run_folder
from tabulon.sources import census_files as cf
from tabulon.sources.tables import read_table


def table_measures(rows: DataFrame, columns: list[str], class_column: str, fill: dict[str, str]) -> dict:
    """Rows, nulls, surplus copies and classes of a table; copies are counted once nulls are filled by ``fill``."""
    nulls = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    filled = [F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c) for c in columns]
    groups = rows.select(*filled, nulls.alias("_nulls")).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_nulls").alias("_nulls"))
    found = groups.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("_nulls"), F.lit(0)).alias("nulls"),
                       F.count(F.lit(1)).alias("distinct"), F.count_distinct(class_column).alias("classes"),
                       F.min(class_column).alias("least"), F.max(class_column).alias("most")).first().asDict()
    return found | {"duplicates": found["rows"] - found["distinct"], "columns": len(columns)}


def clean_check(before: DataFrame, after: DataFrame) -> DataFrame:
    """Quality measures of the ingested rows and of the clean table; raises if the clean table fails one."""
    columns = [c for c in after.columns if c not in cf.KEY_COLUMNS]
    old = table_measures(before, cf.CENSUS_COLUMNS, "income", dict.fromkeys(C.FILLED_COLUMNS, C.FILL_VALUE))
    new = table_measures(after, columns, C.LABEL, {})
    passed = {
        "rows": old["rows"] - new["rows"] == old["duplicates"],
        "columns": sorted(columns) == sorted([*cf.CENSUS_COLUMNS, C.LABEL]),
        "nulls": new["nulls"] == 0,
        "duplicates": new["duplicates"] == 0,
        "classes": (new["classes"], new["least"], new["most"]) == (2, 0, 1),
    }
    if not all(passed.values()):
        raise DataQualityError(f"the clean table fails on {[name for name, ok in passed.items() if not ok]}")
    return before.sparkSession.createDataFrame([(name, old[name], new[name], ok) for name, ok in passed.items()],
                                               "measure string, before bigint, after bigint, passed boolean")


def census_clean_check(spark: SparkSession, base: str) -> DataFrame:
    """Quality of the clean census table as written, beside that of the rows it was made from."""
    return clean_check(C.ingested(spark, base).rows, C.census_clean(spark, base))


def group_decisions(clean: DataFrame, predictions: DataFrame, attributes: list[str]) -> DataFrame:
    """Per attribute and value: share of positives among clean rows, and the model's decisions on test rows.

    Both tables are counted once per combination of attributes; only those few counts are regrouped.
    """
    actual, chosen = F.col(C.LABEL) == 1, F.col("prediction") == 1
    everyone = clean.groupBy(*attributes).agg(F.count(F.lit(1)).alias("rows"), F.count_if(actual).alias("positives"))
    tested = predictions.groupBy(*attributes).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(chosen).alias("selected"), F.count_if(actual).alias("actual"),
        F.count_if(actual & chosen).alias("hits"), F.count_if(~actual & chosen).alias("false_alarms"))
    counts = ["rows", "positives", "test_rows", "selected", "actual", "hits", "false_alarms"]
    each = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in attributes]))
    total = (everyone.join(tested, attributes, "left").select(*counts, each).groupBy("attribute", "group_value")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))
    share = lambda part, whole, scale=1.0: F.try_divide(F.lit(scale) * part, whole.cast("double"))
    c = {name: F.col(name) for name in counts}
    return total.select(
        "attribute", "group_value", "rows", share(c["positives"], c["rows"], 100.0).alias("positive_pct"), "test_rows",
        share(c["selected"], c["test_rows"], 100.0).alias("selected_pct"), share(c["hits"], c["actual"]).alias("recall"),
        share(c["false_alarms"], c["test_rows"] - c["actual"]).alias("false_positive_rate"))


def census_bias_check(spark: SparkSession, base: str) -> DataFrame:
    """Decisions of the income model on its test rows, compared between groups of sex and of race."""
    run = CM.model_run(spark, base)
    return group_decisions(run.clean, M.score(run.model, run.test, ["sex", "race", C.LABEL]), ["sex", "race"])


def evaluate_holdout(lines: DataFrame, model: PipelineModel, folder: str) -> DataFrame:
    """One row: fate of all hold-out lines, and metrics of ``model`` on those of a known class.

    A class may end in a period. Writes the rejected lines with their reason, the rows of unknown class and the
    scored rows below ``folder``.
    """
    spark = lines.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows, rejected = cf.parse_lines(lines)
    rows = rows.withColumn("income", F.regexp_replace("income", r"\.\z", ""))
    known = F.coalesce(F.col("income").isin(C.NEGATIVE_CLASS, C.POSITIVE_CLASS), F.lit(False))
    labelled = rows.where(known).fillna(C.FILL_VALUE, subset=C.FILLED_COLUMNS).withColumn(
        C.LABEL, binary_label(F.col("income"), C.POSITIVE_CLASS))
    quarantined = kept(rejected, "quarantine").count()
    unknown = kept(rows.where(~known), "unknown_class").count()
    scores = kept(M.score(model, labelled, CM.KEYS + [C.LABEL]), "scores")
    counts = scores.agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col(C.LABEL) == 1).alias("positives"))
    return (counts.crossJoin(M.binary_metrics(scores)).crossJoin(exact_roc_auc(scores, C.LABEL, "probability"))
            .select((F.col("scored") + quarantined + unknown).alias("lines"), F.lit(quarantined).cast("bigint").alias("quarantined"),
                    F.lit(unknown).cast("bigint").alias("unknown_class"), "scored", "positives",
                    "accuracy", "precision", "recall", "f1", "roc_auc"))


def census_holdout_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """The income model, saved and loaded, on extracts that took no part in fitting it."""
    folder = run_folder(spark, "census_holdout_evaluation")
    CM.model_run(spark, base).model.save(f"{folder}/model")
    return evaluate_holdout(read_table(spark, base, "census_holdout_lines"), PipelineModel.load(f"{folder}/model"), folder)


def in_folds(rows: DataFrame, folds: int, seed: int = CM.SEED) -> DataFrame:
    """Add ``fold``, 1 to ``folds``: the rows of each class are dealt in a pseudo-random order given by seed and key."""
    placed = places_in_groups(rows.withColumn("_hash", seeded_hash(seed, CM.KEYS)), C.LABEL, "_hash", CM.KEYS, "_place")
    return placed.withColumn("fold", (F.col("_place") % folds + 1).cast("int")).drop("_hash", "_place")


def cross_validate(rows: DataFrame, spec: M.FeatureSpec, folds: int, folder: str) -> DataFrame:
    """Test metrics of each fold under a model fitted on the others. ``rows`` has ``fold`` and the label.

    Features' statistics of all training sets come from the same passes, in which each row counts for every set but
    its own fold's. Each fit begins where the one before it ended. The scores of all folds are written below ``folder``.
    """
    spark = rows.sparkSession
    others = F.filter(F.sequence(F.lit(1), F.lit(folds)), lambda k: k != F.col("fold"))
    fitted = M.fit_features_by(rows, spec, "fold", others)
    counts = {(r["fold"], r[C.LABEL]): r["count"] for r in rows.groupBy("fold", C.LABEL).count().collect()}
    found, near = [], None
    for fold in range(1, folds + 1):
        classes = {label: sum(n for (at, own), n in counts.items() if at != fold and own == label) for label in (0, 1)}
        model, _ = M.fit_pipeline(rows.where(F.col("fold") != fold), spec, C.LABEL, classes, fitted=fitted[fold], near=near)
        near = M.named_coefficients(model, fitted[fold].feature_names)
        M.score(model, rows.where(F.col("fold") == fold), [*CM.KEYS, C.LABEL]).write.parquet(f"{folder}/scores/fold={fold}")
        scores = spark.read.parquet(f"{folder}/scores/fold={fold}")
        tested = scores.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(C.LABEL) == 1).alias("positives")).first()
        found.append((fold, sum(classes.values()), *tested, *M.binary_metrics(scores).first(), exact_roc_auc(scores, C.LABEL, "probability").first()[0]))
    return spark.createDataFrame(found, "fold int, train_rows bigint, test_rows bigint, test_positives bigint, accuracy double, "
                                        "precision double, recall double, f1 double, roc_auc double")


def census_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """How stable the income model's test metrics are: each fifth of the clean rows tested by a model of the others."""
    folder = run_folder(spark, "census_cross_validation")
    in_folds(C.clean(spark, base), 5).write.parquet(f"{folder}/folds")
    return cross_validate(spark.read.parquet(f"{folder}/folds"), CM.SPEC, 5, folder)
