"""Census income jobs: ingest, clean, profile, distributions and tests.

Every public function takes ``(spark, base)``, where ``base`` is the folder
holding ``census_lines`` and ``census_manifest``, and returns a DataFrame.
Model jobs live in :mod:`tabulon.plans.census_model`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators import aggregates, profile, stats
from tabulon.operators.cleaning import (
    CleanResult, clean_labelled, clean_postconditions, duplicate_count, null_counts)
from tabulon.session import kept_table, run_folder
from tabulon.sources import census_files as cf
from tabulon.sources.tables import read_table, table_path

POSITIVE_CLASS = ">50K"
NEGATIVE_CLASS = "<=50K"
LABEL = "income_label"
# Categories whose missing values are filled, and the fill value.
FILLED_COLUMNS = ["workclass", "occupation", "native_country"]
FILL_VALUE = "Unknown"
# Minimum rows for a workclass to count in the rate comparison.
MIN_SUPPORT_ROWS = 100
TEXT_FIELDS = cf.CATEGORICAL_FIELDS + ["income"]
ORDER = cf.KEY_COLUMNS


def _named(fields: list[str]) -> list[tuple[str, str]]:
    return [(f, cf.column_of(f)) for f in fields]


def lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "census_lines")


def manifest(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "census_manifest")


def ingested(spark: SparkSession, base: str) -> cf.IngestResult:
    return cf.ingest(lines(spark, base), manifest(spark, base))


def cleaned_from(rows: DataFrame) -> CleanResult:
    """Clean typed census rows (see :func:`tabulon.operators.cleaning.clean_labelled`)."""
    return clean_labelled(
        rows, label_column="income", classes=(NEGATIVE_CLASS, POSITIVE_CLASS),
        fill_columns=FILLED_COLUMNS, fill_value=FILL_VALUE, data_columns=cf.CENSUS_COLUMNS,
        order_columns=ORDER, label_name=LABEL)


def loaded(spark: SparkSession, base: str) -> DataFrame:
    """Typed census rows, from a table that is written once for each state of the input and shared by all profiles."""
    return kept_table(spark, "census_loaded", [table_path(base, "census_lines")], lambda: ingested(spark, base).rows)


def clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean census rows, one per surviving line, with ``income_label``; written once and shared like the typed rows."""
    return kept_table(spark, "census_clean", [table_path(base, "census_lines")], lambda: cleaned_from(loaded(spark, base)).rows)


# ---------------------------------------------------------------------------
# Registered jobs.

def census_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed 15-column census rows; malformed lines are quarantined, not returned.

    Writes the typed table, the quarantined lines (file, line, reason) and the
    per-file count check against the manifest; returns the written table.
    """
    result = ingested(spark, base)
    folder = run_folder(spark, "census_ingest")
    result.quarantine.write.parquet(os.path.join(folder, "quarantine"))
    result.count_check.write.parquet(os.path.join(folder, "count_check"))
    result.rows.write.parquet(os.path.join(folder, "rows"))
    return spark.read.parquet(os.path.join(folder, "rows"))


def census_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean census rows (classes checked, label added, categories filled, copies dropped).

    Writes the clean table and a one-row record of the cleaning figures (rows
    before and after, duplicates removed, nulls before and after); returns the
    written table.
    """
    result = cleaned_from(ingested(spark, base).rows)
    folder = run_folder(spark, "census_clean")
    result.rows.write.parquet(os.path.join(folder, "clean"))
    rows = spark.read.parquet(os.path.join(folder, "clean"))
    after = clean_postconditions(rows, cf.CENSUS_COLUMNS, LABEL)["rows_after"]
    figures = [(result.stats["rows_before"], after, result.stats["rows_before"] - after,
                result.stats["nulls_before"], result.stats["nulls_after"])]
    spark.createDataFrame(figures, "rows_before bigint, rows_after bigint, duplicates_removed bigint, "
                                   "nulls_before bigint, nulls_after bigint").write.parquet(
        os.path.join(folder, "figures"))
    return rows


def census_missing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Null count and percent per field before filling, plus the '*' total."""
    return profile.missing_summary(loaded(spark, base), _named(cf.CENSUS_FIELDS))


def census_duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """Surplus copies among ingested rows over the 15 fields."""
    return duplicate_count(loaded(spark, base), cf.CENSUS_COLUMNS)


def census_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per value (null included) of the fields that can be missing and the class."""
    fields = ["workclass", "occupation", "native-country", "income"]
    return profile.value_counts(loaded(spark, base), _named(fields))


def census_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct class values of the ingested table."""
    return profile.distinct_ranked(loaded(spark, base), "income", "value")


def census_head(spark: SparkSession, base: str) -> DataFrame:
    """The first five ingested rows in file order."""
    return profile.head_rows(loaded(spark, base), ORDER, 5)


def census_class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.class_distribution(clean(spark, base), "income")


def census_class_means(spark: SparkSession, base: str) -> DataFrame:
    cols = [(f"mean_{cf.column_of(f)}", cf.column_of(f)) for f in cf.NUMERIC_FIELDS]
    return aggregates.group_means(clean(spark, base), "income", cols)


def census_rate_by_education(spark: SparkSession, base: str) -> DataFrame:
    rates = aggregates.positive_rate(clean(spark, base), ["education", "education_num"], LABEL)
    return rates.orderBy("education_num", "education")


def census_rate_by_workclass(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.rate_with_support(clean(spark, base), "workclass", LABEL, MIN_SUPPORT_ROWS)


def census_top_rate_education(spark: SparkSession, base: str) -> DataFrame:
    rates = aggregates.positive_rate(clean(spark, base), ["education", "education_num"], LABEL)
    share = F.col("positives") / F.col("rows")
    return aggregates.argmax_row(rates, share, [F.col("education_num"), F.col("education")])


def census_numeric_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_numeric(clean(spark, base), _named(cf.NUMERIC_FIELDS))


def census_categorical_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_categorical(clean(spark, base), _named(TEXT_FIELDS), ORDER)


def census_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return profile.cardinality(clean(spark, base), _named(TEXT_FIELDS))


def census_approx_cardinality(spark: SparkSession, base: str) -> DataFrame:
    return profile.approx_cardinality(clean(spark, base), _named(TEXT_FIELDS + ["fnlwgt"]))


def census_approx_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return profile.approx_quantiles(clean(spark, base), _named(cf.NUMERIC_FIELDS))


def census_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.schema_profile(clean(spark, base), _named(cf.CENSUS_FIELDS) + [(LABEL, LABEL)])


def census_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    return stats.correlation_matrix(clean(spark, base), _named(cf.NUMERIC_FIELDS) + [(LABEL, LABEL)])


def census_target_correlations(spark: SparkSession, base: str) -> DataFrame:
    return stats.target_correlations(clean(spark, base), _named(cf.NUMERIC_FIELDS), LABEL)


def strongest_feature_from(correlations: DataFrame) -> DataFrame:
    """The feature ranked first by |r|; a null r never wins."""
    return correlations.where(F.col("r").isNotNull() & (F.col("rank") == 1)).select("feature", "r")


def census_strongest_feature(spark: SparkSession, base: str) -> DataFrame:
    return strongest_feature_from(census_target_correlations(spark, base))


def census_income_ttest(spark: SparkSession, base: str) -> DataFrame:
    """Welch's t-test of hours-per-week between the income classes, with Cohen's d."""
    return stats.welch_ttest(clean(spark, base), "hours_per_week", LABEL, 1, 0,
                             variable_name="hours-per-week")


def census_age_histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.class_histogram(clean(spark, base), "age", "income", 30, "density")


def census_education_histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.class_histogram(clean(spark, base), "education_num", "income", 16, "share")


def census_age_kde(spark: SparkSession, base: str) -> DataFrame:
    return stats.gaussian_kde(clean(spark, base), "age", "income", 200)


def census_hours_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return stats.box_stats(clean(spark, base), "hours_per_week", "income")


def census_manifest_check(spark: SparkSession, base: str) -> DataFrame:
    """Each census file against its manifest entries: presence, fields, size, digest."""
    return cf.manifest_check(lines(spark, base), manifest(spark, base))


def census_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank lines and columns of each census file against its manifest entry."""
    return count_check(lines(spark, base), manifest(spark, base))


def count_check(files: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per file that has lines or an entry; an expected value is null where entries disagree or lack it."""
    found = files.groupBy(F.col("file_name").alias("filename")).agg(
        F.count_if(~cf.is_blank(F.col("line"))).alias("rows"), F.lit(len(cf.CENSUS_COLUMNS)).cast("bigint").alias("columns"))

    def agreed(name: str):
        value = F.col(name)
        return F.when((F.count(value) == F.count(F.lit(1))) & (F.min(value) == F.max(value)), F.min(value)).alias(name)

    expected = entries.where(F.col("filename").isNotNull()).groupBy("filename").agg(
        agreed("expected_rows"), agreed("expected_columns"))
    return found.join(expected, "filename", "full").select(
        "filename", "rows", "columns", "expected_rows", "expected_columns",
        F.coalesce(F.col("rows") == F.col("expected_rows"), F.lit(False)).alias("rows_ok"),
        F.coalesce(F.col("columns") == F.col("expected_columns"), F.lit(False)).alias("columns_ok"))


def census_load_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Compare the text-split load with the CSV-reader load, metric by metric.

    Raises when any metric differs.
    """
    from tabulon.operators.reconcile import compare_tables, MismatchError
    src = lines(spark, base)
    left, _ = cf.parse_lines_csv(src)
    right, _ = cf.parse_lines(src)
    result = compare_tables(left, right, cf.CENSUS_COLUMNS)
    if result.where(~F.col("equal")).limit(1).count():
        raise MismatchError("the two census loads disagree")
    return result


def missing_values_total(rows: DataFrame) -> int:
    """Nulls over the 15 fields of the ingested rows."""
    counts = null_counts(rows, cf.CENSUS_COLUMNS).first()
    return int(sum(counts))


def positive_pct_of(clean_rows: DataFrame) -> DataFrame:
    return aggregates.class_distribution(clean_rows, "income").where(
        F.col("income") == POSITIVE_CLASS).select("pct")



def census_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the census and hold-out files that the ingest rejects, each with the first rule it breaks."""
    lines = None
    for table in ("census_lines", "census_holdout_lines"):
        own = spark.read.parquet(f"{base}/{table}.parquet").select(F.lit(table).alias("table_name"), "file_name", "line_no", "line")
        lines = own if lines is None else lines.unionByName(own)
    return rejected_lines(lines)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected ``lines`` with reason and, for a number that isn't whole, the column; blank lines are skipped."""
    counted = cf.field_count_ok()
    column = F.when(counted, F.coalesce(*(F.when(cf.not_whole(cf.field(name)), F.lit(name)) for name in cf.NUMERIC_COLUMNS)))
    return cf.split_fields(lines).where(~cf.well_formed(counted)).select(
        "table_name", "file_name", "line_no", F.when(counted, "not a whole number").otherwise("field count").alias("reason"),
        column.alias("column_name"), "line")
