"""Clean table measures, decisions per group and hold-out scores on small tables with known results."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabulon.operators.cleaning import DataQualityError
from tabulon.plans import census as C
from tabulon.plans import census_checks
from tabulon.sources import census_files as cf

# Made-up people in the form of census lines.
PERSON = "30, {work}, 1000, Basic, 9, Single, Clerk, Alone, Blue, Female, 0, 0, {hours}, Utopia, {income}"


def person(income="<=50K", work="Private", hours="40"):
    return PERSON.format(income=income, work=work, hours=hours)


def as_lines(spark, texts):
    return spark.createDataFrame([("f", n, text) for n, text in enumerate(texts)], "file_name string, line_no bigint, line string")


def test_clean_table_is_measured_before_and_after(spark):
    rows, _ = cf.parse_lines(as_lines(spark, [person(), person(work="?"), person(work="Unknown"), person(">50K")]))
    clean = C.cleaned_from(rows).rows
    assert [tuple(r) for r in census_checks.clean_check(rows, clean).collect()] == [
        ("rows", 4, 3, True), ("columns", 15, 16, True), ("nulls", 1, 0, True), ("duplicates", 1, 0, True), ("classes", 2, 2, True)]
    for spoilt in (clean.unionByName(clean.limit(1)), clean.withColumn("sex", F.lit(None).cast("string")),
                   clean.where("income_label = 0"), clean.drop("race")):
        with pytest.raises(DataQualityError):
            census_checks.clean_check(rows, spoilt)


def test_decisions_per_group(spark):
    clean = spark.createDataFrame([("F", "x", 1), ("F", "x", 0), ("F", "y", 0), ("M", "x", 1)], "sex string, race string, income_label int")
    predictions = spark.createDataFrame([("F", "x", 1, 1), ("F", "x", 0, 1), ("F", "x", 0, 0), ("M", "x", 1, 0)],
                                        "sex string, race string, income_label int, prediction int")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in census_checks.group_decisions(clean, predictions, ["sex", "race"]).collect()}
    assert found == {
        ("sex", "F"): (3, pytest.approx(100 / 3), 3, pytest.approx(200 / 3), 1.0, 0.5), ("sex", "M"): (1, 100.0, 1, 0.0, 0.0, None),
        ("race", "x"): (3, pytest.approx(200 / 3), 4, 50.0, 0.5, 0.5), ("race", "y"): (1, 0.0, 0, None, None, None)}


class LongHours:
    """Gives those who work more than 50 hours the class of high income."""

    def transform(self, rows):
        share = F.col("hours_per_week") / 100
        return (rows.withColumn("_probability", array_to_vector(F.array(1 - share, share)))
                .withColumn("_prediction", (share > 0.5).cast("double")))


def test_every_holdout_line_is_scored_unknown_or_rejected(spark, scratch):
    lines = as_lines(spark, ["|a comment", person("<=50K."), person(">50K.", hours="60"), person(">50k."), "", person("?"), person(hours="4.5")])
    found = census_checks.evaluate_holdout(lines, LongHours(), scratch + "/out").first()
    assert tuple(found) == (6, 2, 2, 2, 1, 1.0, 1.0, 1.0, 1.0, 1.0)


def test_a_rejected_line_is_split_once_for_all_its_fields(spark):
    lines = as_lines(spark, [person(), person(hours="1.5"), "a,b"]).withColumn("table_name", F.lit("t"))
    rejected = C.rejected_lines(lines)
    plan = rejected._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2      # One for lines of printable ASCII, one for others.
    assert sorted((r.reason, r.column_name) for r in rejected.collect()) == [("field count", None), ("not a whole number", "hours_per_week")]


def test_numbers_of_a_line_are_tested_by_one_expression(spark):
    rows, _ = cf.parse_lines(as_lines(spark, [person(), person(hours="x")]))
    tests = rows._jdf.queryExecution().optimizedPlan().toString().count("[+-]?[0-9]+")
    assert tests == 1 and rows.count() == 1
