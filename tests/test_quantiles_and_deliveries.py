"""Exact quantiles, late deliveries, file counts and restated months on small tables with known results."""

import datetime as dt

import numpy as np
import pytest

from tabulon.operators import profile
from tabulon.operators.ranking import exact_quantiles
from tabulon.plans import academic_deliveries, census


def test_quantiles_equal_numpy_on_skewed_and_repeated_values(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([np.zeros(400), rng.exponential(1e6, 333), [-5.0, 1e12]])
    rows = [(float(v), None if i % 7 == 0 else i % 3, None, "ab"[i % 2]) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "x double, y int, z double, g string").repartition(5)
    share = [0.0, 0.25, 0.5, 0.77, 1.0]
    found = {r.column_name: list(r)[1:] for r in exact_quantiles(df, [("X", "x"), ("y", "y"), ("z", "z")], share).collect()}
    assert found["X"] == pytest.approx(np.quantile(x, share).tolist(), rel=1e-12)
    assert found["y"] == pytest.approx(np.quantile([r[1] for r in rows if r[1] is not None], share).tolist())
    assert set(found) == {"X", "y"}
    for r in exact_quantiles(df, [("x", "x")], share, by="g").collect():
        assert list(r)[2:] == pytest.approx(np.quantile([v[0] for v in rows if v[3] == r.g], share).tolist(), rel=1e-12)
    assert exact_quantiles(df.limit(0), [("x", "x")], share).count() == 0


def test_missing_summary_keeps_its_total_without_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    assert list(map(tuple, profile.missing_summary(df, [("n", "n"), ("s", "s")]).collect())) == [("*", 0, 0.0)]


def test_rows_delivered_after_their_file_was_applied_are_late(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    log = spark.createDataFrame([
        (1, day(1), 1, "students", 2), (2, day(2), 2, "students", 1), (3, day(3), 2, "_complete", 0),
        (4, day(4), 2, "students", 1),    # batch 2 waits for batch 1, so this isn't late
        (5, day(5), 1, "_complete", 0), (6, day(6), 1, "students", 1), (7, day(7), 2, "students", 1),
        (8, day(8), 3, "students", 1)],   # never declared complete
        "delivery_no bigint, received_at timestamp, batch_no int, table_name string, row_count bigint")
    students = spark.createDataFrame([(10, 1), (11, 1), (900_000, 1), (900_001, 1), (20, 2), (21, 2), (22, 2), (30, 3)],
                                     "load_seq bigint, batch_no int")
    found = academic_deliveries.late_rows({"students": students}, log)
    assert sorted(map(tuple, found.collect())) == [("students", 22, 2, 7, day(7), 5), ("students", 900_000, 1, 6, day(6), 5)]


def test_file_counts_against_the_manifest(spark):
    lines = spark.createDataFrame([("a", 1, "x"), ("a", 2, " "), ("b", 1, ""), ("c", 1, "x")], "file_name string, line_no bigint, line string")
    entries = spark.createDataFrame([("a", 1, 15), ("b", 0, None), ("c", 1, 15), ("c", 2, 15), ("d", 4, 15), (None, 1, 1)],
                                    "filename string, expected_rows bigint, expected_columns bigint")
    assert sorted(map(tuple, census.count_check(lines, entries).collect())) == [
        ("a", 1, 15, 1, 15, True, True), ("b", 0, 15, 0, None, True, False), ("c", 1, 15, None, 15, False, True),
        ("d", None, None, 4, 15, False, False)]
