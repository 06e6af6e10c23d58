"""Cleaning: class checks, label, fill, first copy kept, verification and idempotence."""

import pytest

from tabulon.operators.cleaning import (DataQualityError, clean_postconditions, duplicate_count,
                                        first_copies)
from tabulon.plans import census
from tabulon.sources import census_files as cf

from tests.test_census_ingest import GOOD, POS, lines_df


def typed(spark, rows):
    return cf.parse_lines(lines_df(spark, rows))[0]


def test_clean_drops_later_copies_and_fills(spark):
    rows = typed(spark, [
        ("b.data", 1, GOOD), ("a.data", 9, GOOD), ("a.data", 3, GOOD + " "),   # equal after stripping
        ("a.data", 4, POS), ("a.data", 5, POS.replace(", ?,", ", Unknown,")),   # equal after filling
        ("a.data", 6, POS.replace("52,", "53,", 1)),
    ])
    result = census.cleaned_from(rows)
    out = {(r.file_name, r.line_no): r for r in result.rows.collect()}
    assert set(out) == {("a.data", 3), ("a.data", 4), ("a.data", 6)}
    assert out[("a.data", 4)].native_country == "Unknown"
    assert out[("a.data", 4)].income_label == 1 and out[("a.data", 3)].income_label == 0
    assert result.stats["rows_before"] == 6 and result.stats["nulls_before"] == 2
    assert clean_postconditions(result.rows, cf.CENSUS_COLUMNS, "income_label") == {"rows_after": 3}


def test_clean_is_idempotent(spark):
    rows = typed(spark, [("a.data", i, GOOD if i % 2 else POS) for i in range(1, 9)])
    once = census.cleaned_from(rows).rows
    twice = census.cleaned_from(once.drop("income_label")).rows
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("bad", [GOOD.replace("<=50K", "<=50K."), GOOD.replace(", <=50K", ", ?")])
def test_unknown_or_null_class_fails(spark, bad):
    rows = typed(spark, [("a.data", 1, GOOD), ("a.data", 2, POS), ("a.data", 3, bad)])
    with pytest.raises(DataQualityError):
        census.cleaned_from(rows)


def test_missing_class_fails(spark):
    with pytest.raises(DataQualityError):
        census.cleaned_from(typed(spark, [("a.data", 1, GOOD)]))


def test_nulls_left_after_filling_fail(spark):
    rows = typed(spark, [("a.data", 1, GOOD), ("a.data", 2, POS), ("a.data", 3, GOOD.replace("Bachelors", "?"))])
    with pytest.raises(DataQualityError):
        census.cleaned_from(rows)


def test_duplicate_count_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "x"), (2, "x"), (3, "y")], "a int, b string")
    r = duplicate_count(df, ["a", "b"]).first()
    assert (r.rows, r.distinct_rows, r.duplicate_rows) == (6, 3, 3)
    firsts = first_copies(df.withColumn("k", df.a * 10), ["a", "b"], ["k"])
    assert firsts.count() == 3


def test_first_copies_by_file_and_line_match_brute_force(spark):
    # Names whose UTF-8 byte order differs from UTF-16 order, repeated values and nulls.
    rows = [("b.csv", 3, 1, "x"), ("a.csv", 9, 1, "x"), ("Ａ.csv", 1, 2, None), ("\U0001f600.csv", 2, 2, None),
            ("a.csv", 10, 3, "y"), ("b.csv", 1, 3, "y"), ("b.csv", 2, 4, "z"), ("a.csv", 1, 5, None),
            ("a.csv", 1 << 60, 6, "w"), ("a.csv", (1 << 60) + 1, 6, "w"), ("a.csv", -3, 7, "v"), ("a.csv", 2, 7, "v")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, a int, b string")
    got = sorted(map(tuple, first_copies(df, ["a", "b"], ["file_name", "line_no"]).collect()), key=str)
    best = {}
    for f, n, a, b in rows:
        order = (f.encode("utf-8"), n)
        if (a, b) not in best or order < best[(a, b)][0]:
            best[(a, b)] = (order, (f, n, a, b))
    assert got == sorted((v for _, v in best.values()), key=str)
    assert dict(df.dtypes) == dict(first_copies(df, ["a", "b"], ["file_name", "line_no"]).dtypes)
