"""Text helpers: Unicode white space, blank tests, rounding half away from zero."""

from pyspark.sql import functions as F

from tabulon.functions.text import UNICODE_WHITESPACE, comma_fields, is_blank, round_half_away, strip_ws


def test_whitespace_set_matches_python_strip_for_white_space_property():
    for ch in UNICODE_WHITESPACE:
        assert ch.isspace()
    assert len(set(UNICODE_WHITESPACE)) == 25


def test_strip_and_blank(spark):
    rows = [("　 ab\t ",), ("\t\r\n",), ("",), (" a b ",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(strip_ws(F.col("s")).alias("t"), is_blank(F.col("s")).alias("b")).collect()
    assert [r.t for r in out] == ["ab", "", "", "a b", None]
    assert [r.b for r in out] == [False, True, True, False, None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (-2.675,), (24.085,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [0.13, 1.01, -2.68, 24.09, None]


def test_comma_fields_are_stripped_of_all_white_space_at_their_ends_only(spark):
    lines = ["a, b c ,", " x\ty\t, ?　,é ", "", "plain", " , \t,"]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select(comma_fields(F.col("line"))).collect()
    assert [row[0] for row in found] == [[field.strip() for field in line.split(",")] for line in lines]
