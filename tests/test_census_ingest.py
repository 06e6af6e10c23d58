"""Census lines: parsing, quarantine, both readers agreeing, digests and manifest checks."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tabulon.operators.reconcile import compare_tables
from tabulon.sources import census_files as cf

GOOD = "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K"
POS = "52, Self-emp-inc, 287927, HS-grad, 9, Married-civ-spouse, Exec-managerial, Wife, White, Female, 15024, 0, 40, ?, >50K"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def odd_lines(spark):
    # Made-up census lines, with the dirt real extracts carry.
    rows = [
        ("a.data", 1, GOOD),
        ("a.data", 2, GOOD.replace(", State-gov", ",\tState-gov")),   # tab after a comma
        ("a.data", 3, POS + "\r"),                                      # CRLF line end
        ("a.data", 4, "   "),                                            # blank line
        ("a.data", 5, ""),                                               # empty line
        ("a.data", 6, GOOD + ", extra"),                                 # 16 fields
        ("a.data", 7, GOOD.replace("39,", "3x,", 1)),                   # bad number
        ("a.data", 8, GOOD.replace("77516", "99999999999999999999")),   # beyond bigint
        ("b.data", 1, POS.replace("52,", "?,", 1)),                     # missing age
        ("b.data", 2, "　" + GOOD + " "),                           # U+3000 and a trailing space
    ]
    return lines_df(spark, rows)


def test_parse_types_nulls_and_quarantine(spark):
    rows, bad = cf.parse_lines(odd_lines(spark))
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert set(got) == {("a.data", 1), ("a.data", 2), ("a.data", 3), ("b.data", 1), ("b.data", 2)}
    assert got[("a.data", 2)].workclass == "State-gov"
    assert got[("a.data", 3)].income == ">50K" and got[("a.data", 3)].native_country is None
    assert got[("b.data", 1)].age is None
    assert got[("b.data", 2)].age == 39 and got[("b.data", 2)].income == "<=50K"
    assert rows.schema["age"].dataType.simpleString() == "bigint"
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {6: "expected 15 fields, found 16", 7: "age is not a whole number",
                       8: "fnlwgt is not a whole number"}


def test_csv_reader_and_text_split_agree(spark):
    lines = odd_lines(spark)
    left, _ = cf.parse_lines_csv(lines)
    right, _ = cf.parse_lines(lines)
    result = compare_tables(left, right, cf.CENSUS_COLUMNS)
    assert result.where(~F.col("equal")).count() == 0
    assert sorted(map(tuple, left.collect())) == sorted(map(tuple, right.collect()))


def test_digest_and_size_match_hashlib(spark):
    lines = odd_lines(spark)
    got = {r.file_name: (r.size_bytes, r.sha256) for r in cf.file_digests(lines.repartition(3)).collect()}
    for name in ("a.data", "b.data"):
        texts = [r.line for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        content = "".join(t + "\n" for t in texts).encode("utf-8")
        assert got[name] == (len(content), hashlib.sha256(content).hexdigest())


def test_manifest_check_flags(spark):
    lines = odd_lines(spark)
    a_bytes = "".join(r.line + "\n" for r in lines.where("file_name = 'a.data'").orderBy("line_no").collect()).encode()
    manifest = spark.createDataFrame([
        ("A", "u", "a.data", 7, 15, len(a_bytes), hashlib.sha256(a_bytes).hexdigest().upper()),
        ("B", "u", "b.data", 2, 15, 1, "00"),
        ("C", "u", "missing.data", 1, 15, 1, "00"),
        ("D", "u", None, 1, 15, 1, "00"),
    ], "name string, source_url string, filename string, expected_rows bigint, expected_columns bigint, "
       "size_bytes bigint, sha256 string")
    out = {r.filename: r for r in cf.manifest_check(lines, manifest).collect()}
    assert set(out) == {"a.data", "b.data", "missing.data"}
    assert out["a.data"].valid and out["a.data"].sha256_ok
    assert not out["b.data"].valid and not out["b.data"].size_ok
    assert out["missing.data"].listed and not out["missing.data"].present
    assert out["missing.data"].sha256 is None


def test_line_count_check(spark):
    lines = odd_lines(spark)
    manifest = spark.createDataFrame([("a", "u", "a.data", 6, 15, 0, "x")],
                                     "name string, source_url string, filename string, expected_rows bigint, "
                                     "expected_columns bigint, size_bytes bigint, sha256 string")
    out = {r.file_name: r for r in cf.line_count_check(lines, manifest).collect()}
    assert out["a.data"].rows == 6 and out["a.data"].matches
    assert out["b.data"].expected_rows is None and not out["b.data"].matches


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_ingest_on_bundled_tables(spark, data_dir, scale):
    import os
    from tabulon.plans import census
    base = os.path.join(data_dir, scale)
    rows = census.census_ingest(spark, base)
    lines = spark.read.parquet(os.path.join(base, "census_lines.parquet"))
    _, bad = cf.parse_lines(lines)
    blank = lines.where(cf.is_blank(F.col("line"))).count()
    assert rows.count() + bad.count() + blank == lines.count()


def test_rejected_lines_name_the_first_broken_rule(spark):
    """Lines made up for the test."""
    from tabulon.plans.census import rejected_lines
    good = ["40", "W", "1", "E", "9", "M", "O", "R", "X", "S", "0", "0", "40", "C", "?"]
    line = lambda **put: ", ".join(put.get(f"f{i}", field) for i, field in enumerate(good))
    lines = [line(), line(f0="?"), " \t", line(f0=""), line(f2="1,000"), line(f2="1.5", f12="x"), line(f4="99999999999999999999"), "a,b", line(f10="+5\r")]
    table = spark.createDataFrame([("t", "f", i, text) for i, text in enumerate(lines)], "table_name string, file_name string, line_no long, line string")
    found = {row.line_no: (row.reason, row.column_name) for row in rejected_lines(table).collect()}
    number = "not a whole number"
    assert found == {3: (number, "age"), 4: ("field count", None), 5: (number, "fnlwgt"), 6: (number, "education_num"), 7: ("field count", None)}
