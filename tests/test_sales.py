"""Sales files: variant scan, strict first error, quarantine, sinks and aggregates."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from tabulon.sources import sales_files as sf

T0 = dt.datetime(2024, 5, 1)


def files_df(spark, files):
    return spark.createDataFrame(files, "file_name string, received_at timestamp, content string")


def rec(region="서울", category="전자", amount=1200, month="2024-01", **extra):
    r = {"region": region, "category": category, "amount": amount, "month": month}
    r.update(extra)
    return r


def odd_files(spark):
    # Made-up sales deliveries with the usual faults.
    good = [rec(), rec(region="부산", amount=1000), rec(amount=999.5, category=None), rec(amount=2500)]
    odd = [rec(amount=True), rec(amount="1200"), {"region": "서울", "amount": 5, "month": "2024-02"},
           rec(region="　"), rec(region=" 서울"), rec(month=" "), ["not", "an", "object"], None,
           rec(amount=0), rec(amount=-3), rec(region="")]
    return files_df(spark, [
        ("a.json", T0, json.dumps(good, ensure_ascii=False)),
        ("b.json", T0, json.dumps(odd, ensure_ascii=False)),
        ("c.json", T0, json.dumps({"region": "서울"})),
        ("d.json", T0, '[{"region": "서울", "amount": 1'),
        ("e.json", T0, "[]"),
        ("a.json", T0 - dt.timedelta(days=1), json.dumps([rec(amount=9999)])),   # older delivery
    ])


def test_scan_types_and_bad_files(spark):
    scan = sf.scan_records(odd_files(spark))
    rows = {(r.file_name, r.pos): r for r in scan.records.collect()}
    assert len([k for k in rows if k[0] == "a.json"]) == 4                 # latest delivery only
    assert rows[("b.json", 1)].amount_type == "boolean" and rows[("b.json", 1)].amount is None
    assert rows[("b.json", 2)].amount_type == "string" and rows[("b.json", 2)].amount is None
    assert rows[("b.json", 3)].category_type == "absent"
    assert rows[("a.json", 3)].category_type == "null"
    assert rows[("b.json", 7)].kind == "array" and rows[("b.json", 7)].region_type == "absent"
    assert rows[("b.json", 8)].kind == "null"
    assert rows[("b.json", 5)].region == " 서울"                              # kept exactly as written
    bad = {r.file_name: r.reason for r in scan.bad_files.collect()}
    assert bad == {"c.json": "top level is not an array", "d.json": "not valid JSON"}


@pytest.mark.parametrize("content, rows", [
    # Made-up deliveries: only one whole JSON array counts, with white space around it at most.
    ('[{"region":"r"}]', 1), (' [{"region":"r"}, null]\n', 2), ("[]", 0), ('[{"region":"]]"}]', 1), ("[[1]]", 1),
    ('[{"region":"r"}]]', None), ('[{"region":"r"}]],[[1]', None), ('[{"region":"r"}]] x', None), ('[{"region":"r"}] x', None),
    ('[{"region":"r"}],[1]', None), ('[{"region":"r"},', None), ("null", None), ("", None), ("7", None), ('{"region":"r"}', None), ("[1],", None)])
def test_only_whole_arrays_are_read(spark, content, rows):
    scan = sf.scan_records(files_df(spark, [("f.json", T0, content)]))
    assert (scan.records.count(), scan.bad_files.count()) == ((0, 1) if rows is None else (rows, 0))


@pytest.mark.parametrize("content, count", [
    ('[{"amount": 1}] trailing', None), ("[1][2]", None), ("[1],[2]", None), ('{"amount": 1}', None), ('[{"amount": 1}', None),
    ("", None), ("[]", 0), (' [{"amount": 1}, 2]\n', 2), ('[{"amount": 1, "amount": 2}]', 1)])
def test_only_one_whole_array_is_a_file(spark, content, count):
    files = spark.createDataFrame([("f", content)], "file_name string, content string").selectExpr("*", "timestamp'2024-01-01' as received_at")
    found = sf.scan_records(files)
    assert found.bad_files.count() == (count is None) and found.records.count() == (count or 0)
