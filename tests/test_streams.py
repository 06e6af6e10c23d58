"""Stream jobs resumed from their checkpoints equal the batch jobs, without repeats."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
from tabulon.session import folder_names, stream_folder
from tabulon.sources import census_files as cf
from tabulon.plans import academic as A
from tabulon.streaming import academic_stream, census_stream

from tests import test_academic as TA
from tests.test_census_ingest import GOOD, POS


def add_file(spark, folder, name, rows, schema):
    """Drop one Parquet file into a table folder, as a new delivery would arrive."""
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, schema).toArrow()
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_census_stream_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-base-")
    table = os.path.join(base, "census_lines.parquet")
    schema = "file_name string, line_no bigint, line string"
    add_file(spark, table, "part-a", [("a.data", 1, GOOD), ("a.data", 2, "  "), ("a.data", 3, POS)], schema)
    add_file(spark, table, "part-b", [("b.data", 1, GOOD + ", x"), ("b.data", 2, POS)], schema)
    out = tempfile.mkdtemp(prefix="stream-out-")
    first = census_stream.ingest_stream(spark, base, out, max_files=1)
    assert first.count() == 3
    add_file(spark, table, "part-c", [("c.data", 1, GOOD)], schema)
    final = census_stream.ingest_stream(spark, base, out, max_files=1)
    batch, _ = cf.parse_lines(spark.read.parquet(table))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.collect()))
    assert final.count() == final.select("file_name", "line_no").distinct().count() == 4


def test_later_run_of_a_stream_job_continues_from_its_checkpoint(spark):
    base = tempfile.mkdtemp(prefix="stream-again-")
    table = os.path.join(base, "census_lines.parquet")
    schema = "file_name string, line_no bigint, line string"
    add_file(spark, table, "part-a", [("a.data", 1, GOOD), ("a.data", 2, POS)], schema)
    assert census_stream.census_stream_ingest(spark, base).count() == 2
    add_file(spark, table, "part-b", [("b.data", 1, POS)], schema)
    assert census_stream.census_stream_ingest(spark, base).count() == 3
    written = folder_names(spark, os.path.join(stream_folder(spark, "census_stream_ingest", base), "rows"))
    assert written == ["mb-000000000000", "mb-000000000001"]


def test_academic_stream_keeps_the_registry_of_one_load(spark):
    """Batches arrive in turn, one step is cut short, and rows of batch 2 arrive after batch 3 was applied."""
    base = tempfile.mkdtemp(prefix="stream-academic-")
    out = tempfile.mkdtemp(prefix="stream-academic-out-")
    committed = lambda: [g["through"] for g in academic_stream.committed_groups(spark, os.path.join(out, "registry"))]
    # With the late departments come parents of rows that were applied before.
    late = lambda t, i, row: row[1] == 2 and (i % 2 == 0 or t == "departments")

    def deliver(name, chosen):
        for t, rows in TA.ROWS.items():
            add_file(spark, os.path.join(base, f"{t}.parquet"), name, [row for i, row in enumerate(rows) if chosen(t, i, row)], TA.SCHEMAS[t])

    deliver("one", lambda t, i, row: row[1] == 1)
    first = academic_stream.stream_step(spark, base, out, max_files=1)
    assert committed() == [1] and first.loaded(spark, "students").count() == 1

    deliver("others", lambda t, i, row: row[1] > 1 and not late(t, i, row))
    # A step cut short after writing part of its group, before committing it.
    academic_stream.stage_streams(spark, base, out, max_files=1)
    spark.range(3).write.parquet(first.path("loaded", "departments", "through-000000003-000000001"))
    before = academic_stream.stream_step(spark, base, out, max_files=1)
    assert committed() == [1, 3]

    deliver("late", late)
    after = academic_stream.stream_step(spark, base, out, max_files=1)
    assert committed() == [1, 3] and after.groups[0] == before.groups[0] and after.groups[1] != before.groups[1]
    assert academic_stream.stream_step(spark, base, out, max_files=1).groups == after.groups

    whole = A.load_registry(spark, base)
    for t in A.TABLES:
        for read in ("classified", "loaded"):
            a, b = (sorted(map(tuple, getattr(registry, read)(spark, t).collect()), key=str) for registry in (whole, after))
            assert a == b, (t, read)
    audit = {r.table_name: r.staged for r in academic_stream.registry_audit(spark, after).collect()}
    assert audit == {t: len(rows) for t, rows in TA.ROWS.items()}
