"""New load files on an existing registry, ignored corrections and timetable clashes, on small tables."""

import os

from pyspark.sql import functions as F

from tabulon.plans import academic as A
from tabulon.plans import academic_changes
from tests.test_academic import ROWS, SCHEMAS


def test_new_batches_end_in_the_registry_of_one_load(spark, scratch):
    frames = {table: spark.createDataFrame(rows, SCHEMAS[table]) for table, rows in ROWS.items()}
    part = lambda condition: {t: rows.where(condition) for t, rows in frames.items()}
    existing = A.apply_batches(spark, part("batch_no < 2"), A.Registry(scratch + "/steps"), "existing")
    audit = {tuple(r)[:2]: tuple(r)[2:] for r in academic_changes.audit_new_batches(spark, part("batch_no >= 2"), existing).collect()}
    assert audit == {
        (2, "departments"): (2, 0, 1, 1, 2), (2, "professors"): (1, 0, 0, 1, 1), (2, "students"): (2, 0, 1, 1, 1),
        (3, "courses"): (1, 0, 0, 1, 1), (2, "advisors"): (1, 0, 1, 0, 1), (2, "course_offerings"): (1, 0, 0, 1, 2),
        (2, "enrollments"): (5, 2, 1, 2, 2)}
    new = next(name for name in os.listdir(scratch + "/steps/loaded/students") if name.startswith("new-"))
    whole, steps = A.load_registry_from(spark, frames, scratch + "/whole"), A.Registry(scratch + "/steps", ("existing", new))
    for table in A.TABLES:
        rows = [sorted(map(str, registry.loaded(spark, table).collect())) for registry in (whole, steps)]
        assert rows[0] == rows[1]
    again = A.apply_batches(spark, {t: rows.where("batch_no > 1") for t, rows in frames.items()}, steps, "again")
    assert all(again.loaded(spark, t).count() == whole.loaded(spark, t).count() for t in A.TABLES)


def test_corrections_that_the_load_skips(spark, scratch):
    frames = {table: spark.createDataFrame(rows, SCHEMAS[table]) for table, rows in ROWS.items()}
    registry = A.load_registry_from(spark, frames, scratch + "/registry")
    found = {table: sorted(tuple(r)[1:] for r in academic_changes.ignored_changes(registry.classified(spark, table), rows, table).collect())
             for table, rows in frames.items()}
    assert {table: rows for table, rows in found.items() if rows} == {
        "departments": [(3, "name", 1, "Computing", "Other")],
        "students": [(4, "email", 1, "a@x", "a2@x"), (4, "name", 1, "Ann", "Ann again"), (4, "status", 1, "ENROLLED", "LEAVE")],
        "course_offerings": [(2, "building", 1, "Hall", None), (2, "capacity", 1, "30", "50"), (2, "room_no", 1, "101", None)],
        "enrollments": [(2, "score", 1, "91.50", "70.00")]}


def test_ignored_changes_send_no_staged_rows_to_the_driver(spark, scratch):
    frames = {table: spark.createDataFrame(rows, SCHEMAS[table]) for table, rows in ROWS.items()}
    registry = A.load_registry_from(spark, frames, scratch + "/registry")
    for table, rows in frames.items():
        rows.write.parquet(f"{scratch}/{table}")
        changes = academic_changes.ignored_changes(registry.classified(spark, table), spark.read.parquet(f"{scratch}/{table}"), table)
        assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()


def test_courses_clash_only_when_their_meetings_overlap(spark):
    offerings = spark.createDataFrame([
        ("A", 2024, 1, 1, "월 09:00-10:00, 화 09:00-10:00"), ("B", 2024, 1, 1, "월 09:30-10:30, 화 09:59-11:00"),
        ("C", 2024, 1, 1, "월 10:30-11:00"), ("D", 2024, 1, 1, "월 09:00-10:00 "), ("E", 2024, 1, 1, None),
        ("A", 2024, 1, 2, "월 09:00-09:30"), ("A", 2024, 2, 1, "월 09:00-10:00")],
        "course_code string, academic_year smallint, semester smallint, section_no smallint, schedule_info string")
    taken = [("s", *row[:4], "ENROLLED") for row in offerings.collect()] + [("t", "A", 2024, 1, 1, "ENROLLED"), ("t", "B", 2024, 1, 1, "CANCELLED")]
    enrollments = spark.createDataFrame(taken, "student_no string, course_code string, academic_year smallint, semester smallint, section_no smallint, status string")
    assert sorted(map(tuple, academic_changes.timetable_clashes(enrollments, offerings).collect())) == [
        ("s", 2024, 1, "A", 1, "A", 2), ("s", 2024, 1, "A", 1, "B", 1)]


def test_clashes_move_enrollments_twice(spark, scratch):
    term = "academic_year smallint, semester smallint, section_no smallint"
    spark.createDataFrame([("A", 2024, 1, 1, "월 09:00-10:00")], f"course_code string, {term}, schedule_info string").write.parquet(scratch + "/offerings")
    spark.createDataFrame([("s", "A", 2024, 1, 1, "ENROLLED")], f"student_no string, course_code string, {term}, status string").write.parquet(scratch + "/taken")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        clashes = academic_changes.timetable_clashes(spark.read.parquet(scratch + "/taken"), spark.read.parquet(scratch + "/offerings"))
        clashes.collect()
        plan = clashes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The enrollments and the offerings to each other, and what they give to the students' terms, used for both sides.
    assert plan.count("- Exchange hashpartitioning") == 3


def test_times_are_shown_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        assert spark.sql("select timestamp'2024-01-01 10:00:00+09:00' as t").select(
            academic_changes._as_text(F.col("t"), "timestamp")).first()[0] == "2024-01-01 01:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
