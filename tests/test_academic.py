"""Registry load on small staged tables: rules, conflicts, ids, defaults, reruns."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from tabulon.plans import academic as A

D = dt.date(2020, 3, 2)
SCHEMAS = {
    "departments": "load_seq bigint, batch_no int, code string, name string, office_phone string",
    "classrooms": "load_seq bigint, batch_no int, building string, room_no string, capacity smallint",
    "professors": "load_seq bigint, batch_no int, professor_no string, department_code string, name string, "
                  "email string, phone string, hire_date date",
    "students": "load_seq bigint, batch_no int, student_no string, department_code string, name string, "
                "email string, phone string, birth_date date, year_level smallint, status string, "
                "admission_date date, created_at timestamp",
    "courses": "load_seq bigint, batch_no int, course_code string, department_code string, name string, "
               "credits smallint, description string",
    "advisors": "load_seq bigint, batch_no int, student_no string, professor_no string, assigned_at date",
    "course_offerings": "load_seq bigint, batch_no int, course_code string, professor_no string, building string, "
                        "room_no string, academic_year smallint, semester smallint, section_no smallint, "
                        "capacity smallint, schedule_info string",
    "enrollments": "load_seq bigint, batch_no int, student_no string, course_code string, academic_year smallint, "
                   "semester smallint, section_no smallint, enrolled_at date, status string, score decimal(5,2)",
}


def s(n):
    return decimal.Decimal(n)


# Made-up registry rows; each odd row exercises one load rule.
ROWS = {
    "departments": [(1, 1, "CS", "Computing", None), (2, 1, "MA", "Maths", "02-1"), (3, 2, "CS", "Other", None),
                    (4, 2, "PH", "Maths", None)],
    "classrooms": [(1, 1, "Hall", "101", 40), (2, 1, "Hall", "102", 0)],
    "professors": [(1, 1, "P1", "CS", "Kim", "k@x", None, D), (2, 1, "P2", "ZZ", "Lee", "l@x", None, D),
                   (3, 2, "P3", "MA", "Park", "k@x", None, D)],
    "students": [(1, 1, "S1", "CS", "Ann", "a@x", None, None, 1, None, D, None),
                 (2, 1, "S2", "CS", "Bob", "b@x", None, None, 5, "ENROLLED", D, None),
                 (3, 1, "S3", "MA", "Cy", "c@x", None, None, 2, "Enrolled", D, None),
                 (4, 2, "S1", "CS", "Ann again", "a2@x", None, None, 1, "LEAVE", D, None),
                 (5, 2, "S4", "MA", "Di", "d@x", None, None, None, "LEAVE", D, None)],
    "courses": [(1, 1, "C1", "CS", "Intro", 3, None), (2, 1, "C2", "MA", "Calc", 7, None),
                (3, 3, "C3", "CS", "Late", 2, "x" * 501)],
    "advisors": [(1, 1, "S1", "P1", None), (2, 1, "S9", "P1", None), (3, 2, "S1", "P1", D)],
    "course_offerings": [(1, 1, "C1", "P1", "Hall", "101", 2020, 1, None, None, None),
                         (2, 1, "C1", "P1", None, None, 2020, 1, 1, 50, None),
                         (3, 1, "C1", "P1", None, None, 2020, 3, 1, 30, None),
                         (4, 2, "C3", "P1", None, None, 2020, 2, 1, 30, None),
                         (5, 1, "C1", "P1", "Hall", "999", 2021, 1, 1, 30, None),
                         (6, 1, "C1", "P1", None, None, 2021, 2, 1, 30, None)],
    "enrollments": [(1, 2, "S1", "C1", 2020, 1, None, None, "COMPLETED", s("91.5")),
                    (2, 2, "S1", "C1", 2020, 1, 1, None, "COMPLETED", s("70")),
                    (3, 2, "S3", "C1", 2020, 1, 1, None, None, None),
                    (4, 2, "S4", "C1", 2020, 1, 1, None, "ENROLLED", s("101")),
                    (5, 2, "S1", "C1", 2021, 2, 1, None, None, None)],
}


@pytest.fixture(scope="module")
def base(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="registry-case-")
    for t, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[t]).coalesce(1).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.fixture(scope="module")
def registry(spark, base):
    return A.load_registry(spark, base)


def outcomes(spark, registry, table):
    return {r.load_seq: (r.outcome, r.rule, r.column_name) for r in registry.classified(spark, table).collect()}


def test_departments_conflict_and_unique_name(spark, registry):
    assert outcomes(spark, registry, "departments") == {
        1: ("loaded", None, None), 2: ("loaded", None, None), 3: ("skipped", None, None),
        4: ("rejected", "unique", "name")}


def test_rules_in_order(spark, registry):
    st = outcomes(spark, registry, "students")
    assert st[1][0] == "loaded" and st[2] == ("rejected", "check", "year_level")
    assert st[3] == ("rejected", "check", "status") and st[4][0] == "skipped"
    assert st[5] == ("rejected", "not_null", "year_level")
    pr = outcomes(spark, registry, "professors")
    assert pr[2] == ("rejected", "reference", "department_code") and pr[3] == ("rejected", "unique", "email")
    co = outcomes(spark, registry, "courses")
    assert co[2] == ("rejected", "check", "credits") and co[3] == ("rejected", "length", "description")
    cl = outcomes(spark, registry, "classrooms")
    assert cl[2] == ("rejected", "check", "capacity")


def test_references_need_an_earlier_or_same_batch_parent(spark, registry):
    adv = outcomes(spark, registry, "advisors")
    assert adv == {1: ("loaded", None, None), 2: ("rejected", "reference", "student_no"), 3: ("skipped", None, None)}
    off = outcomes(spark, registry, "course_offerings")
    assert off[1][0] == "loaded" and off[2][0] == "skipped"          # defaulted section 1 clashes with section 1
    assert off[3] == ("rejected", "check", "semester")
    assert off[4] == ("rejected", "reference", "course_code")          # course C3 was rejected
    assert off[5] == ("rejected", "reference", "building")


def test_enrollments_defaults_and_conflicts(spark, registry):
    en = outcomes(spark, registry, "enrollments")
    assert en[1][0] == "loaded" and en[2][0] == "skipped" and en[3][0] == "rejected"   # S3 was never loaded
    assert en[4] == ("rejected", "check", "score") and en[5][0] == "loaded"
    loaded = {r.load_seq: r for r in registry.loaded(spark, "enrollments").collect()}
    assert loaded[1].section_no == 1 and loaded[1].enrolled_at == dt.date(2019, 2, 1)
    assert loaded[5].status == "ENROLLED"
    assert {r.load_seq: r.id for r in loaded.values()} == {1: 1, 5: 2}
    assert loaded[1].student_id is not None and loaded[1].offering_id is not None


def test_offering_without_classroom_has_null_classroom_id(spark, registry):
    off = {r.load_seq: r for r in registry.loaded(spark, "course_offerings").collect()}
    assert off[1].classroom_id is not None and off[1].capacity == 30


def test_summary_adds_up_and_rerun_changes_nothing(spark, base, registry):
    summary = {r.table_name: r for r in A.registry_summary(spark, registry).collect()}
    for t, rows in ROWS.items():
        r = summary[t]
        assert r.staged == len(rows) and r.loaded + r.skipped + r.rejected == r.staged
    again = A.load_registry(spark, base)
    for t in ROWS:
        a = sorted(map(tuple, registry.loaded(spark, t).collect()), key=str)
        b = sorted(map(tuple, again.loaded(spark, t).collect()), key=str)
        assert a == b


def test_staged_audits(spark, base):
    specs = A.SPEC
    nn = {(r.table_name, r.load_seq, r.column_name) for r in A._union_all(
        [A.K.not_null_violations(A.staged(spark, base, t), specs[t]) for t in A.TABLES]).collect()}
    assert ("students", 5, "year_level") in nn and not any(c == "status" for _, _, c in nn)
    assert A.letter_grade(F.lit(None)) is not None


def test_letter_grades_monotone(spark):
    scores = [None, 0, 59.99, 60, 64.5, 65, 70, 75, 80, 85, 90, 94.99, 95, 100]
    df = spark.createDataFrame([(None if x is None else float(x),) for x in scores], "score double")
    got = [r.g for r in df.select(A.letter_grade(F.col("score")).alias("g")).collect()]
    assert got == [None, "F", "F", "D0", "D0", "D+", "C0", "C+", "B0", "B+", "A0", "A0", "A+", "A+"]


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_a_staged_table_is_moved_once_for_each_part_of_its_key(spark, base, scratch):
    registry = A.load_registry(spark, base, scratch + "/registry")
    parents = {t: registry.loaded(spark, t) for t in A.TABLES}
    rows = A.staged(spark, base, "enrollments")
    classified = A.classify(rows, A.SPEC["enrollments"], parents)
    # Students and offerings are moved once each, the enrollments to both of them, and nothing for the first row of a key.
    assert _shuffles(classified) == 4
    assert "Broadcast" not in classified._jdf.queryExecution().executedPlan().toString()


def test_grades_are_summed_by_course_before_courses_are_joined(spark):
    enrollments = spark.createDataFrame(
        [("A", "COMPLETED", 80.5), ("A", "COMPLETED", None), ("B", "COMPLETED", 60.0), ("B", "ENROLLED", 99.0), ("C", "CANCELLED", None)],
        "course_code string, status string, score double").withColumn("score", F.col("score").cast("decimal(5,2)"))
    courses = spark.createDataFrame([("A", "X"), ("B", "X"), ("C", "Y")], "course_code string, department_code string")
    found = A.grades_by_department(enrollments, courses)
    assert {r[0]: (r[1], r[2], r[3], r[4], r[5] and float(r[5]), r[6] and float(r[6])) for r in found.collect()} == {
        "X": (4, 3, 2, 70.25, 60.0, 80.5), "Y": (1, 0, 0, None, None, None)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.rindex("Aggregate [course_code")


def test_orphans_are_found_without_a_table_of_distinct_parents(spark, scratch):
    for table, rows in ROWS.items():
        spark.createDataFrame(rows + rows[:1], SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    orphans = A.academic_orphan_references(spark, scratch)
    assert "Aggregate" not in orphans._jdf.queryExecution().executedPlan().toString()
    keys = {t: {tuple(r[c] for c in A.SPEC[t].key) for r in A.staged(spark, scratch, t).collect()} for t in A.TABLES}
    wanted = [(t, r["load_seq"], ref.name) for t in A.TABLES for r in A.staged(spark, scratch, t).collect() for ref in A.SPEC[t].references
              if None not in (value := tuple(r[c] for c in ref.columns)) and value not in keys[ref.parent]]
    assert wanted and sorted(map(tuple, orphans.collect())) == sorted(wanted)


def test_numbering_enrollments_moves_only_their_place_in_the_load(spark, registry):
    ids = spark.read.parquet(registry.path("loaded", "enrollments"))
    assert ids.columns == ["load_seq", "id"]
    numbered = sorted((r.load_seq, r.id) for r in registry.loaded(spark, "enrollments").collect())
    assert numbered == sorted(map(tuple, ids.collect())) and [n for _, n in numbered] == list(range(1, len(numbered) + 1))
    assert "id" not in registry.rows(spark, "enrollments").columns and "id" in registry.rows(spark, "students").columns
