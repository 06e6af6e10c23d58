"""Changes to a loaded academic registry: new load files, corrections that the load skips, clashing timetables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.plans import academic as A
from tabulon.session import kept_folder
from tabulon.sources.tables import read_table, table_path

#: Columns whose default is the time of the load, so a value that wasn't given says nothing.
CLOCK_COLUMNS = {"created_at", "assigned_at", "enrolled_at"}
MEETING = r"[월화수목금토일] ([01][0-9]|2[0-3]):[0-5][0-9]-([01][0-9]|2[0-3]):[0-5][0-9]"


def audit_new_batches(spark: SparkSession, frames: dict[str, DataFrame], existing: A.Registry) -> DataFrame:
    """Apply new load files to an existing registry as one more group, and audit each of them.

    The new rows meet the existing ones by key joins; written rows and their ids stay as they are.
    """
    group = f"new-{uuid.uuid4().hex}"
    A.apply_batches(spark, frames, existing, group)
    audits = []
    for table in A.TABLES:
        outcome = lambda name: F.count_if(F.col("outcome") == name).alias(name)
        new = spark.read.parquet(existing.path("classified", table, group))
        before = existing.rows(spark, table).count()
        audits.append(new.groupBy("batch_no").agg(F.count(F.lit(1)).alias("staged"), *map(outcome, ("loaded", "skipped", "rejected")))
                      .select("batch_no", F.lit(table).alias("table_name"), "staged", "loaded", "skipped", "rejected", F.lit(before).alias("before")))
    so_far = F.sum("loaded").over(Window.partitionBy("table_name").orderBy("batch_no"))
    return reduce(DataFrame.unionByName, audits).withColumn("row_count", F.col("before") + so_far).drop("before")


def academic_incremental_load(spark: SparkSession, base: str, first_new_batch: int = 85) -> DataFrame:
    """Fate of the rows of each new load file, applied to the written registry of the earlier ones."""
    frames = {table: read_table(spark, base, table) for table in A.TABLES}
    part = lambda condition: {table: rows.where(condition) for table, rows in frames.items()}
    old, new = part(F.col("batch_no") < first_new_batch), part(F.col("batch_no") >= first_new_batch)
    folder = kept_folder(spark, f"academic_registry_before_{first_new_batch}", [table_path(base, table) for table in A.TABLES],
                         lambda folder: A.apply_batches(spark, old, A.Registry(folder), "existing"))
    return audit_new_batches(spark, new, A.Registry(folder, ("existing",)))


def _as_text(value: Column, kind: str) -> Column:
    if kind != "timestamp":
        return value.cast("string")
    in_utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), value.cast("timestamp_ntz"))
    return F.date_format(in_utc, "yyyy-MM-dd HH:mm:ss")


def ignored_changes(classified: DataFrame, given: DataFrame, table: str) -> DataFrame:
    """Columns in which a skipped row differs from the loaded row of the same key.

    classified: staged rows with defaults and their outcome; given: the same rows as they arrived. Both are joined by
    merging: they take far less room in their files than in memory, so Spark would send millions of rows to the driver
    for a broadcast.
    """
    spec = A.SPEC[table]
    columns = [c for c in spec.columns if c not in spec.key]
    side = lambda outcome, prefix, seq: classified.where(F.col("outcome") == outcome).select(
        F.col("load_seq").alias(seq), *spec.key, *[F.col(c).alias(prefix + c) for c in columns])
    pairs = side("skipped", "new_", "load_seq").join(side("loaded", "old_", "loaded_seq").hint("merge"), list(spec.key))
    for column in CLOCK_COLUMNS.intersection(columns):
        arrived = given.where(F.col(column).isNotNull())
        for seq, mark in (("load_seq", "new_given"), ("loaded_seq", "old_given")):
            pairs = pairs.join(arrived.select(F.col("load_seq").alias(seq), F.lit(True).alias(mark)).hint("merge"), seq, "left")
    kinds = dict(classified.dtypes)
    entries = []
    for column in columns:
        old, new = F.col("old_" + column), F.col("new_" + column)
        differs = ~old.eqNullSafe(new)
        if column in CLOCK_COLUMNS:
            differs &= F.col("new_given").isNotNull() & F.col("old_given").isNotNull()
        entries.append(F.struct(F.lit(column).alias("column_name"), _as_text(old, kinds[column]).alias("loaded_value"),
                                _as_text(new, kinds[column]).alias("ignored_value"), differs.alias("differs")))
    return pairs.select("load_seq", "loaded_seq", F.inline(F.array(*entries))).where("differs").select(
        F.lit(table).alias("table_name"), "load_seq", "column_name", "loaded_seq", "loaded_value", "ignored_value")


def academic_ignored_changes(spark: SparkSession, base: str) -> DataFrame:
    """Corrections lost because the load keeps the first row of each key."""
    registry = A.registry_for(spark, base)
    return reduce(DataFrame.unionByName, [
        ignored_changes(registry.classified(spark, table), read_table(spark, base, table), table) for table in A.TABLES])


def timetable_clashes(enrollments: DataFrame, offerings: DataFrame) -> DataFrame:
    """Pairs of offerings that a student takes in one term and that meet at the same time.

    Each enrollment is moved once to its offering and once to its student's term, with all its meetings in one row.
    Pairs are told apart where they are found. A schedule that isn't a list of meetings counts as none.
    """
    term = ["student_no", "academic_year", "semester"]
    timed = offerings.where(F.col("schedule_info").rlike(rf"\A{MEETING}(, {MEETING})*\z")).select(*A.OFFERING, "schedule_info")
    taken = enrollments.where("status != 'CANCELLED'").select("student_no", *A.OFFERING).join(timed, A.OFFERING)
    own = ["course_code", "section_no", "schedule_info"]
    a, b = (taken.select(*term, *[F.col(c).alias(f"{c}_{side}") for c in own]) for side in "ab")
    day, starts, ends = (lambda m: F.substring(m, 1, 1)), (lambda m: F.substring(m, 3, 5)), (lambda m: F.substring(m, 9, 5))
    overlap = lambda m, n: (day(m) == day(n)) & (starts(m) < ends(n)) & (starts(n) < ends(m))
    clash = F.exists(F.split("schedule_info_a", ", "), lambda m: F.exists(F.split("schedule_info_b", ", "), lambda n: overlap(m, n)))
    first = F.struct("course_code_a", "section_no_a") < F.struct("course_code_b", "section_no_b")
    # Merged by student and term, so that the distinct pairs need no further exchange.
    return (a.join(b.hint("merge"), term).where(first & clash)
            .select(*term, F.col("course_code_a").alias("course_a"), F.col("section_no_a").alias("section_a"),
                    F.col("course_code_b").alias("course_b"), F.col("section_no_b").alias("section_b")).distinct())


def student_timetable_clashes(spark: SparkSession, base: str) -> DataFrame:
    """Clashing courses of each student in the loaded registry."""
    return timetable_clashes(A.loaded(spark, base, "enrollments"), A.loaded(spark, base, "course_offerings"))
