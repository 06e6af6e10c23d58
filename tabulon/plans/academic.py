"""Academic registry: staged load files checked, loaded under keys, then queried.

Eight staged tables arrive in monthly load files (``batch_no``), in insert
order (``load_seq``), with references by natural key.  The registry load
applies defaults, rejects rows that break a rule, skips repeated keys, gives
surrogate ids in load order and resolves references to ids.  Every public
``academic_*`` function takes ``(spark, base)``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators import constraints as K
from tabulon.operators.constraints import Reference, TableSpec
from tabulon.operators.ranking import dense_ids
from tabulon.session import kept_folder, run_folder
from tabulon.sources.tables import read_table, table_path

# Load files are monthly: batch 1 is January 2019.
FIRST_BATCH_MONTH = "2019-01-01"
STUDENT_STATUSES = ("ENROLLED", "LEAVE", "GRADUATED")
ENROLLMENT_STATUSES = ("ENROLLED", "CANCELLED", "COMPLETED")


def load_date(batch: Column) -> Column:
    """The load clock's date for a batch: the first day of its month."""
    return F.add_months(F.to_date(F.lit(FIRST_BATCH_MONTH)), batch - 1)


def load_time(batch: Column) -> Column:
    return F.to_timestamp(load_date(batch))


# Maximum text lengths, in characters, by column name.
LENGTHS = {"code": 10, "department_code": 10, "student_no": 20, "professor_no": 20, "course_code": 20,
           "phone": 20, "office_phone": 20, "room_no": 20, "status": 20, "name": 100, "building": 100,
           "schedule_info": 100, "email": 200, "description": 500}


def _between(lo, hi):
    return lambda c: c.between(lo, hi)


SPECS: list[TableSpec] = [
    TableSpec("departments", ["code", "name", "office_phone"], optional={"office_phone"},
              lengths=LENGTHS, key=("code",), unique=[("name",)]),
    TableSpec("classrooms", ["building", "room_no", "capacity"], lengths=LENGTHS,
              checks={"capacity": lambda c: c > 0}, key=("building", "room_no")),
    TableSpec("professors", ["professor_no", "department_code", "name", "email", "phone", "hire_date"],
              optional={"phone"}, lengths=LENGTHS,
              references=[Reference(("department_code",), "departments", ("code",))],
              key=("professor_no",), unique=[("email",)]),
    TableSpec("students", ["student_no", "department_code", "name", "email", "phone", "birth_date",
                           "year_level", "status", "admission_date", "created_at"],
              optional={"phone", "birth_date"}, lengths=LENGTHS,
              defaults={"status": lambda b: F.lit("ENROLLED"), "created_at": load_time},
              checks={"year_level": _between(1, 4), "status": lambda c: c.isin(*STUDENT_STATUSES)},
              references=[Reference(("department_code",), "departments", ("code",))],
              key=("student_no",), unique=[("email",)]),
    TableSpec("courses", ["course_code", "department_code", "name", "credits", "description"],
              optional={"description"}, lengths=LENGTHS, checks={"credits": _between(1, 6)},
              references=[Reference(("department_code",), "departments", ("code",))],
              key=("course_code",)),
    TableSpec("advisors", ["student_no", "professor_no", "assigned_at"], lengths=LENGTHS,
              defaults={"assigned_at": load_date},
              references=[Reference(("student_no",), "students", ("student_no",)),
                          Reference(("professor_no",), "professors", ("professor_no",))],
              key=("student_no",)),
    TableSpec("course_offerings", ["course_code", "professor_no", "building", "room_no", "academic_year",
                                   "semester", "section_no", "capacity", "schedule_info"],
              optional={"building", "room_no", "schedule_info"}, lengths=LENGTHS,
              defaults={"section_no": lambda b: F.lit(1).cast("smallint"),
                        "capacity": lambda b: F.lit(30).cast("smallint")},
              checks={"academic_year": lambda c: c >= 2000, "semester": lambda c: c.isin(1, 2),
                      "section_no": lambda c: c > 0, "capacity": lambda c: c > 0},
              references=[Reference(("course_code",), "courses", ("course_code",)),
                          Reference(("professor_no",), "professors", ("professor_no",)),
                          Reference(("building", "room_no"), "classrooms", ("building", "room_no"))],
              key=("course_code", "academic_year", "semester", "section_no")),
    TableSpec("enrollments", ["student_no", "course_code", "academic_year", "semester", "section_no",
                              "enrolled_at", "status", "score"],
              optional={"score"}, lengths=LENGTHS,
              defaults={"section_no": lambda b: F.lit(1).cast("smallint"), "enrolled_at": load_date,
                        "status": lambda b: F.lit("ENROLLED")},
              checks={"status": lambda c: c.isin(*ENROLLMENT_STATUSES), "score": _between(0, 100)},
              references=[Reference(("student_no",), "students", ("student_no",)),
                          Reference(("course_code", "academic_year", "semester", "section_no"),
                                    "course_offerings", ("course_code", "academic_year", "semester",
                                                         "section_no"))],
              key=("student_no", "course_code", "academic_year", "semester", "section_no")),
]
SPEC = {s.name: s for s in SPECS}
TABLES = [s.name for s in SPECS]
#: Tables whose ids other tables hold.
REFERENCED = {ref.parent for s in SPECS for ref in s.references}
RULE_ORDER = ["not_null", "length", "check", "reference", "unique"]


def staged(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A staged table with its defaults applied."""
    spec = SPEC[table]
    return K.apply_defaults(read_table(spark, base, table), spec, F.col("batch_no"))


# ---------------------------------------------------------------------------
# Registry load.

@dataclass
class Registry:
    """Where a registry load wrote its tables.

    A registry loaded in one go keeps each table in one folder.  A registry
    kept current batch by batch keeps one folder per applied group of batches
    (``groups``, in the order they were applied) and reads their union.

    Rows that no other table refers to are kept once, as classified, and their
    ids lie apart by ``load_seq``: numbering them moves one number a row.
    """

    folder: str
    groups: tuple[str, ...] = ()

    def path(self, kind: str, table: str, group: str | None = None) -> str:
        base = os.path.join(self.folder, kind, table)
        return os.path.join(base, group) if group else base

    def _read(self, spark: SparkSession, kind: str, table: str) -> DataFrame:
        if not self.groups:
            return spark.read.parquet(self.path(kind, table))
        return spark.read.parquet(*[self.path(kind, table, g) for g in self.groups])

    def classified(self, spark: SparkSession, table: str) -> DataFrame:
        """Every staged row with ``outcome`` (loaded, skipped, rejected), rule and column."""
        return self._read(spark, "classified", table).drop("repeated", *[parent_id(ref) for ref in SPEC[table].references])

    def loaded(self, spark: SparkSession, table: str) -> DataFrame:
        """Loaded rows with natural keys, surrogate ``id`` and resolved reference ids."""
        return self.with_ids(self.rows(spark, table), table)

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Loaded rows, with their own ``id`` only where other tables refer to them."""
        return self._marked(spark, table).drop("repeated")

    def with_ids(self, rows: DataFrame, table: str) -> DataFrame:
        """Add the surrogate ``id`` of loaded rows that came without it."""
        if table in REFERENCED:
            return rows
        return rows.join(self._read(rows.sparkSession, "loaded", table).select("load_seq", "id").hint("merge"), "load_seq")

    def last_id(self, spark: SparkSession, table: str) -> int:
        return self._read(spark, "loaded", table).agg(F.max("id")).first()[0] or 0

    def _marked(self, spark: SparkSession, table: str) -> DataFrame:
        if table in REFERENCED:
            return self._read(spark, "loaded", table)
        return self._read(spark, "classified", table).where("outcome = 'loaded'").drop("outcome", "rule", "column_name")

    def marked(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows of :meth:`rows` with ``repeated``: whether skipped rows have the same key."""
        if not self.groups:
            return self._marked(spark, table)
        # A later group may repeat keys of an earlier one, which was written before.
        key = list(SPEC[table].key)
        again = self.classified(spark, table).where("outcome = 'skipped'").select(*key).distinct().withColumn("repeated", F.lit(True))
        return self.rows(spark, table).join(again, key, "left").withColumn("repeated", F.col("repeated").isNotNull())


def parent_id(ref: Reference) -> str:
    """Name of the column with the surrogate id of the row that a reference names."""
    return {"course_offerings": "offering_id"}.get(ref.parent, f"{ref.parent.rstrip('s')}_id")


def classify(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], prior: DataFrame | None = None) -> DataFrame:
    """Outcome of every staged row under the load rules, and the ids of the parent rows that it refers to.

    Rows breaking not-null, length, check or reference rules (in that order)
    are rejected; of the rest, the first row per key by ``load_seq`` is kept and
    later ones skipped; a kept row whose unique value was already taken by an
    earlier kept row is rejected.  ``repeated`` marks kept rows with later rows of their key.

    References that are part of the key are joined last, by merging, and the one of
    fewest columns at the very end: rows then lie together by it, so the first row of
    each key is found without moving them once more.

    ``prior`` holds the classified rows of batches applied earlier: their kept
    rows already hold their keys and unique values, so new rows with those
    values are skipped or rejected as if all batches were loaded together.
    """
    d, ids, miss = rows, [], {}
    in_key = lambda ref: set(ref.columns) <= set(spec.key)
    for ref in sorted(spec.references, key=lambda ref: (in_key(ref), -len(ref.columns))):
        ids.append(parent_id(ref))
        parent = parents[ref.parent].select(*ref.parent_columns, F.col("batch_no").alias("_parent_batch"), F.col("id").alias(ids[-1]))
        flag = f"_miss_{ref.columns[0]}"
        d = K.reference_misses(d, ref, parent.hint("merge") if in_key(ref) else parent, flag, "_parent_batch", ids[-1])
        miss[ref.columns[0]] = F.col(flag)
    reference_col = K._first_name([(c, miss[c]) for c in spec.columns if c in miss])
    nn, ln, ck = K.first_null(spec), K.first_too_long(spec), K.first_check(spec)
    rule = (F.when(nn.isNotNull(), "not_null").when(ln.isNotNull(), "length")
            .when(ck.isNotNull(), "check").when(reference_col.isNotNull(), "reference"))
    d = d.select(*rows.columns, *ids, rule.alias("rule"), F.coalesce(nn, ln, ck, reference_col).alias("column_name"))
    allowed = F.col("rule").isNull()
    in_turn = Window.partitionBy(*spec.key).orderBy(~allowed, "load_seq")
    d = d.withColumns({"_kept": allowed & (F.row_number().over(in_turn) == 1), "_again": F.coalesce(F.lead(allowed).over(in_turn), F.lit(False))})
    if prior is not None:
        # Kept rows are the loaded ones and those rejected only for a taken unique value.
        prior_kept = prior.where((F.col("outcome") == "loaded") | (F.col("rule") == "unique"))
        held = prior_kept.select(*spec.key, F.lit(True).alias("_held")).hint("merge")
        d = d.join(held, list(spec.key), "left").withColumn("_kept", F.col("_kept") & F.col("_held").isNull()).drop("_held")
    kept = F.col("_kept")
    unique_rule = F.lit(None).cast("string")
    for j, u in enumerate(spec.unique):
        # A row that takes no value is a group of its own.
        takes = kept & ~K.any_null(u)
        later = F.row_number().over(Window.partitionBy(*u, F.when(~takes, F.col("load_seq"))).orderBy("load_seq")) > 1
        d = d.withColumn(f"_taken{j}", takes & later)
        if prior is not None:
            held = prior_kept.where(~K.any_null(u)).select(*u).distinct().withColumn("_held", F.lit(True)).hint("merge")
            d = d.join(held, list(u), "left").withColumn(f"_taken{j}", F.col(f"_taken{j}") | (takes & F.col("_held").isNotNull())).drop("_held")
        unique_rule = F.when(unique_rule.isNull() & F.col(f"_taken{j}"), F.lit(u[0])).otherwise(unique_rule)
    outcome = (F.when(~allowed, "rejected").when(~kept, "skipped")
               .when(unique_rule.isNotNull(), "rejected").otherwise("loaded"))
    return d.select(*rows.columns, *ids, outcome.alias("outcome"),
                    F.coalesce(F.col("rule"), F.when(unique_rule.isNotNull(), F.lit("unique"))).alias("rule"),
                    F.coalesce(F.col("column_name"), unique_rule).alias("column_name"), (kept & F.col("_again")).alias("repeated"))


def resolve_ids(loaded: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``<parent>_id`` for each reference; a reference with a null part gives null."""
    out = loaded
    for ref in spec.references:
        keys = parents[ref.parent].select(*[F.col(p).alias(c) for p, c in zip(ref.parent_columns, ref.columns)],
                                          F.col("id").alias(parent_id(ref)))
        out = out.join(keys, list(ref.columns), "left")
    return out


def load_registry(spark: SparkSession, base: str, folder: str | None = None) -> Registry:
    """Load the eight staged tables of ``base`` into a registry."""
    frames = {t: read_table(spark, base, t) for t in TABLES}
    return load_registry_from(spark, frames, folder or run_folder(spark, "academic_registry"))


def load_registry_from(spark: SparkSession, frames: dict[str, DataFrame], folder: str) -> Registry:
    """Load staged frames parent first; each table is written before its children read it."""
    registry = Registry(folder)
    _load_tables(spark, frames, registry, None, None)
    return registry


def apply_batches(spark: SparkSession, frames: dict[str, DataFrame], registry: Registry,
                  group: str) -> Registry:
    """Apply staged rows of batches later than any in ``registry`` as one more group.

    Only the new rows are classified; they meet the earlier groups through key
    joins (held keys, taken unique values, parents to resolve) and continue
    the surrogate ids.  The group is written under its own name, overwriting a
    partial attempt, and the returned registry includes it.
    """
    prior = registry if registry.groups else None
    _load_tables(spark, frames, registry, prior, group)
    return Registry(registry.folder, registry.groups + (group,))


def _load_tables(spark: SparkSession, frames: dict[str, DataFrame], out: Registry,
                 prior: Registry | None, group: str | None) -> None:
    parents: dict[str, DataFrame] = {}
    for spec in SPECS:
        name = spec.name
        rows = K.apply_defaults(frames[name], spec, F.col("batch_no"))
        before = prior.classified(spark, name) if prior else None
        write = lambda frame, kind: frame.write.mode("overwrite").option("compression", "zstd").parquet(out.path(kind, name, group))
        write(classify(rows, spec, parents, before), "classified")
        classified = spark.read.parquet(out.path("classified", name, group))
        loaded = classified.where(F.col("outcome") == "loaded").drop("outcome", "rule", "column_name")
        start = 1 + (prior.last_id(spark, name) if prior else 0)
        write(dense_ids(loaded if name in REFERENCED else loaded.select("load_seq"), "load_seq", start=start), "loaded")
        if name not in REFERENCED:
            continue
        parents[name] = spark.read.parquet(out.path("loaded", name, group)).drop("repeated")
        if prior:
            parents[name] = prior.loaded(spark, name).unionByName(parents[name])


def registry_for(spark: SparkSession, base: str) -> Registry:
    """The registry of ``base``, loaded once for each state of the staged tables and reused by the listings."""
    inputs = [table_path(base, table) for table in TABLES]
    return Registry(kept_folder(spark, "academic_registry_marked", inputs, lambda folder: load_registry(spark, base, folder)))


def loaded(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Loaded rows as the listings need them: by natural keys."""
    return registry_for(spark, base).rows(spark, table)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def registry_summary(spark: SparkSession, registry: Registry) -> DataFrame:
    frames = []
    for t in TABLES:
        c = registry.classified(spark, t)
        frames.append(c.agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("staged"),
            F.count_if(F.col("outcome") == "loaded").cast("bigint").alias("loaded"),
            F.count_if(F.col("outcome") == "skipped").cast("bigint").alias("skipped"),
            F.count_if(F.col("outcome") == "rejected").cast("bigint").alias("rejected")))
    return _union_all(frames)


def rejected_rows(spark: SparkSession, registry: Registry) -> DataFrame:
    return _union_all([registry.classified(spark, t).where(F.col("outcome") == "rejected").select(
        F.lit(t).alias("table_name"), "load_seq", "rule", "column_name") for t in TABLES])


# ---------------------------------------------------------------------------
# Registered jobs: the load and its audits.

def academic_registry_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the registry and report staged, loaded, skipped and rejected rows per table."""
    return registry_summary(spark, registry_for(spark, base))


def academic_rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    return rejected_rows(spark, registry_for(spark, base))


def academic_row_counts(spark: SparkSession, base: str) -> DataFrame:
    reg = registry_for(spark, base)
    return _union_all([reg.rows(spark, t).agg(F.lit(t).alias("table_name"),
                                                 F.count(F.lit(1)).cast("bigint").alias("row_count"))
                       for t in TABLES]).orderBy("table_name")


def academic_batch_verdict(spark: SparkSession, base: str) -> DataFrame:
    """Per load file: rows staged, rows rejected, and whether it would commit whole."""
    reg = registry_for(spark, base)
    rows = _union_all([reg.classified(spark, t).select("batch_no", "outcome") for t in TABLES])
    per_batch = rows.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("staged_rows"),
        F.count_if(F.col("outcome") == "rejected").cast("bigint").alias("rejected_rows"))
    return per_batch.withColumn("verdict", F.when(F.col("rejected_rows") == 0, "commit").otherwise("rollback"))


def academic_not_null_violations(spark: SparkSession, base: str) -> DataFrame:
    return _union_all([K.not_null_violations(staged(spark, base, t), SPEC[t]) for t in TABLES])


def academic_check_violations(spark: SparkSession, base: str) -> DataFrame:
    return _union_all([K.check_violations(staged(spark, base, t), SPEC[t]) for t in TABLES])


def academic_type_bound_violations(spark: SparkSession, base: str) -> DataFrame:
    return _union_all([K.length_violations(read_table(spark, base, t), SPEC[t]) for t in TABLES])


def academic_unique_violations(spark: SparkSession, base: str) -> DataFrame:
    return _union_all([K.unique_violations(staged(spark, base, t), SPEC[t]) for t in TABLES])


def academic_orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows whose reference matches no staged parent row in any batch.

    Parents are looked up as they are, repeated or not, so no task has to hold the distinct ones.
    """
    frames = []
    for spec in SPECS:
        rows = staged(spark, base, spec.name)
        for ref in spec.references:
            parent = staged(spark, base, ref.parent).select(*[F.col(p).alias(c) for p, c in zip(ref.parent_columns, ref.columns)])
            orphans = rows.where(~K.any_null(ref.columns)).join(parent, list(ref.columns), "left_anti")
            frames.append(orphans.select(F.lit(spec.name).alias("table_name"), "load_seq", F.lit(ref.name).alias("reference")))
    return _union_all(frames)


# ---------------------------------------------------------------------------
# Registered jobs: listings and summaries over the loaded registry.

OFFERING = ["course_code", "academic_year", "semester", "section_no"]
# Letter grades by lower score bound, highest first; below the last bound is F.
DEFAULT_BANDS = [(95, "A+"), (90, "A0"), (85, "B+"), (80, "B0"), (75, "C+"), (70, "C0"), (65, "D+"),
                 (60, "D0")]


def letter_grade(score: Column, bands=DEFAULT_BANDS, lowest: str = "F") -> Column:
    """Grade of a score by lower bounds (highest first); null stays null."""
    out = F.when(score.isNull(), F.lit(None).cast("string"))
    for bound, grade in bands:
        out = out.when(score >= bound, F.lit(grade))
    return out.otherwise(F.lit(lowest))


def students_by_department(spark: SparkSession, base: str) -> DataFrame:
    s = loaded(spark, base, "students")
    d = loaded(spark, base, "departments").select(F.col("code").alias("department_code"),
                                                  F.col("name").alias("department_name"))
    return (s.join(d, "department_code")
            .select("department_code", "department_name", "student_no", "name", "year_level", "status")
            .orderBy("department_code", "student_no"))


def students_by_status_year(spark: SparkSession, base: str, status: str = "ENROLLED",
                            year_level: int | None = None) -> DataFrame:
    s = loaded(spark, base, "students").where(F.col("status") == status)
    if year_level is not None:
        s = s.where(F.col("year_level") == year_level)
    return s.select("student_no", "name", "department_code", "year_level", "status", "admission_date")


def offerings_by_term(spark: SparkSession, base: str, academic_year: int = 2025,
                      semester: int = 1) -> DataFrame:
    o = loaded(spark, base, "course_offerings").where(
        (F.col("academic_year") == academic_year) & (F.col("semester") == semester))
    c = loaded(spark, base, "courses").select("course_code", F.col("name").alias("course_name"), "credits")
    return o.join(c, "course_code").select("course_code", "course_name", "credits", "section_no",
                                           "professor_no", "capacity", "schedule_info")


def offerings_by_professor(spark: SparkSession, base: str) -> DataFrame:
    o = loaded(spark, base, "course_offerings")
    p = loaded(spark, base, "professors").select("professor_no", F.col("name").alias("professor_name"))
    c = loaded(spark, base, "courses").select("course_code", F.col("name").alias("course_name"))
    return o.join(p, "professor_no").join(c, "course_code").select(
        "professor_no", "professor_name", "course_code", "course_name", "academic_year", "semester",
        "section_no")


def enrollments_by_student(spark: SparkSession, base: str) -> DataFrame:
    e = loaded(spark, base, "enrollments")
    s = loaded(spark, base, "students").select("student_no", F.col("name").alias("student_name"))
    return e.join(s, "student_no").select("student_no", "student_name", *OFFERING, "status", "score")


def enrollment_score_filled(spark: SparkSession, base: str, fill: str = "0.00") -> DataFrame:
    e = loaded(spark, base, "enrollments")
    filled = F.coalesce(F.col("score"), F.lit(fill).cast("decimal(5,2)")).cast("decimal(5,2)")
    return e.select("student_no", *OFFERING, "status", "score", filled.alias("score_filled"))


def enrollment_letter_grade(spark: SparkSession, base: str, bands=DEFAULT_BANDS) -> DataFrame:
    e = loaded(spark, base, "enrollments")
    return e.select("student_no", *OFFERING, "score", letter_grade(F.col("score"), bands).alias("grade"))


def enrollment_detail(spark: SparkSession, base: str) -> DataFrame:
    """Enrollments with student, offering, course and professor; the classroom is optional.

    Offerings get their details first, so the enrollments are moved only twice: to the students and to the offerings.
    """
    e = loaded(spark, base, "enrollments").select("student_no", *OFFERING, "status", "score")
    s = loaded(spark, base, "students").select("student_no", F.col("name").alias("student_name"))
    o = loaded(spark, base, "course_offerings").select(*OFFERING, "professor_no", "building", "room_no")
    c = loaded(spark, base, "courses").select("course_code", F.col("name").alias("course_name"), "credits")
    p = loaded(spark, base, "professors").select("professor_no", F.col("name").alias("professor_name"))
    r = loaded(spark, base, "classrooms").select("building", "room_no", F.col("capacity").alias("room_capacity"))
    offerings = o.join(c, "course_code").join(p, "professor_no").join(r, ["building", "room_no"], "left")
    # Merged, since a broadcast would take all students through the driver.
    joined = e.join(s.hint("merge"), "student_no").join(offerings.hint("merge"), OFFERING)
    return joined.select("student_no", "student_name", "course_code", "course_name", "credits",
                         "academic_year", "semester", "section_no", "professor_name", "building",
                         "room_no", "room_capacity", "status", "score")


def department_grade_summary(spark: SparkSession, base: str) -> DataFrame:
    """Score statistics per department, from those of each course, so that only one row per course meets the courses."""
    return grades_by_department(loaded(spark, base, "enrollments"), loaded(spark, base, "courses"))


def grades_by_department(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    score = F.when(F.col("status") == "COMPLETED", F.col("score"))
    per_course = enrollments.groupBy("course_code").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_if(F.col("status") == "COMPLETED").alias("completed"),
        F.count(score).alias("graded"), F.sum(score).alias("total"), F.min(score).alias("min_score"), F.max(score).alias("max_score"))
    return per_course.join(courses.select("course_code", "department_code"), "course_code").groupBy("department_code").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("enrollments", "completed", "graded")],
        F.try_divide(F.sum("total").cast("double"), F.sum("graded").cast("double")).alias("avg_score"),
        F.min("min_score").alias("min_score"), F.max("max_score").alias("max_score"))


def enrollment_status_summary(spark: SparkSession, base: str) -> DataFrame:
    e = loaded(spark, base, "enrollments")
    return e.groupBy("academic_year", "semester", "status").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def offering_capacity_usage(spark: SparkSession, base: str) -> DataFrame:
    """Active (not cancelled) enrollments per loaded offering against its capacity.

    Enrollments are counted per offering first (a partial aggregate, so the
    hot offering costs one row per map task), then joined to the offerings.
    """
    o = loaded(spark, base, "course_offerings").select(*OFFERING, "capacity")
    active = (loaded(spark, base, "enrollments").where(F.col("status") != "CANCELLED")
              .groupBy(*OFFERING).agg(F.count(F.lit(1)).alias("active")))
    joined = o.join(active, OFFERING, "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
    return joined.select(*OFFERING, "capacity", "active",
                         (F.col("active") / F.col("capacity")).cast("double").alias("fill_ratio"),
                         (F.col("active") > F.col("capacity")).alias("over_capacity"))


def advisor_load(spark: SparkSession, base: str) -> DataFrame:
    p = loaded(spark, base, "professors").select("professor_no", "department_code")
    a = loaded(spark, base, "advisors").groupBy("professor_no").agg(F.count(F.lit(1)).alias("advisees"))
    return p.join(a, "professor_no", "left").select(
        "professor_no", "department_code", F.coalesce("advisees", F.lit(0)).cast("bigint").alias("advisees"))


def course_grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    e = loaded(spark, base, "enrollments").where(F.col("score").isNotNull())
    counts = e.groupBy("course_code", letter_grade(F.col("score")).alias("grade")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    totals = e.groupBy("course_code").agg(F.count(F.lit(1)).alias("_graded"))
    return counts.join(totals, "course_code").select(
        "course_code", "grade", "rows", (F.col("rows") / F.col("_graded")).cast("double").alias("share"))


def student_credit_summary(spark: SparkSession, base: str) -> DataFrame:
    s = loaded(spark, base, "students").select("student_no")
    e = loaded(spark, base, "enrollments").where(F.col("status") == "COMPLETED")
    c = loaded(spark, base, "courses").select("course_code", "credits")
    ec = e.join(c, "course_code")
    scored = F.col("score").isNotNull()
    per_student = ec.groupBy("student_no").agg(
        F.count(F.lit(1)).alias("completed"),
        F.sum(F.when(scored & (F.col("score") >= 60), F.col("credits"))).alias("earned_credits"),
        F.sum(F.when(scored, F.col("credits") * F.col("score"))).alias("_weighted"),
        F.sum(F.when(scored, F.col("credits"))).alias("_credits"))
    joined = s.join(per_student, "student_no", "left")
    return joined.select(
        "student_no", F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
        F.coalesce("earned_credits", F.lit(0)).cast("bigint").alias("earned_credits"),
        F.try_divide(F.col("_weighted").cast("double"), F.col("_credits").cast("double")).alias("weighted_score"))


def academic_loaded_ids(spark: SparkSession, base: str) -> DataFrame:
    """Surrogate id of every loaded row, and the ids of the parent rows that it refers to."""
    references = ["department_id", "student_id", "professor_id", "course_id", "classroom_id", "offering_id"]
    registry = registry_for(spark, base)
    frames = []
    for table in TABLES:
        rows = registry.loaded(spark, table)
        frames.append(rows.select(F.lit(table).alias("table_name"), "load_seq", F.col("id").cast("bigint").alias("id"), *[
            (F.col(name) if name in rows.columns else F.lit(None)).cast("bigint").alias(name) for name in references]))
    return _union_all(frames)
