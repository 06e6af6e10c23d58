"""Census extract files held as lines: parsing, file digests and manifest checks.

Input ``lines`` has ``file_name``, ``line_no`` (1-based) and ``line``.  A file's
bytes are its lines in ``line_no`` order, each followed by a newline.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.text import comma_fields, is_blank, is_whole_number, strip_ws
from tabulon.functions.workers import ship_by_value

ship_by_value(__name__)

# The 15 census fields in file order, as written in the files' documentation.
CENSUS_FIELDS = [
    "age", "workclass", "fnlwgt", "education", "education-num", "marital-status",
    "occupation", "relationship", "race", "sex", "capital-gain", "capital-loss",
    "hours-per-week", "native-country", "income",
]
NUMERIC_FIELDS = ["age", "fnlwgt", "education-num", "capital-gain", "capital-loss", "hours-per-week"]
CATEGORICAL_FIELDS = [
    "workclass", "education", "marital-status", "occupation", "relationship", "race", "sex",
    "native-country",
]
MISSING_TOKEN = "?"


def column_of(field: str) -> str:
    """Table column name of a census field: hyphens become underscores."""
    return field.replace("-", "_")


CENSUS_COLUMNS = [column_of(f) for f in CENSUS_FIELDS]
NUMERIC_COLUMNS = [column_of(f) for f in NUMERIC_FIELDS]
CATEGORICAL_COLUMNS = [column_of(f) for f in CATEGORICAL_FIELDS]
KEY_COLUMNS = ["file_name", "line_no"]


@dataclass
class IngestResult:
    """Typed rows, quarantined lines and the per-file count check against the manifest."""

    rows: DataFrame
    quarantine: DataFrame
    count_check: DataFrame


def split_fields(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their comma-separated, stripped ``_fields`` ('?' is null)."""
    raw = comma_fields(F.col("line"))
    return _fenced(lines.where(~is_blank(F.col("line"))).select(
        "*", F.transform(raw, lambda value: F.nullif(value, F.lit(MISSING_TOKEN))).alias("_split")))


def _fenced(df: DataFrame) -> DataFrame:
    """Hand ``_split`` on as ``_fields`` through a one-row generator.

    A filter on a generated column stays above the generator, so the test of the numbers reads the fields instead of
    having the line split inlined into it again.
    """
    return df.select(*[c for c in df.columns if not c.startswith("_split")], F.explode(F.array("_split")).alias("_fields"))


def field(name: str) -> Column:
    """A census column among the ``_fields`` of a line; null where the line is too short."""
    return F.get(F.col("_fields"), F.lit(CENSUS_COLUMNS.index(name)))


def not_whole(value: Column) -> Column:
    """True for a given value that is no whole number within bigint range."""
    return value.isNotNull() & (~is_whole_number(value) | value.try_cast("bigint").isNull())


def well_formed(count_ok: Column) -> Column:
    """Whether a line has its 15 fields and whole numbers where they belong.

    The numbers are tested by one expression over an array: written out for each column, the code that Spark makes of
    them is too long for the JVM to compile, and runs many times slower.
    """
    return count_ok & ~F.exists(F.array(*map(field, NUMERIC_COLUMNS)), not_whole)


def typed_rows(fields: DataFrame, count_ok: Column, count_text: Column) -> tuple[DataFrame, DataFrame]:
    """Split lines with stripped ``_fields`` into well-formed typed rows and quarantined lines.

    ``count_ok`` tells whether a line has exactly 15 fields, ``count_text`` how many.
    """
    reason = F.when(~count_ok, F.concat(F.lit("expected 15 fields, found "), count_text))
    for name in NUMERIC_COLUMNS:
        reason = reason.when(not_whole(field(name)), F.lit(f"{name} is not a whole number"))
    good = fields.where(well_formed(count_ok)).select(
        *KEY_COLUMNS, *[(field(c).cast("bigint") if c in NUMERIC_COLUMNS else field(c)).alias(c) for c in CENSUS_COLUMNS])
    bad = fields.where(~well_formed(count_ok)).select(*KEY_COLUMNS, reason.alias("reason"), "line")
    return good, bad


def field_count_ok() -> Column:
    return F.size("_fields") == len(CENSUS_FIELDS)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse census lines by splitting text: (typed rows, quarantined lines)."""
    return typed_rows(split_fields(lines), field_count_ok(), F.size("_fields").cast("string"))


def parse_lines_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse census lines with Spark's CSV reader (``from_csv``), under the same rules.

    Quoting is switched off, so a comma always separates fields as in the text
    split.  The reader fills 16 slots: a line has exactly 15 fields when slot 15
    is filled and slot 16 is not (empty fields read as '', never as null).
    """
    slots = len(CENSUS_FIELDS) + 1
    schema = ", ".join(f"c{i} STRING" for i in range(slots))
    options = {"sep": ",", "quote": "", "escape": "", "nullValue": "\u0000",
               "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
    parsed = lines.where(~is_blank(F.col("line"))).select(
        "file_name", "line_no", "line", F.from_csv(F.col("line"), schema, options).alias("_csv"))
    filled = sum((F.col(f"_csv.c{i}").isNotNull().cast("int") for i in range(slots)), F.lit(0))
    count_ok = F.col("_csv.c14").isNotNull() & F.col("_csv.c15").isNull()
    count_text = F.when(filled >= slots, F.lit("more than 15")).otherwise(filled.cast("string"))
    cleaned = F.transform(F.array(*[F.col(f"_csv.c{i}") for i in range(len(CENSUS_FIELDS))]),
                          lambda value: F.nullif(strip_ws(value), F.lit(MISSING_TOKEN)))
    fields = _fenced(parsed.select(*KEY_COLUMNS, "line", count_ok.alias("_count_ok"), count_text.alias("_count_text"), cleaned.alias("_split")))
    return typed_rows(fields, F.col("_count_ok"), F.col("_count_text"))


def line_count_check(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file: non-blank lines and columns against the manifest's expectations."""
    counted = lines.groupBy("file_name").agg(
        F.count_if(~is_blank(F.col("line"))).alias("rows"))
    entries = manifest.where(F.col("filename").isNotNull()).select(
        F.col("filename").alias("file_name"), "expected_rows", "expected_columns")
    joined = counted.join(entries, "file_name", "left")
    return joined.select(
        "file_name", "rows", "expected_rows",
        F.lit(len(CENSUS_FIELDS)).cast("bigint").alias("columns"), "expected_columns",
        (F.col("rows").eqNullSafe(F.col("expected_rows"))
         & F.lit(len(CENSUS_FIELDS)).cast("bigint").eqNullSafe(F.col("expected_columns")))
        .alias("matches"))


def ingest(lines: DataFrame, manifest: DataFrame | None = None) -> IngestResult:
    """Typed census rows, their quarantine and, given a manifest, the count check."""
    rows, quarantine = parse_lines(lines)
    check = line_count_check(lines, manifest) if manifest is not None else None
    return IngestResult(rows, quarantine, check)


# ---------------------------------------------------------------------------
# File size and digest.

def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each file whose lines arrive in (file_name, line_no) order.

    The rows of one file are contiguous in the partition, so the hash is fed
    incrementally and memory stays at one Arrow batch, however large the file.
    """
    current, digest = None, None
    names, digests = [], []
    for batch in batches:
        files = batch.column("file_name").to_pylist()
        texts = batch.column("line").to_pylist()
        start = 0
        for i in range(1, len(files) + 1):
            if i == len(files) or files[i] != files[start]:
                if files[start] != current:
                    if current is not None:
                        names.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = files[start], hashlib.sha256()
                digest.update(("\n".join(texts[start:i]) + "\n").encode("utf-8"))
                start = i
        if len(names) >= 1024:
            yield pa.RecordBatch.from_pydict({"file_name": names, "sha256": digests})
            names, digests = [], []
    if current is not None:
        names.append(current)
        digests.append(digest.hexdigest())
    if names:
        yield pa.RecordBatch.from_pydict({"file_name": names, "sha256": digests})


def file_digests(lines: DataFrame) -> DataFrame:
    """Per file: byte size and lowercase hex SHA-256 of the file's bytes.

    Size is a plain distributed sum.  SHA-256 is sequential by definition, so
    each file's lines are hash-partitioned by name, sorted by line number within
    the partition and hashed as a stream; no file is ever collected in memory.
    """
    sizes = lines.groupBy("file_name").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"))
    ordered = (lines.select("file_name", "line_no", "line")
               .repartition("file_name")
               .sortWithinPartitions("file_name", "line_no"))
    digests = ordered.select("file_name", "line").mapInArrow(
        _digest_partition, "file_name string, sha256 string")
    return sizes.join(digests, "file_name")


def manifest_check(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each file named by the manifest or the lines, checked against its entries.

    A file may have several manifest entries; every entry must be complete and
    agree with the file.  A null entry value makes the matching check false.
    """
    entries = manifest.where(F.col("filename").isNotNull())
    per_entry = entries.groupBy(F.col("filename").alias("file_name")).agg(
        F.bool_and(F.col("expected_rows").isNotNull() & F.col("expected_columns").isNotNull()
                   & F.col("size_bytes").isNotNull() & F.col("sha256").isNotNull())
        .alias("complete"),
        F.collect_set(F.col("size_bytes")).alias("_sizes"),
        F.count_if(F.col("size_bytes").isNull()).alias("_null_sizes"),
        F.collect_set(F.lower(F.col("sha256"))).alias("_digests"),
        F.count_if(F.col("sha256").isNull()).alias("_null_digests"),
    ).withColumn("listed", F.lit(True))
    actual = file_digests(lines).withColumn("present", F.lit(True))
    both = per_entry.join(actual, "file_name", "full")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    present = F.coalesce(F.col("present"), F.lit(False))
    size_ok = (listed & present & (F.col("_null_sizes") == 0) & (F.size("_sizes") == 1)
               & (F.get(F.col("_sizes"), 0) == F.col("size_bytes")))
    sha_ok = (listed & present & (F.col("_null_digests") == 0) & (F.size("_digests") == 1)
              & (F.get(F.col("_digests"), 0) == F.col("sha256")))
    complete = listed & F.coalesce(F.col("complete"), F.lit(False))
    return both.select(
        F.col("file_name").alias("filename"),
        listed.alias("listed"),
        present.alias("present"),
        complete.alias("complete"),
        F.col("size_bytes"),
        F.col("sha256"),
        F.coalesce(size_ok, F.lit(False)).alias("size_ok"),
        F.coalesce(sha_ok, F.lit(False)).alias("sha256_ok"),
        F.coalesce(listed & present & complete & size_ok & sha_ok, F.lit(False)).alias("valid"),
    )
