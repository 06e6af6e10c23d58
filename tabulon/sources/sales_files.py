"""Sales record files: one JSON array of records per file, read as variants.

Input ``files`` has ``file_name``, ``received_at`` and ``content``.  A file
delivered more than once counts once, by its latest delivery.  Records are
parsed as Spark variants, which keep JSON's own types: a quoted number stays a
string, ``true`` stays a boolean, and an absent key differs from a null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEYS = ["region", "category", "amount", "month"]
TEXT_KEYS = ["region", "category", "month"]


@dataclass
class ScanResult:
    """One row per array element, and the files that are not one JSON array."""

    records: DataFrame
    bad_files: DataFrame


def latest_deliveries(files: DataFrame) -> DataFrame:
    """Each file name once: the delivery with the largest ``received_at``.

    The latest time per name is a small fixed-width aggregate; contents are
    then kept by a semi join instead of being carried through an aggregate.
    """
    latest = files.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return files.join(latest, ["file_name", "received_at"], "left_semi")


def json_kind(v: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s.startswith("OBJECT"), "object").when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string").when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null").otherwise("number"))


def _key(el: Column, key: str) -> Column:
    return F.variant_get(el, f"$.{key}", "variant")


def scan_records(files: DataFrame) -> ScanResult:
    """Parse each latest delivery and explode its array into one row per element.

    The content is read as the first of two elements of an outer array, so each record is a variant
    of its own and a file may be of any size. The parser stops where the outer array ends, even if a
    surplus bracket in the content ended it. The second element therefore holds the content's digest:
    if it is read back, the whole content was read as one array.
    Duplicate keys in an object keep the last value, as JSON readers commonly do.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    digest = F.sha2("content", 256)
    outer = F.from_json(F.concat(F.lit("["), F.col("content"), F.lit(',["'), digest, F.lit('"]]')), "array<array<variant>>")
    seal = F.try_variant_get(F.get(F.get("_outer", F.lit(1)), F.lit(0)), "$", "string")
    whole = (F.size("_outer") == 2) & (F.size(F.get("_outer", F.lit(1))) == 1) & (seal == digest)
    parsed = latest_deliveries(files).withColumn("_outer", outer).select(
        "file_name", "received_at", "content", F.when(whole, F.get("_outer", F.lit(0))).alias("_items"))
    other = F.schema_of_variant(F.try_parse_json("content"))
    bad = parsed.where(F.col("_items").isNull()).select(
        "file_name", "received_at",
        F.when(other.isNull() | other.startswith("ARRAY"), "not valid JSON").otherwise("top level is not an array")
        .alias("reason"))
    elements = parsed.where(F.col("_items").isNotNull()).select(
        "file_name", F.posexplode("_items").alias("_pos", "_el"))
    el = F.col("_el")
    is_object = F.schema_of_variant(el).startswith("OBJECT")
    cols = [F.col("file_name"), (F.col("_pos") + 1).cast("int").alias("pos"), json_kind(el).alias("kind")]
    for key in RECORD_KEYS:
        cols.append(F.when(is_object, F.coalesce(json_kind(_key(el, key)), F.lit("absent")))
                    .otherwise(F.lit("absent")).alias(f"{key}_type"))
    typed = elements.select(*cols, "_el")
    values = [F.when(F.col(f"{k}_type") == "string", F.try_variant_get("_el", f"$.{k}", "string")).alias(k)
              for k in TEXT_KEYS]
    amount = F.when(F.col("amount_type") == "number",
                    F.try_variant_get("_el", "$.amount", "double")).alias("amount")
    records = typed.select("file_name", "pos", "kind", *[f"{k}_type" for k in RECORD_KEYS],
                           values[0], values[1], amount, values[2])
    return ScanResult(records, bad)
