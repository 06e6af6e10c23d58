"""The academic registry with corrections applied: current values, and every version of each row."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.ranking import in_ranges, total_below
from tabulon.plans import academic as A
from tabulon.plans.academic_changes import CLOCK_COLUMNS
from tabulon.session import run_folder
from tabulon.sources.tables import read_table


def corrections(loaded: DataFrame, skipped: DataFrame, given: DataFrame, table: str) -> DataFrame:
    """Loaded rows and the skipped rows of their keys, with what each of them has to say.

    ``row_seq`` is the loaded row's load_seq. A column that isn't part of the key is a struct of its value, or null if
    the row leaves the present value as it is: where a defaulted column was not given, and where a value that must be
    unique also stands on a staged row with another key.
    """
    spec, key = A.SPEC[table], list(A.SPEC[table].key)
    columns = [c for c in spec.columns if c not in key]
    rows = loaded.select(F.col("load_seq").alias("row_seq"), "load_seq", "batch_no", *key, *columns)
    steps = rows.unionByName(skipped.select("load_seq", "batch_no", *key, *columns).join(rows.select("row_seq", *key), key))
    silent = {c: F.lit(False) for c in columns}
    if defaults := [c for c in columns if c in spec.defaults]:
        steps = steps.join(given.select("load_seq", *[F.col(c).isNull().alias(f"absent_{c}") for c in defaults]), "load_seq")
        silent |= {c: F.col(f"absent_{c}") for c in defaults}
    for (column,) in spec.unique:
        owner = F.struct(*key)
        told = given.select(column, *key).join(steps.select(column).distinct(), column, "left_semi")
        shared = told.groupBy(column).agg(F.min(owner).alias("first"), F.max(owner).alias("last")).where("not first <=> last")
        steps = steps.join(shared.select(column, F.lit(True).alias(f"shared_{column}")), column, "left")
        silent[column] = F.col(f"shared_{column}").isNotNull()
    first = F.col("load_seq") == F.col("row_seq")
    return steps.select("row_seq", "load_seq", "batch_no", *[
        F.when(first | ~silent[c], F.struct(F.col(c).alias("value"))).alias(c) for c in columns])


def row_versions(steps: DataFrame, columns: list[str]) -> DataFrame:
    """Every version of each row: row_seq, version, source_seq, from_batch, until_batch, changed and the columns.

    ``steps`` is made by :func:`corrections`. A step that changes a column other than the load's own times starts a
    version, which lasts until the next one starts and holds the values with which it ended. The steps are dealt into
    ranges of similar size, and the last word on each column is handed from range to range, so a row that is corrected
    over and over doesn't end up in one task.
    """
    placed = in_ranges(steps, ["row_seq", "load_seq"], "row_versions")
    so_far = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("row_seq", "part").orderBy("load_seq").rowsBetween(*so_far)
    earlier = Window.partitionBy("row_seq").orderBy("part").rowsBetween(*so_far)
    last = placed.groupBy("row_seq", "part").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("load_seq"))).alias(f"last_{c}") for c in columns])
    handed = last.select("row_seq", "part", *[F.last(f"last_{c}", ignorenulls=True).over(earlier).alias(f"handed_{c}") for c in columns])
    known = placed.select("*", *[F.last(c, ignorenulls=True).over(inside).alias(f"inside_{c}") for c in columns]).join(handed, ["row_seq", "part"])
    before = {c: F.coalesce(f"inside_{c}", f"handed_{c}") for c in columns}
    changed = [F.when(F.col(c).isNotNull() & before[c].isNotNull() & ~F.col(c)["value"].eqNullSafe(before[c]["value"]), F.lit(c))
               for c in columns if c not in CLOCK_COLUMNS]
    told = known.select("row_seq", "load_seq", "batch_no", "part", F.array_compact(F.array(*changed)).alias("changed"),
                        F.struct(*[F.coalesce(F.col(c), before[c])["value"].alias(c) for c in columns]).alias("row"))
    starts = (F.col("load_seq") == F.col("row_seq")) | (F.size("changed") > 0)
    numbered = total_below(told.withColumn("starts", starts.cast("int")), ["row_seq"], "load_seq", "starts", "earlier")
    source = F.struct("load_seq", "batch_no", "changed")
    versions = numbered.groupBy("row_seq", (F.col("earlier") + F.col("starts")).cast("int").alias("version")).agg(
        F.max_by(source, F.when(F.col("starts") == 1, F.col("load_seq"))).alias("source"), F.max_by("row", "load_seq").alias("row"))
    following = versions.select("row_seq", (F.col("version") - 1).alias("version"), F.col("source.batch_no").alias("until_batch"))
    return versions.join(following, ["row_seq", "version"], "left").select(
        "row_seq", "version", F.col("source.load_seq").alias("source_seq"), F.col("source.batch_no").alias("from_batch"),
        "until_batch", F.col("source.changed").alias("changed"), "row.*")


def write_history(spark: SparkSession, registry: A.Registry, given: dict[str, DataFrame], folder: str) -> None:
    """Write every table's versions, its current rows and its rejected rows below ``folder``.

    Current rows keep the ids of the loaded ones, so references to them hold. Only rows whose key was staged again can
    have corrections; the others have one version, and stay as they were loaded.
    """
    parents = {table: registry.rows(spark, table) for table in A.REFERENCED}
    for table, spec in A.SPEC.items():
        write = lambda frame, kind: frame.write.option("compression", "zstd").parquet(f"{folder}/{kind}/{table}")
        classified, loaded = registry.classified(spark, table), registry.marked(spark, table)
        columns = [c for c in spec.columns if c not in spec.key]
        single, repeated = (loaded.where(which).drop("repeated") for which in ("not repeated", "repeated"))
        write(row_versions(corrections(repeated, classified.where("outcome = 'skipped'"), given[table], table), columns), "corrected")
        corrected = spark.read.parquet(f"{folder}/corrected/{table}")
        write(corrected.unionByName(single.select(
            F.col("load_seq").alias("row_seq"), F.lit(1).alias("version"), F.col("load_seq").alias("source_seq"), F.col("batch_no").alias("from_batch"),
            F.lit(None).cast("int").alias("until_batch"), F.array().cast("array<string>").alias("changed"), *columns)), "versions")
        write(classified.where("outcome = 'rejected'"), "rejected")
        # References within the key are never corrected; the others are resolved anew.
        open_references = [ref for ref in spec.references if not set(ref.columns) <= set(spec.key)]
        values = corrected.where("until_batch is null").select(F.col("row_seq").alias("load_seq"), *columns)
        current = repeated.drop(*columns, *map(A.parent_id, open_references)).join(values, "load_seq")
        rows = A.resolve_ids(current, replace(spec, references=open_references), parents).unionByName(single)
        write(registry.with_ids(rows, table), "current")


def academic_registry_history(spark: SparkSession, base: str) -> DataFrame:
    """Load the registry so that corrections count: all versions of its rows, with the load files in which they held."""
    folder = run_folder(spark, "academic_registry_history")
    write_history(spark, A.registry_for(spark, base), {table: read_table(spark, base, table) for table in A.TABLES}, folder)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{folder}/versions/{table}").select(
            F.lit(table).alias("table_name"), F.col("row_seq").alias("load_seq"), "version", "source_seq", "from_batch", "until_batch", "changed")
        for table in A.TABLES])
