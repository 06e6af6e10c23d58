"""Declarative table rules checked as queries: not null, length, check, unique, reference.

Spark's Parquet tables do not enforce keys or checks, so a :class:`TableSpec`
states them and every rule becomes a filter, an aggregate or a join.  A rule
on a null value passes, as in SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """Child columns that must match a parent table's key columns."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return ",".join(self.columns)


@dataclass
class TableSpec:
    """Columns in table order and the rules a staged row must keep."""

    name: str
    columns: list[str]
    optional: set[str] = field(default_factory=set)
    defaults: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    checks: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    references: list[Reference] = field(default_factory=list)
    key: tuple[str, ...] = ()
    unique: list[tuple[str, ...]] = field(default_factory=list)

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]

    @property
    def all_keys(self) -> list[tuple[str, ...]]:
        return [self.key] + self.unique


def apply_defaults(df: DataFrame, spec: TableSpec, batch: Column) -> DataFrame:
    """Fill nulls in defaulted columns; a default may depend on the row's batch."""
    return df.withColumns({c: F.coalesce(F.col(c), fn(batch)) for c, fn in spec.defaults.items()})


def _first_name(flags: list[tuple[str, Column]]) -> Column:
    """Name of the first true flag, in list order, or null."""
    out = F.lit(None).cast("string")
    for name, flag in reversed(flags):
        out = F.when(flag, F.lit(name)).otherwise(out)
    return out


def _all_names(flags: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]))


def null_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNull()) for c in spec.required]


def length_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(c, F.length(F.col(c)) > n) for c in spec.columns if (n := spec.lengths.get(c))]


def check_flags(spec: TableSpec) -> list[tuple[str, Column]]:
    return [(c, ~F.coalesce(rule(F.col(c)), F.lit(True))) for c in spec.columns
            if (rule := spec.checks.get(c))]


def first_null(spec: TableSpec) -> Column:
    return _first_name(null_flags(spec))


def first_too_long(spec: TableSpec) -> Column:
    return _first_name(length_flags(spec))


def first_check(spec: TableSpec) -> Column:
    return _first_name(check_flags(spec))


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, load_seq, column_name) for each required column that is null."""
    return df.select(F.lit(spec.name).alias("table_name"), "load_seq",
                     F.explode(_all_names(null_flags(spec))).alias("column_name"))


def check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, load_seq, column_name) for each failing check rule."""
    return df.select(F.lit(spec.name).alias("table_name"), "load_seq",
                     F.explode(_all_names(check_flags(spec))).alias("column_name"))


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, load_seq, column_name, length, max_length) for over-long text."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"),
                                 F.lit(n).alias("max_length"))
                        for c, n in spec.lengths.items() if c in spec.columns])
    rows = df.select(F.lit(spec.name).alias("table_name"), "load_seq", F.inline(entries))
    return rows.where(F.col("length") > F.col("max_length"))


def key_text(columns: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in columns])


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """(table_name, key_name, key_value, rows) for key values held by two or more rows.

    Rows with a null key part are ignored for that key.  Counting is a partial
    aggregate, so a value held by a third of the table costs one row per map.
    """
    out = None
    for key in spec.all_keys:
        present = df.where(~any_null(key))
        counted = (present.groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                   .where(F.col("rows") >= 2)
                   .select(F.lit(spec.name).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                           key_text(key).alias("key_value"), "rows"))
        out = counted if out is None else out.unionByName(counted)
    return out


def any_null(columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def reference_misses(child: DataFrame, ref: Reference, parent_keys: DataFrame, flag: str,
                     parent_batch: str | None = None, parent_id: str | None = None) -> DataFrame:
    """Mark child rows whose non-null reference finds no parent key, in column ``flag``.

    ``parent_keys`` holds the parent's key columns (unique) and optionally a
    ``parent_batch`` column; then the parent must come from a batch no later
    than the child's ``batch_no``. With ``parent_id``, the parent's column of
    that name is added to the child.
    """
    renamed = parent_keys.select(*[F.col(p).alias(c) for p, c in zip(ref.parent_columns, ref.columns)],
                                 *([F.col(parent_batch).alias("_pbatch")] if parent_batch else []),
                                 *([parent_id] if parent_id else []),
                                 F.lit(True).alias("_found"))
    joined = child.join(renamed, list(ref.columns), "left")
    found = F.col("_found").isNotNull()
    if parent_batch:
        found = found & (F.col("_pbatch") <= F.col("batch_no"))
    miss = ~any_null(ref.columns) & ~found
    drop = ["_found"] + (["_pbatch"] if parent_batch else [])
    return joined.withColumn(flag, miss).drop(*drop)
