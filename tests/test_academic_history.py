"""Versions of registry rows against a plain replay of made-up corrections, one row after another."""

import random

import pytest

from tabulon.plans import academic as A
from tabulon.plans import academic_history as H
from tests.test_academic import D, ROWS, SCHEMAS


def replay(classified, given, table):
    """(load_seq, version, source_seq, from_batch, until_batch, changed) by a loop over all rows, and the last values."""
    spec = A.SPEC[table]
    columns = [c for c in spec.columns if c not in spec.key]
    key = lambda row: tuple(row[c] for c in spec.key)
    raw = {row["load_seq"]: row for row in given}
    rows, versions = {}, []
    for row in sorted(classified, key=lambda r: r["load_seq"]):
        if row["outcome"] == "loaded":
            rows[key(row)] = {c: row[c] for c in columns} | {"load_seq": row["load_seq"]}
            versions.append([row["load_seq"], 1, row["load_seq"], row["batch_no"], None, []])
        elif row["outcome"] == "skipped" and key(row) in rows:
            now, changed = rows[key(row)], []
            for c in columns:
                taken = (c,) in spec.unique and any(other[c] == row[c] and key(other) != key(row) for other in given)
                if taken or (c in spec.defaults and raw[row["load_seq"]][c] is None):
                    continue
                if now[c] != row[c] and c not in H.CLOCK_COLUMNS:
                    changed.append(c)
                now[c] = row[c]
            if changed:
                latest = max((v for v in versions if v[0] == now["load_seq"]), key=lambda v: v[1])
                latest[4] = row["batch_no"]
                versions.append([now["load_seq"], latest[1] + 1, row["load_seq"], row["batch_no"], None, changed])
    return sorted(map(str, versions)), {row["load_seq"]: row for row in rows.values()}


@pytest.fixture()
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_versions_equal_a_replay(spark, scratch, many_parts):
    draw = random.Random(4)
    rows = {table: list(own) for table, own in ROWS.items()}
    for n in range(10, 160):
        # Most corrections are of one student, so that they cover several ranges.
        who = draw.choice(["S1"] * 6 + ["S7", "S8"])
        rows["students"].append((n, n // 10, who, draw.choice(["CS", "MA"]), draw.choice(["Ann", "Eve"]), draw.choice([f"{who}@x", f"{who}@y", "all@x"]),
                                 draw.choice([None, "1"]), None, draw.choice([1, 2]), draw.choice([None, "LEAVE", "ENROLLED"]), D, None))
        rows["departments"].append((n, n // 10, draw.choice(["CS", "MA", "BI"]), draw.choice(["Maths", "Computing", "Data"]), draw.choice([None, "02-1"])))
    frames = {table: spark.createDataFrame(own, SCHEMAS[table]) for table, own in rows.items()}
    registry = A.load_registry_from(spark, frames, scratch + "/registry")
    H.write_history(spark, registry, frames, scratch + "/history")
    for table, given in frames.items():
        want, current = replay(registry.classified(spark, table).collect(), given.collect(), table)
        versions = spark.read.parquet(f"{scratch}/history/versions/{table}")
        got = versions.select("row_seq", "version", "source_seq", "from_batch", "until_batch", "changed").collect()
        assert sorted(str(list(r)) for r in got) == want, table
        now = {r["load_seq"]: r for r in spark.read.parquet(f"{scratch}/history/current/{table}").collect()}
        before = {r["load_seq"]: r for r in registry.loaded(spark, table).collect()}
        assert now.keys() == before.keys() == current.keys()
        assert all(now[seq][c] == value for seq, row in current.items() for c, value in row.items())
        assert all(now[seq]["id"] == row["id"] for seq, row in before.items())
    departments = {r["code"]: r["id"] for r in registry.loaded(spark, "departments").collect()}
    students = spark.read.parquet(f"{scratch}/history/current/students").collect()
    assert all(r["department_id"] == departments[r["department_code"]] for r in students)


def test_only_rows_staged_again_are_looked_at_for_corrections(spark, scratch):
    frames = {table: spark.createDataFrame(rows, SCHEMAS[table]) for table, rows in ROWS.items()}
    registry = A.load_registry_from(spark, frames, scratch + "/registry")
    H.write_history(spark, registry, frames, scratch + "/history")
    for table, spec in A.SPEC.items():
        again = {tuple(r[c] for c in spec.key) for r in registry.classified(spark, table).where("outcome = 'skipped'").collect()}
        wanted = {r["load_seq"] for r in registry.loaded(spark, table).collect() if tuple(r[c] for c in spec.key) in again}
        assert {r["row_seq"] for r in spark.read.parquet(f"{scratch}/history/corrected/{table}").collect()} == wanted, table


def test_repeated_keys_are_marked_across_groups(spark, scratch):
    frames = {table: spark.createDataFrame(rows, SCHEMAS[table]) for table, rows in ROWS.items()}
    registry = A.Registry(scratch + "/steps")
    for name, condition in (("first", "batch_no < 2"), ("second", "batch_no >= 2")):
        registry = A.apply_batches(spark, {table: rows.where(condition) for table, rows in frames.items()}, registry, name)
    whole = A.load_registry_from(spark, frames, scratch + "/whole")
    for table in A.TABLES:
        marks = [sorted(map(tuple, r.marked(spark, table).select("load_seq", "repeated").collect())) for r in (registry, whole)]
        assert marks[0] == marks[1], table
