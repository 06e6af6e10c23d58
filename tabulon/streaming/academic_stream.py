"""Academic load files applied as they arrive, as restartable streams.

One stream per staged table appends its rows, exactly once, to a staging
area.  A load file (batch) is complete once every table's stream has moved
past it or has drained.  Each step applies the batches completed since the
last step, in ``batch_no`` order, as one group onto the kept registry: only
the new rows are classified, against the keys, unique values and parents
already loaded, so a month's files cost a month's work, not the history's.

Each commit is a new numbered file below ``applied`` that lists the committed
groups, written only after every table of a group is written.  A step cut
short leaves the registry as it was, and the next step applies the same
batches again.

Rows may arrive for a batch that was already applied.  The registry then goes
back to the groups before that batch, and all later batches are applied again
with the late rows among them, so rows and ids are those of one whole load.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.plans import academic as A
from tabulon.session import folder_names, read_text, stream_folder, write_text
from tabulon.streaming import common


def stage_streams(spark: SparkSession, base: str, folder: str, max_files: int | None = None) -> None:
    """Run (or resume) one stream per staged table into ``folder/staged``."""
    for table in A.TABLES:
        schema = spark.read.parquet(os.path.join(base, f"{table}.parquet")).schema
        stream = common.read_stream(spark, base, table, schema, max_files)
        target = os.path.join(folder, "staged")

        def each_batch(batch: DataFrame, batch_id: int, table=table, target=target) -> None:
            common.write_batch(batch, target, table, batch_id)

        common.run_available(stream.writeStream.foreachBatch(each_batch),
                             os.path.join(folder, "checkpoints", table))


def staged_reader(spark: SparkSession, folder: str):
    """A reader of the staging area with the schemas of the source tables."""
    def read(table: str, schema) -> DataFrame:
        return common.read_output(spark, os.path.join(folder, "staged"), table, schema)
    return read


def complete_through(highest: dict[str, int | None], drained: bool) -> int | None:
    """The last batch whose rows have all arrived, from each table's highest staged batch."""
    seen = [h for h in highest.values() if h is not None]
    if not seen:
        return None
    if drained:
        return max(seen)
    return min(seen) - 1


def _staged_folders(spark: SparkSession, staged_root: str, table: str) -> list[str]:
    return [n for n in folder_names(spark, os.path.join(staged_root, table)) if n.startswith("mb-")]


def _unconsumed(spark: SparkSession, staged_root: str, table: str, names: list[str], schema) -> tuple:
    """Rows of the listed micro-batch folders and each folder's (lowest, highest) batch."""
    if not names:
        return spark.createDataFrame([], schema), {}
    df = spark.read.schema(schema).parquet(*[os.path.join(staged_root, table, n) for n in names])
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(mb-[0-9]+)/[^/]*$", 1)
    # One row per micro-batch folder: bounded by the folders, not by their rows.
    ranges = {r["_mb"]: (r["lo"], r["hi"]) for r in df.groupBy(folder.alias("_mb")).agg(
        F.min("batch_no").alias("lo"), F.max("batch_no").alias("hi")).collect()}
    return df, ranges


def _commits(spark: SparkSession, registry_folder: str) -> list[str]:
    return [name for name in folder_names(spark, os.path.join(registry_folder, "applied")) if name.endswith(".json")]


def committed_groups(spark: SparkSession, registry_folder: str) -> list[dict]:
    """Groups applied so far, oldest first.

    Each entry names the group and its last batch (``through``), the staged
    micro-batch folders it consumed wholly, those it left pending (holding
    later batches) and each table's highest staged batch.
    """
    commits = _commits(spark, registry_folder)
    return json.loads(read_text(spark, os.path.join(registry_folder, "applied", commits[-1]))) if commits else []


def _commit(spark: SparkSession, registry_folder: str, groups: list[dict]) -> None:
    path = os.path.join(registry_folder, "applied", f"{len(_commits(spark, registry_folder)):09d}.json")
    text = json.dumps(groups)
    write_text(spark, path, text)
    if read_text(spark, path) != text:
        raise RuntimeError(f"another job has committed {path}; run one job at a time on a registry")


def _arrived(spark: SparkSession, staged_root: str, schemas: dict, groups: list[dict]) -> tuple[dict, dict, int | None]:
    """What no group has consumed yet: rows and batch range of each micro-batch folder, by table.

    Also the lowest batch among them that the groups have applied without these rows, if any.
    """
    last_group = groups[-1] if groups else {}
    frames, ranges, late = {}, {}, []
    for t in A.TABLES:
        consumed = {name for g in groups for name in g["consumed"][t]}
        names = [n for n in _staged_folders(spark, staged_root, t) if n not in consumed]
        frames[t], found = _unconsumed(spark, staged_root, t, names, schemas[t])
        ranges[t] = {n: found.get(n) for n in names}
        late += [span[0] for n, span in found.items()
                 if groups and n not in last_group["pending"][t] and span[0] <= last_group["through"]]
    return frames, ranges, min(late, default=None)


def apply_complete(spark: SparkSession, staged_root: str, schemas: dict, registry_folder: str,
                   drained: bool = True) -> A.Registry:
    """Apply the batches completed since the last commit; return the current registry.

    Only micro-batch folders not yet wholly applied are read, unless rows arrived late: then also those of the
    batches that are applied again.
    """
    groups = committed_groups(spark, registry_folder)
    frames, ranges, late = _arrived(spark, staged_root, schemas, groups)
    while late is not None:
        groups = [g for g in groups if g["through"] < late]
        frames, ranges, late = _arrived(spark, staged_root, schemas, groups)
    registry = A.Registry(registry_folder, tuple(g["group"] for g in groups))
    done = groups[-1]["through"] if groups else None
    highest = {}
    for t, spans in ranges.items():
        tops = [span[1] for span in spans.values() if span] + [g["highest"][t] for g in groups[-1:] if g["highest"][t] is not None]
        highest[t] = max(tops, default=None)
    last = complete_through(highest, drained)
    if last is None or (done is not None and last <= done):
        return registry
    lower = F.lit(True) if done is None else F.col("batch_no") > done
    group_rows = {t: df.where(lower & (F.col("batch_no") <= last)) for t, df in frames.items()}
    # A group that is applied again gets a folder of its own: the committed one stays readable until the next commit.
    name = f"through-{last:09d}-{len(_commits(spark, registry_folder)):09d}"
    registry = A.apply_batches(spark, group_rows, registry, name)
    # Folders without rows hold nothing to apply.
    consumed = {t: sorted(n for n, span in spans.items() if not span or span[1] <= last) for t, spans in ranges.items()}
    pending = {t: sorted(n for n in spans if n not in consumed[t]) for t, spans in ranges.items()}
    _commit(spark, registry_folder, groups + [
        {"group": name, "through": int(last), "highest": highest, "consumed": consumed, "pending": pending}])
    return registry


def stream_step(spark: SparkSession, base: str, folder: str, max_files: int | None = None) -> A.Registry:
    """Stage the files available now and apply every batch they complete."""
    stage_streams(spark, base, folder, max_files)
    schemas = {t: spark.read.parquet(os.path.join(base, f"{t}.parquet")).schema for t in A.TABLES}
    return apply_complete(spark, os.path.join(folder, "staged"), schemas, os.path.join(folder, "registry"))


def registry_audit(spark: SparkSession, registry: A.Registry) -> DataFrame:
    """Staged, loaded, skipped and rejected rows per table of the kept registry."""
    if registry.groups:
        return A.registry_summary(spark, registry)
    zeros = [(t, 0, 0, 0, 0) for t in A.TABLES]
    return spark.createDataFrame(zeros, "table_name string, staged bigint, loaded bigint, skipped bigint, "
                                        "rejected bigint")


def academic_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """Stage the academic tables as streams, apply complete batches, return the load audit."""
    folder = stream_folder(spark, "academic_stream_load", base)
    return registry_audit(spark, stream_step(spark, base, folder))
