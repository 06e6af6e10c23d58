"""Session construction and the shared work folder.

Jobs that write intermediate tables, models or side outputs put them under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting is
absent (a laptop or a test) do we create a private folder and register it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tabulon") -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names; a private one where none is named on one machine."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tabulon-checkpoint-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    return configured


def _plain_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    return os.path.normpath("/" + root[len("file:"):].lstrip("/")) if root.startswith("file:") else root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(_plain_root(spark), "runs", job, uuid.uuid4().hex)


def stream_folder(spark: SparkSession, job: str, base: str) -> str:
    """The lasting folder of a stream job over the tables of ``base``, where a later run finds its checkpoint."""
    return os.path.join(_plain_root(spark), "streams", job, hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16])


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder of any file system that Spark reads; none if there is no such folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder) or not files.getFileStatus(folder).isDirectory():
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(folder))


def _hadoop(spark: SparkSession, path: str):
    """A path and its file system, of any kind that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file on any file system that Spark reads; None if there is no such file."""
    place, files = _hadoop(spark, path)
    if not files.exists(place):
        return None
    stream = files.open(place)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which appears whole or not at all. A file that is there already stays as it is."""
    part, files = _hadoop(spark, f"{path}.{uuid.uuid4().hex}.part")
    stream = files.create(part)
    stream.write(bytearray(text.encode()))
    stream.close()
    place, _ = _hadoop(spark, path)
    if files.exists(place) or not files.rename(part, place):
        files.delete(part, False)


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files below the paths; it changes when one of them does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((sorted(paths), *map(str, found))).encode()).hexdigest()[:24]


def kept_folder(spark: SparkSession, name: str, inputs: list[str], build: Callable[[str], object]) -> str:
    """A folder that `build` fills from the input tables, once for all jobs and later sessions.

    It is made again when a file of the inputs has changed. Of two sessions that make it at the same time, the first
    to finish decides.
    """
    note = os.path.join(_plain_root(spark), "tables", name, f"{input_state(spark, inputs)}.txt")
    if (folder := read_text(spark, note)) is None:
        folder = run_folder(spark, name)
        build(folder)
        write_text(spark, note, folder)
        folder = read_text(spark, note)
    return folder


def kept_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table that `build` makes from the input tables, written once as a kept folder."""
    return spark.read.parquet(kept_folder(spark, name, inputs, lambda folder: build().write.parquet(folder)))
