"""WARC archives as a Spark data source, read and written.

Reading plans partitions from the archives' sizes and from the record offsets that the writer notes
beside them. Each record's headers are parsed first; a record that the pushed filters or the `payload`
option exclude is passed over by its length, without reading or decompressing its payload.

Records have the columns of SCHEMA. Payloads are stored as HTTP bodies with gzip content encoding;
payload_length and payload_digest (lower-case hex SHA-256) describe the decoded payload, and a revisit
record keeps both but not the payload itself.

Paths go through Arrow's file systems, so archives may lie in any store that Arrow reaches.
"""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from tabulon.session import run_folder

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_length bigint, payload_digest string, payload binary")
#: Columns read from headers, with the header of each.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
           "refers_to": "WARC-Refers-To", "payload_length": "X-Payload-Length", "payload_digest": "WARC-Payload-Digest"}
MANIFEST = "_records.json"
#: Bytes of archive in one partition, and of payloads in one batch of rows.
PARTITION_BYTES, BATCH_BYTES = 64 << 20, 8 << 20
DIGEST = "sha256:"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or address, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def record_bytes(row: dict) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers only."""
    full = row["record_type"] != "revisit"
    body = gzip.compress(row["payload"] or b"", 3, mtime=0) if full else b""
    http = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"
    head = ["WARC/1.1"]
    for column, header in HEADERS.items():
        value = row[column]
        if value is not None:
            text = DIGEST + value if column == "payload_digest" else f"<{value}>" if column in ("record_id", "refers_to") else str(value)
            head.append(f"{header}: " + text.translate({10: "%0A", 13: "%0D"}))
    head.append("Content-Type: application/http;msgtype=response")
    head.append(f"Content-Length: {len(http) + len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n"


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str
    offsets: list[int]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes an archive of its own name; the manifest of a write lists those that count.

    An archive that a lost or repeated task leaves behind is in no manifest and is never read.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        name, at, offsets = f"{uuid.uuid4().hex}.warc", 0, [0]
        with store.open_output_stream(f"{folder}/{name}") as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    record = record_bytes(batch.slice(i, 1).to_pylist()[0])
                    if at - offsets[-1] >= PARTITION_BYTES:
                        offsets.append(at)
                    out.write(record)
                    at += len(record)
        return WrittenFile(name, [*offsets, at])

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        files = {m.name: m.offsets for m in messages if m}
        with store.open_output_stream(f"{folder}/{uuid.uuid4().hex}{MANIFEST}") as out:
            out.write(json.dumps(files).encode())


@dataclass
class Section(InputPartition):
    path: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: str):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality and membership tests on header columns; Spark applies the others."""
        for test in filters:
            column = test.attribute[0] if len(test.attribute) == 1 else None
            if column in HEADERS and column != "payload_length" and isinstance(test, (EqualTo, In)):
                values = set(test.value) if isinstance(test, In) else {test.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield test

    def partitions(self) -> list[Section]:
        store, folder = open_folder(self.path)
        found = {f.path: f.size for f in store.get_file_info(fs.FileSelector(folder)) if f.is_file}
        manifests = [path for path in found if path.endswith(MANIFEST)]
        sections = []
        for path in manifests:
            with store.open_input_stream(path) as file:
                for name, offsets in json.loads(file.read()).items():
                    sections += [Section(f"{folder}/{name}", a, b) for a, b in zip(offsets, offsets[1:]) if b > a]
        if not manifests:  # archives from elsewhere: one partition each
            sections = [Section(path, 0, size) for path, size in found.items() if path.endswith(".warc")]
        return sections or [Section("", 0, 0)]

    def read(self, partition: Section) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64() if name == "payload_length" else pa.binary() if name == "payload" else pa.string())
                            for name in [*HEADERS, "payload"]])
        rows, held = [], 0
        if partition.path:
            with open_folder(self.path)[0].open_input_file(partition.path) as file:
                file.seek(partition.start)
                for row in self.records(file, partition.end):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def records(self, file: pa.NativeFile, end: int) -> Iterator[dict]:
        """Rows of the wanted records up to a position; only their payloads are read."""
        at, ahead = file.tell(), b""
        while at < end:
            while (stop := ahead.find(b"\r\n\r\n")) < 0:
                more = file.read(1 << 16)
                if not more:
                    raise ValueError(f"cut off headers at byte {at}")
                ahead += more
            lines = ahead[:stop].decode("utf-8", "replace").split("\r\n")
            head = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
            size, ahead, begin = int(head["Content-Length"]), ahead[stop + 4:], at + stop + 4
            row = {column: head.get(header) for column, header in HEADERS.items()}
            for column in ("record_id", "refers_to"):
                row[column] = row[column] and row[column].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix(DIGEST)
            row["payload_length"] = row["payload_length"] and int(row["payload_length"])
            at = begin + size + 4
            wanted = all(row[column] in values for column, values in self.wanted.items())
            if wanted and self.payload == "true" and row["record_type"] != "revisit":
                if len(ahead) < size:
                    ahead += file.read(size - len(ahead))
                http, _, body = ahead[:size].partition(b"\r\n\r\n")
                row["payload"] = gzip.decompress(body) if b"content-encoding: gzip" in http.lower() else body
            else:
                row["payload"] = None
            if len(ahead) >= size + 4:
                ahead = ahead[size + 4:]
            else:
                file.seek(at)
                ahead = b""
            if wanted:
                yield row


class WarcSource(DataSource):
    """Options: path, and payload ("false" leaves the payload column null without reading payloads)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower())

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Register the source and let Spark hand filters to it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def as_records(pages: DataFrame, key: str, uri: str, body: str, least: int = 100) -> DataFrame:
    """WARC rows of web pages, storing every payload of at least `least` bytes once.

    Of pages with equal payloads the one with the smallest key is a response, and the others are
    revisits of it; shorter payloads are all responses. A null body is an empty payload. Rows that
    repeat a key and payload are the same kind of record each. A page with a null key is a response.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("target_uri"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("bigint").alias("payload_length"), F.sha2("payload", 256).alias("payload_digest"))
    first = (rows.where(F.col("payload_length") >= least).groupBy("payload_digest")
             .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("payload_digest").alias("same"), "first"))
    # Short payloads get join values of their own, so they don't meet in one partition.
    match = F.when(F.col("payload_length") >= least, F.col("payload_digest")).otherwise(F.concat(F.lit("short "), F.col("key").cast("string")))
    record = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    again = F.coalesce(F.col("key") != F.col("first"), F.lit(False))
    return rows.withColumn("match", match).join(first, F.col("match") == F.col("same"), "left").select(
        record("key").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(again, record("first")).alias("refers_to"), "payload_length", "payload_digest",
        F.when(~again, F.col("payload")).alias("payload"))


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages into archives without repeated payloads, and list the records read back from them."""
    use_warc(spark)
    folder = run_folder(spark, "page_archive")
    as_records(spark.read.parquet(f"{base}/pages.parquet"), "page_id", "url", "html").write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    page = lambda column: F.substring_index(column, ":", -1).cast("bigint")
    stored = F.col("record_type") == "response"
    return read.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
