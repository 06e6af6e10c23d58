"""Archives written and read back, with filters and without payloads."""

import hashlib

import pytest

from tabulon.llm import warc

#: Made-up pages: short, long, repeated, null and odd ones.
PAGES = [(1, "http://a/\r\nx", "<p>" + "long " * 50), (2, "http://b", "<p>" + "long " * 50), (3, None, "short"), (4, "http://d", "short"),
         (5, "http://e", None), (6, "http://f", ""), (7, "http://g", "é\r\n\r\nWARC/1.1\r\n" * 9000), (0, "http://h", "é\r\n\r\nWARC/1.1\r\n" * 9000)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc.use_warc(spark)
    folder = str(tmp_path_factory.mktemp("archives"))
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    for _ in range(2):  # appended twice: two manifests
        warc.as_records(pages, "page_id", "url", "html").write.format("warc").mode("append").save(folder)
    return folder


def test_round_trip(spark, archive):
    rows = {row.record_id: row for row in spark.read.format("warc").load(archive).collect()}
    assert len(rows) == len(PAGES) and spark.read.format("warc").load(archive).count() == 2 * len(PAGES)
    revisits = {"urn:page:2": "urn:page:1", "urn:page:7": "urn:page:0"}
    for key, url, html in PAGES:
        row, body = rows[f"urn:page:{key}"], (html or "").encode()
        assert (row.payload_length, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert row.refers_to == revisits.get(row.record_id)
        assert row.payload == (None if row.refers_to else body)


def test_filters_and_skipped_payloads(spark, archive):
    read = spark.read.format("warc").option("payload", "false").load(archive)
    assert {row.record_id for row in read.where("record_type = 'revisit'").collect()} == {"urn:page:2", "urn:page:7"}
    assert read.where("record_type in ('response') and payload_length > 100").count() == 4
    assert read.where("payload is not null").count() == 0
    plan = read.where("record_type = 'revisit'")._jdf.queryExecution().executedPlan().toString()
    assert "record_type" in plan and "revisit" not in plan


def test_large_archives_are_split_at_records(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "PARTITION_BYTES", 500)
    writer = warc.WarcWriter(str(tmp_path))
    import pyarrow as pa
    rows = [dict.fromkeys(warc.HEADERS) | {"record_id": str(i), "record_type": "response", "payload": bytes([i]) * i} for i in range(40)]
    writer.commit([writer.write(iter([pa.RecordBatch.from_pylist(rows)])), None])
    reader = warc.WarcReader(str(tmp_path), "true")
    parts = reader.partitions()
    assert len(parts) > 5
    assert [row["payload"] for part in parts for batch in reader.read(part) for row in batch.to_pylist()] == [row["payload"] for row in rows]


def test_no_pages(spark, tmp_path):
    warc.use_warc(spark)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.as_records(none, "page_id", "url", "html").write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0


def test_pages_with_a_null_key_keep_their_payload(spark, tmp_path):
    warc.use_warc(spark)
    pages = spark.createDataFrame([(None, "http://a", "x" * 300), (4, "http://b", "x" * 300), (None, "http://c", "y" * 200)], "page_id long, url string, html string")
    warc.as_records(pages, "page_id", "url", "html").write.format("warc").mode("append").save(str(tmp_path / "keys"))
    rows = {row.target_uri: row for row in spark.read.format("warc").load(str(tmp_path / "keys")).collect()}
    assert {uri: (row.record_type, len(row.payload)) for uri, row in rows.items()} == {
        "http://a": ("response", 300), "http://b": ("response", 300), "http://c": ("response", 200)}
