"""The corpus pipeline from end to end."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_feed_one_another(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] > left[4] == left[5] > 0.5 * left[0]


def test_odd_rows_pass_every_stage(spark, tmp_path, data_dir):
    """Null, empty and repeated documents (made up for the test)."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0), (3, "one\ntwo", "xx", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, os.path.join(data_dir, "sf0.001")).count() == table.count()
