"""Prepares a corpus for training: quality, repeated lines, near duplicates, benchmark passages, tokens.

Each stage takes the documents that the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality_classifier, token_counts
from tabulon.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality_classifier.with_quality(docs).where("kept").select(docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without runs of lines seen earlier; those of which nothing is left go."""
    out = line_dedup.without_repeated_lines(docs).where("n_lines_removed = 0 or text rlike '\\\\S'")
    changed = F.when(F.col("n_lines_removed") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", changed).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of documents that share 80 percent of their runs of five words, the one with the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.without_overlaps(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document."""
    coded = byte_bpe.with_ids(docs, token_counts.read_model(name=byte_bpe.RANK_FILE))
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below `base`; returns the encoded documents that are left."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
