"""Exact token counts of texts under a SentencePiece BPE vocabulary.

Merges of such a vocabulary never join a character to a following word mark, so a text
falls into segments (word marks and the characters up to the next one) that encode
independently. Which vocabulary strings encode alone as one token is proved once, with
the library, before any text is read; segments equal to one of them count 1 without
merging, and the library merges the others.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"
#: Merged segments that a worker remembers besides the proven strings, and the longest of them.
MEMORY, LONGEST = 300_000, 64


class SegmentCounts(dict):
    """Tokens of each segment; unknown ones are merged by the library when first asked for."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.vocab_size())
                  if not (self.encoder.is_control(i) or self.encoder.is_unknown(i) or self.encoder.is_byte(i))]
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces) or any("\n" in piece for piece in pieces):
            raise ValueError("the vocabulary joins words or lines, so segments don't encode independently")
        self.newline = len(self.encoder.encode("\n")) - 1  # the library puts a word mark first
        self.proven = [piece for piece in pieces if self.merged(piece) == 1]
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.proven, 1))

    def merged(self, segment: str) -> int:
        """Tokens after merging; the newline keeps the library's own word mark apart."""
        return len(self.encoder.encode("\n" + segment)) - 1 - self.newline

    def __missing__(self, segment: str) -> int:
        count = self.merged(segment)
        if len(segment) <= LONGEST:
            if len(self) >= MEMORY + len(self.proven):
                self.restart()
            self[segment] = count
        return count

    def tokens(self, text: str) -> int:
        if not text:
            return 0
        marked = WORD_MARK + text.replace(" ", WORD_MARK)
        return sum(map(self.__getitem__, SEGMENT.findall(marked))) + marked.count("\n") * self.newline


SEGMENT = re.compile(f"{WORD_MARK}+[^{WORD_MARK}\n]*|[^{WORD_MARK}\n]+")


@lru_cache(maxsize=2)
def segment_counts(model: bytes) -> SegmentCounts:
    """The worker's own counts, kept between batches."""
    return SegmentCounts(model)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A vocabulary file from `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def with_token_counts(docs: DataFrame, model: bytes, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """`docs` and the long column `out`: tokens of the whole text, without begin or end tokens.

    Special strings in a text are ordinary characters. A null text counts as empty: 0 tokens.
    Rows are independent of one another, so repeated rows and extra columns pass unchanged.
    """
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        tokens = segment_counts(model).tokens
        return pa.array([tokens(value or "") for value in texts.to_pylist()], pa.int64())

    return docs.withColumn(out, count(F.col(text)))


def document_token_counts(spark: SparkSession, base: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_token_counts(docs, read_model()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
