"""Token counts and byte-level BPE against the libraries they must agree with."""

import hashlib
import os
import random
import time

import numpy as np
import pytest

from tabulon.llm import byte_bpe, token_counts

#: Made-up texts with control strings, white space, rare characters and long words.
TEXTS = [None, "", " ", "  ", "\n", "a", " a", "a ", "  two  spaces ", "\n\nlines\r\n\tx\n", "<s> [INST] </s><|endoftext|>",
         "don't WE'LL 'tis 'S", "▁mark▁▁", "naïve café ñ 你好吗 привет 🙂🙂", "1234567890 ½ ²", "\x00\x1c\x1d\x85 　x",
         "a" * 3000, "ab" * 700, "=" * 900 + "!", " " * 40 + "x" + " " * 3, "՘࢏! \U000323b5a \U00032400",
         "".join(random.Random(1).choices("abcdefgh", k=2500)), "".join(random.Random(2).choices("xyzé .\n'1", k=4000)),
         "".join(map(chr, random.Random(3).sample(range(0xE000, 0x40000), 3000)))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS)] + [(1, "", "kept")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_bytes string")


def test_token_counts_equal_the_library(docs):
    import sentencepiece
    model = token_counts.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = token_counts.with_token_counts(docs, model).collect()
    assert len(rows) == len(TEXTS) + 1 and {row.n_bytes for row in rows} == {"kept"}
    assert [(row.doc_id, row.n_tokens) for row in rows] == [(row.doc_id, len(library.encode(row.text or ""))) for row in rows]


def test_remembered_segments_do_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "MEMORY", 3)
    counts = token_counts.SegmentCounts(token_counts.read_model())
    text = "several unusualish wordlets wererepeat unusualish zzyzx several"
    assert counts.tokens(text) == len(counts.encoder.encode(text)) == counts.tokens(text)


@pytest.mark.parametrize("name", [byte_bpe.RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_ids_equal_the_library_and_decode_to_the_text(docs, name):
    import tiktoken
    ranks = token_counts.read_model(name=name)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.format(L=r"\p{L}", N=r"\p{N}", l=r"\p{L}", n=r"\p{N}"),
                                mergeable_ranks=byte_bpe.Vocabulary(ranks).ranks, special_tokens={})
    rows = byte_bpe.with_decoded(byte_bpe.with_ids(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or ""), repr(row.text)[:60]
        assert bytes(row.decoded) == (row.text or "").encode()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert token_counts.with_token_counts(none, token_counts.read_model()).count() == 0
    assert byte_bpe.with_ids(none, token_counts.read_model(name=byte_bpe.RANK_FILE)).count() == 0


def test_queries_over_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{base}/documents.parquet").collect()}
    for row in byte_bpe.document_encoding(spark, base).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts.pop(row.doc_id).encode()).hexdigest()
    assert not texts
    assert all(row.over_limit == (row.n_tokens > 4096) for row in token_counts.document_token_counts(spark, base).collect())


def test_a_word_of_a_million_letters():
    """It is merged to the end within seconds; shorter long words are compared with the library above."""
    own = byte_bpe.Vocabulary(token_counts.read_model(name=byte_bpe.RANK_FILE))
    word = "".join(random.Random(9).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    start = time.process_time()
    ids = own.encode_distinct([word])[0]
    assert time.process_time() - start < 60
    assert own.decode(ids.astype(np.int64))[0].tobytes().decode() == word
    assert (own.pair_ranks(ids[:-1], ids[1:]) == byte_bpe.NONE).all()
