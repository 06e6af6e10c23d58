"""Ids, spans and decoded texts against the library, also with a character map that replaces much."""

import os
import random

import numpy as np
import pytest

from tabulon.llm import piece_encoding
from tabulon.llm.token_counts import read_model
from tests.llm.test_tokenizers import TEXTS

#: Made-up texts that the map for compatibility characters changes.
ODD = ["ｱｲｳ  ①x ﬁn", "  lead and trail 　 ", "Àé ñ", "가각 각", "㌀㍿½", "¨ …​\t\x01z", " ̀a", "ﷺ"]


def models():
    import sentencepiece
    plain = read_model()
    # Serialised settings that follow others of the same name replace them.
    rules = {name: sentencepiece.SentencePieceNormalizer(rule_name=rule, remove_extra_whitespaces=squeeze).serialized_model_proto()
             for name, rule, squeeze in [("replacing", "nmt_nfkc", False), ("squeezing", "nmt_nfkc", True)]}
    return {"plain": plain} | {name: plain + rule for name, rule in rules.items()}


def random_texts():
    rng = random.Random(6)
    signs = ["a", "b", " ", "  ", "é", "ﬁ", "①", "　", "\n", "を", "が", "ｶﾞ", "▁", "각", "🙂", "\x00"]
    return ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(400)]


@pytest.mark.parametrize("name", ["plain", "replacing", "squeezing"])
def test_ids_spans_and_texts_equal_the_library(name):
    import sentencepiece
    model = models()[name]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [text or "" for text in TEXTS] + ODD + random_texts()
    own = piece_encoding.Pieces(model)
    ids, ends, per_text = own.encode(texts)
    row = 0
    for text, decoded, count in zip(texts, own.decode(ids, per_text), per_text.tolist()):
        mine = ids[row:row + count].tolist()
        assert mine == library.encode(text), repr(text)[:80]
        assert decoded == library.decode(mine), repr(text)[:80]
        spans = ends[row:row + count].tolist()
        assert spans == sorted(spans) and (not spans or spans[-1] == len(text.encode()))
        # The library gives the bytes of a character that became several tokens to the last of them.
        theirs = [piece.begin for piece in library.encode(text, return_type="proto").pieces]
        usual = [i for i in range(1, count) if not library.is_byte(mine[i]) and not library.is_byte(mine[i - 1])]
        assert [spans[i - 1] for i in usual] == [theirs[i] for i in usual], repr(text)[:80]
        row += count


def test_any_ids_decode_as_in_the_library():
    import sentencepiece
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own, rng = piece_encoding.Pieces(model), np.random.default_rng(3)
    lists = [rng.integers(0, top, size) for top in (5, 259, 32_000) for size in rng.integers(0, 12, 300)]
    sizes = np.array([len(ids) for ids in lists])
    assert own.decode(np.concatenate(lists), sizes) == [library.decode(ids.tolist()) for ids in lists]


def test_columns_of_a_table(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = piece_encoding.with_text(piece_encoding.with_pieces(docs, read_model()), read_model()).collect()
    assert len(out) == len(rows)
    for row in out:
        assert row.decoded == (row.text or "").replace("▁", " ") and len(row.ids) == len(row.ends)
    assert piece_encoding.with_pieces(docs.limit(0), read_model()).count() == 0


def test_query_covers_every_byte(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    sizes = {row.doc_id: len((row.text or "").encode()) for row in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert {row.doc_id: row.bytes_covered for row in piece_encoding.document_pieces(spark, base).collect()} == sizes
