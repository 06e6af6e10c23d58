"""Benchmark passages and repeated passages against plain Python versions."""

import os
import random
import re

import pytest

from tabulon.llm import decontamination, repeated_passages

POOL = "alpha beta gamma delta épsilon zeta eta theta iota kappa".split()


def made_up_texts(seed, n, longest):
    """Random words with shared passages, copies, nulls and empty texts (made up for the test)."""
    rng = random.Random(seed)
    prose = lambda k: [f"{rng.choice(POOL)}{rng.randrange(60)}" for _ in range(k)]
    shared = [prose(rng.randrange(5, 60)) for _ in range(6)]
    texts = [None, "", " \n\t ", "one"]
    while len(texts) < n:
        parts = prose(rng.randrange(longest))
        for _ in range(rng.randrange(3)):
            parts += rng.choice(shared) + prose(rng.randrange(9))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
        if rng.random() < 0.2:
            texts.append(texts[-1])
    return texts, shared


@pytest.mark.parametrize("first", [10, 5, 20])
def test_repeated_passages_equal_brute_force(spark, first):
    texts, _ = made_up_texts(first, 90, 70)
    texts.append(" ".join(["same"] * 100))
    rows = [(i * 7 % 1000, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:8], "doc_id int, text string, key string").repartition(5)
    seen, expected = set(), {}
    for key, text, _ in sorted(rows, key=lambda row: row[0]):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[key] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    keyed = docs.selectExpr("doc_id key", "xxhash64(text) digest", "text")
    assert repeated_passages.earlier_windows(keyed, first=first).count() > 10
    out = repeated_passages.with_first_passages(docs.withColumnRenamed("key", "starts")).collect()
    assert len(out) == len(rows) + 3 and {row.starts for row in out} == {"x"}
    assert {row.doc_id: tuple(row.passages) for row in out} == expected


@pytest.mark.parametrize("block_chars", [10 ** 7, 600])
def test_benchmark_passages_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    texts, shared = made_up_texts(4, 80, 40)
    items = [(i, " ".join(words).upper()) for i, words in enumerate(shared)] + [(50, "theta3"), (51, "Iota7 zeta-2"), (52, None), (53, "?!"), (54, "theta3")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = decontamination.benchmark_overlaps(docs, benchmark).select(
        "doc_id", "n_words", decontamination.covered_words().alias("n_hit"), "items").collect()
    assert len(found) == len(texts)
    for row in found:
        own, hit, names = words(texts[row.doc_id]), set(), set()
        for name, text in items:
            item = words(text)
            size = min(10, len(item))
            passages = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in passages:
                    hit |= set(range(i, i + size))
                    names.add(str(name))
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(own), len(hit), names)
    assert sum(row.n_hit > 0 for row in found) > 20
    clean = {row.doc_id for row in decontamination.without_overlaps(docs, benchmark).collect()}
    assert clean == {row.doc_id for row in found if row.n_hit == 0}


def test_empty_tables(spark, data_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeated_passages.with_first_passages(docs).count() == 0
    assert decontamination.benchmark_overlaps(docs, items).count() == 0
    assert [row.n_words for row in decontamination.benchmark_overlaps(some, items).collect()] == [3]
    base = os.path.join(data_dir, "sf0.001")
    assert decontamination.document_overlaps(spark, base).where("contaminated").count() > 0
    assert repeated_passages.document_passages(spark, base).where("n_removed > 0").count() > 0
