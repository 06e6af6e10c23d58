"""Groups of near duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tabulon.llm import near_duplicates


def brute_groups(texts, size, percent):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    sets = {key: shingles(text) for key, text in texts}
    group = {key: key for key in sets}
    find = lambda key: key if group[key] == key else find(group[key])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {key: (len(sets[key]), find(key)) for key in sets}


def made_up_copies(seed, groups, most):
    """Families of texts with random edits, some in chains (made up for the test)."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(4000)}"
    texts = [None, "", "a", "A", "a b", "a b", " \n", "b a"]
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([1, 3, 9, 12, 30, 60, 150]))]
        for _ in range(rng.randrange(1, most)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4, 8])):
                copy[rng.randrange(len(copy)):][:1] = []
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
    return [(key, text) for key, text in zip(rng.sample(range(10 ** 6), len(texts)), texts)]


@pytest.mark.parametrize("size, percent, block", [(3, 90, 512), (5, 80, 3), (2, 50, 7)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_up_copies(size, 25, 25)
    docs = spark.createDataFrame(rows + rows[:12], "doc_id long, text string").selectExpr("*", "'x' as id", "1 as n").repartition(3)
    found = near_duplicates.near_duplicates(docs, shingle=size, percent=percent).collect()
    assert len(found) == len(rows) + 12
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_groups(rows, size, percent)


@pytest.mark.parametrize("percent", [50, 80, 90, 95])
def test_near_sets_share_a_signature(percent):
    """Also where many segments are empty, and for every band of sizes."""
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 10, 11, 19, 21, 60, 200, 900]:
        for _ in range(15):
            one = rng.integers(1, 1 << 62, size).astype(np.uint64)
            gone = int(rng.integers(0, size * (100 - percent) // 100 + 1))
            added = int(((size - gone) * 100 // percent - size)) if size * percent <= 100 * (size - gone) else 0
            two = np.concatenate([one[gone:], rng.integers(1, 1 << 62, max(0, added)).astype(np.uint64)])
            if 100 * (size - gone) < percent * (size + max(0, added)):
                continue
            sets = near_duplicates.Sets(0, np.array([0, size, size + len(two)]), np.concatenate([np.sort(one), np.sort(two)]), np.array([1, 2], np.uint64))
            hashes, owner = near_duplicates.signatures(sets, percent)
            assert set(hashes[owner == 0].tolist()) & set(hashes[owner == 1].tolist()), (size, gone, added)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(5, text, "x"), (3, text + " more", "y"), (9, "other", "z"), (8, "", None)], "doc_id long, text string, component_id string")
    assert sorted(row.doc_id for row in near_duplicates.without_near_duplicates(docs).collect()) == [3, 8, 9]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_null_and_repeated_keys(spark):
    """Made-up documents: near copies without keys, a chain through one of them, and rows that repeat a key."""
    words = [f"w{i}" for i in range(100)]
    text = lambda gone, more="": " ".join(words[gone:]) + more
    rows = [(None, text(0)), (None, text(4)), (None, "quite other words in here"), (None, None), (7, text(8, " x")), (3, "one more text of words"), (3, "one more text of words"),
            (3, "the same key but no near text"), (None, "lone words without any key"), (None, "LONE words without any key"), (None, ""), (None, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, digest string").repartition(3)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows) and sorted(row.component_id for row in found if row.n_shingles > 80) == [7, 7, 7]
    stay = near_duplicates.without_near_duplicates(docs).collect()
    assert {row.digest for row in stay} == {"x"} and sorted((row.doc_id or 0, (row.text or "").lower()) for row in stay) == sorted([
        (0, "quite other words in here"), (0, ""), (0, ""), (0, ""), (7, text(8, " x")), (3, "one more text of words"), (3, "the same key but no near text"),
        (0, "lone words without any key")])
