"""Counts against plain Python, exact bounds against sums, and verdicts against labels."""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulon.llm import quality_classifier, quality_rules
from tabulon.llm.wordhash import SPACED, words

#: Made-up texts: repeated runs and lines, symbols, odd spaces.
TEXTS = [None, "", " \n ", "a", "a a a a", "a b c a b c d", "x\ny\nx\n\n \nx", "#a $b *c% <d>\x0b!!", "É ß\x1f b c", "a b c d " * 300, "p q r s p q r p q r s t"]


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_counts_equal_brute_force(spark):
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice("abcde") for _ in range(rng.randrange(40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("x"))
    for row in quality_rules.with_counts(docs).collect():
        assert tuple(row.counts)[:5] == brute_counts(row.text), repr(row.text)[:50]
    assert quality_rules.with_counts(docs.limit(0)).count() == 0


def test_binomial_tail_is_exact_and_never_too_small(spark):
    cases = [(k, n) for n in (1, 5, 40, 900, 5000) for k in (0, 1, 7, 30) if k <= n]
    table = spark.createDataFrame(cases, "k long, n long")
    rows = table.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p"),
                        quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02, terms=3).alias("short")).collect()
    for row in rows:
        exact = sum(math.comb(row.n, i) * 0.02 ** i * 0.98 ** (row.n - i) for i in range(row.k + 1))
        assert row.p == (pytest.approx(exact, rel=1e-9) if row.k < 0.02 * row.n else 1.0)
        assert row.short >= row.p * (1 - 1e-9)


def test_cutoffs_hold_the_risk_and_need_enough_labels(spark):
    """Good documents have a measure up to 0.1, but one in 500 of them 0.9."""
    good = spark.range(9000).select(F.when(F.col("id") < 100, "xx").otherwise("en").alias("stratum"),
                                    F.when(F.col("id") % 500 == 0, 0.9).otherwise((F.col("id") % 100) / 1000).alias("m"))
    rows = {row.stratum: row.max_m for row in quality_rules.safe_cutoffs(good, ["m"], allowed=0.01).collect()}
    assert set(rows) == {"en"} and 0.09 < rows["en"] < 0.12


def test_rules_and_classifier_follow_held_out_labels(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    for verdicts, kept_bad in ((quality_classifier.document_quality(spark, base), 0.05),
                               (quality_rules.document_verdicts(spark, base).where("not base_failed"), 0.8)):
        share = {row.quality: row.kept for row in verdicts.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
        assert share[1] > 0.97 and share[0] < kept_bad


def test_toxic_words_are_learned_from_labels(spark, data_dir):
    """Half of the labels teach the words, and the other half tests them."""
    base = os.path.join(data_dir, "sf0.1")
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    rated = quality_classifier.with_toxicity(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    caught = {row.toxic: row.share for row in rated.groupBy("toxic").agg(F.avg((F.col("toxicity") > 0.5).cast("int")).alias("share")).collect()}
    assert caught[1] > 0.75 and caught[0] < 0.02


def test_copies_weigh_but_do_not_fill_the_sample():
    """A text with ten copies counts like ten rows of it."""
    texts, target = [np.array([1, 2]), np.array([3]), np.array([2, 4])], np.array([0.0, 1.0, 1.0])
    once = quality_classifier.fit_linear(texts, target, np.array([1.0, 10.0, 1.0]))
    rows = quality_classifier.fit_linear([texts[0], *[texts[1]] * 10, texts[2]], np.array([0.0] + [1.0] * 11), np.ones(12))
    assert np.allclose(once, rows)


def test_votes_agreeing_and_lone_are_both_bad():
    patterns = np.array([[1, 1, 1, 1, 1], [0, 0, 0, 0, 0], [2, 1, 1, 2, 1], [1, 2, 1, 1, 1], [1, 1, 2, 1, 1], [1, 1, 1, 1, 2]])
    bad = quality_classifier.pattern_probabilities(patterns, np.array([860, 20, 30, 30, 30, 30]))
    assert max(bad[:2]) < 0.5 < min(bad[2:])


#: Made-up texts, one good and one of each kind of bad text.
GOOD = "The river ran past the old mill, and nobody in the village knew how deep it was."
JUNK = {"shouting": "BUY!! THIS!! NOW!! OR!! NEVER!! EVER!! AGAIN!! " * 3, "symbols": "the### river%%% ran&&& past*** old$$$ mill### and%%% on***",
        "bars": "home | about | river | contact | village | mill | terms", "stutter": "river " * 20}


@pytest.mark.parametrize("share", [0.003, 0.1, 0.33])
@pytest.mark.parametrize("frequent", JUNK)
def test_bad_text_stays_bad_however_frequent(frequent, share):
    votes = np.concatenate([quality_classifier.votes(part) for part in words(pa.array([GOOD, *JUNK.values()]), SPACED)])
    counts = np.array([0] + [100_000 * share if kind == frequent else 1000 for kind in JUNK])
    counts[0] = 100_000 - counts.sum()
    bad = quality_classifier.pattern_probabilities(votes, counts)
    assert bad[0] < 0.01 and min(bad[1:]) > 0.9


def test_odd_rows_are_kept_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(TEXTS)] + [(None, "a", "en")], "doc_id long, text string, lang string")
    docs = docs.selectExpr("*", "1 as stratum", "2 as symbols", "3 as counts")
    labels = spark.createDataFrame([(1, 1), (None, 1)], "doc_id long, quality int")
    assert quality_rules.judge(docs, labels).count() == quality_classifier.with_quality(docs).count() == len(TEXTS) + 1
    assert all(row.kept for row in quality_classifier.with_quality(docs).collect() if not (row.text or "").strip())
    toxic = spark.createDataFrame([(1, 1), (1, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    assert {row.toxicity for row in quality_classifier.with_toxicity(docs, toxic).collect()} == {0.0}
    assert quality_classifier.with_toxicity(docs.limit(0), toxic.limit(0)).count() == 0
    assert quality_classifier.with_quality(docs.limit(0)).count() == quality_rules.judge(docs.limit(0), labels).count() == 0
