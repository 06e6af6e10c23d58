"""A quality classifier trained without labels.

Simple heuristics each vote good, bad or nothing on a document; every known kind of bad text is seen by two
of them at least. Expectation maximisation estimates from how the votes agree how frequent each kind is and
which heuristics see it, and so how likely each pattern of votes means a bad document. These probabilities train a linear model of hashed word endings, which then scores every
document, also those on which the heuristics disagree or say nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.wordhash import ALPHANUMERIC, SPACED, Words, inside_texts, mix, windows, words

#: Different documents that train the linear model, about, the words that it reads of each at most, and its number of weights.
TRAINING_DOCS, TRAINING_WORDS, WEIGHTS = 8_000, 2_000, 1 << 16
#: Labelled documents that teach toxic words, about, and the documents that speak against a word from the start.
LABELLED_DOCS, DOUBT = 50_000, 10
#: A document is rejected if the model finds it bad with at least this probability.
REJECT = 0.6
#: Share of good documents that a heuristic calls bad at most, and share of its own kind of bad ones at least.
FALSE_ALARMS, FOUND = 0.005, 0.9
#: For each heuristic the share of words (of characters for capitals and signs) up to which it votes good and above which bad.
#: The last three are general: signs are all but letters and digits, and runs are three words that the text has elsewhere too.
HEURISTICS = {"capitals": (0.1, 0.4), "symbols": (0.02, 0.2), "stutter": (0.02, 0.3), "marks": (0.02, 0.3), "bars": (0.01, 0.2),
              "signs": (0.08, 0.16), "letterless": (0.05, 0.3), "runs": (0.1, 0.5)}


def _shares(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds))


def _per_word(flags: np.ndarray, part: Words) -> np.ndarray:
    """Share of each word's bytes that have the flag."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[part.ends] - sums[part.starts]) / np.maximum(1, part.ends - part.starts)


def _repeated_runs(part: Words, length: int = 3) -> np.ndarray:
    """Flags of as many words of each text as it has runs of words that are copies of another of its runs."""
    sizes = np.diff(part.bounds)
    inside = inside_texts(part.bounds, length)
    owner = np.repeat(np.arange(len(sizes)), sizes)[:len(inside)][inside]
    keys = mix(windows(part.hashes, length)[inside] + mix(owner.astype(np.uint64)))
    order = np.argsort(keys)
    copies = np.bincount(owner[order[1:]][keys[order[1:]] == keys[order[:-1]]], minlength=len(sizes))
    return np.arange(len(part.hashes)) - np.repeat(part.bounds[:-1], sizes) < np.repeat(copies, sizes)


def votes(part: Words) -> np.ndarray:
    """One column of votes (1 good, 2 bad, 0 none) for each heuristic; texts under 5 words get none."""
    upper, lower = (part.data >= 0x41) & (part.data <= 0x5A), (part.data >= 0x61) & (part.data <= 0x7A)
    letters = upper | lower | (part.data >= 0x80)
    signs = ~letters & ~((part.data >= 0x30) & (part.data <= 0x39))
    last = part.data[part.ends - 1]
    same = np.concatenate([[False], part.hashes[1:] == part.hashes[:-1]]) if len(last) else np.zeros(0, bool)
    flags = {"capitals": _per_word(upper, part), "symbols": np.isin(last, list(b"#*$%&")), "stutter": same, "marks": last == ord("!"),
             "bars": (last == ord("|")) & (part.ends - part.starts == 1),
             "signs": _per_word(signs, part), "letterless": _per_word(letters, part) == 0, "runs": _repeated_runs(part)}
    out = np.zeros((len(part.bounds) - 1, len(HEURISTICS)), dtype=np.int8)
    for column, (name, (good, bad)) in enumerate(HEURISTICS.items()):
        share = _shares(flags[name], part.bounds)
        out[:, column] = np.where(share <= good, 1, np.where(share > bad, 2, 0))
    out[np.diff(part.bounds) < 5] = 0
    return out


def features(part: Words) -> np.ndarray:
    """A weight's number for each word, from its last three bytes and whether it repeats the word before."""
    tail = sum(np.where(part.ends - back >= part.starts, part.data[np.maximum(part.ends - back, 0)], 0).astype(np.uint64) << np.uint64(8 * back)
               for back in (1, 2, 3)) if len(part.hashes) else part.hashes
    same = np.concatenate([[False], part.hashes[1:] == part.hashes[:-1]]) if len(tail) else np.zeros(0, bool)
    return (mix(tail + same) % np.uint64(WEIGHTS)).astype(np.int64)


def pattern_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each vote pattern is of a bad document.

    A document is good or of one of the kinds of bad text, one for each heuristic. Given that, votes are taken as
    independent; a missing vote says nothing. What the votes can't tell is set by FALSE_ALARMS and FOUND, so a kind
    stays bad however frequent it gets, and one that only one heuristic sees is bad if more frequent than false alarms.
    """
    cast, accused = patterns > 0, patterns == 2
    kinds = patterns.shape[1]
    own = np.vstack([np.zeros(kinds, bool), np.eye(kinds, dtype=bool)])
    least, most = np.where(own, FOUND, 1e-6), np.where(np.arange(kinds + 1)[:, None] == 0, FALSE_ALARMS, 1 - 1e-6)
    # Share of each pattern in the good documents (column 0) and in each kind of bad ones.
    share = np.column_stack([~accused.any(axis=1), accused / np.maximum(1, accused.sum(axis=1))[:, None]])
    for _ in range(rounds):
        weight = share.T * counts
        rate = np.clip((weight @ accused + 0.5) / (weight @ cast + 1), least, most)
        score = np.log(weight.sum(axis=1) + 1e-9) + accused @ np.log(rate).T + (cast & ~accused) @ np.log1p(-rate).T
        before, share = share, np.exp(score - score.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        if np.abs(share - before).max() < 1e-6:
            break
    return 1 - share[:, 0]


def fit_linear(numbers: list[np.ndarray], target: np.ndarray, copies: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Logistic regression on the shares of hashed words; the last weight is the intercept.

    A text weighs as much as its copies, and both classes weigh the same.
    """
    sizes = np.array([len(n) for n in numbers])
    row, column = np.repeat(np.arange(len(numbers)), sizes), np.concatenate(numbers)
    pair, count = np.unique(row * WEIGHTS + column, return_counts=True)
    row, column = pair // WEIGHTS, pair % WEIGHTS
    value = np.sqrt(count / sizes[row])  # rare endings count for more than in proportion
    balance = 0.5 * copies / np.where(target > 0.5, max(1, copies[target > 0.5].sum()), max(1, copies[target <= 0.5].sum()))
    weights, squares = np.zeros(WEIGHTS + 1), np.full(WEIGHTS + 1, 1e-8)
    for _ in range(rounds):
        z = np.bincount(row, value * weights[column], minlength=len(numbers)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - target) * balance
        slope = np.append(np.bincount(column, value * error[row], minlength=WEIGHTS), error.sum()) + 1e-6 * weights
        squares += slope * slope
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights


def score(part: Words, weights: np.ndarray) -> np.ndarray:
    """Probability of being bad for each text; a text without words gets that of the intercept alone, at most one half."""
    n = len(part.bounds) - 1
    sizes = np.diff(part.bounds)
    pair, count = np.unique(np.repeat(np.arange(n), sizes) * WEIGHTS + features(part), return_counts=True)
    row = pair // WEIGHTS
    z = np.bincount(row, np.sqrt(count / sizes[row]) * weights[pair % WEIGHTS], minlength=n) + weights[-1]
    return np.where(sizes > 0, 1 / (1 + np.exp(-np.clip(z, -50, 50))), 0.0)


def train(docs: DataFrame, text: str = "text", training_docs: int = TRAINING_DOCS, training_words: int = TRAINING_WORDS) -> np.ndarray:
    """The linear model's weights. The votes of all documents are counted.

    About `training_docs` different texts train the model, however many copies they have, each with up to
    `training_words` evenly spaced words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(3 ** len(HEURISTICS), dtype=np.int64)
        for batch in batches:
            for part in words(batch.column(0), SPACED):
                seen += np.bincount(votes(part) @ 3 ** np.arange(len(HEURISTICS)), minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at), pa.array(seen[at])], names=["pattern", "n"])

    counted = docs.select(text).mapInArrow(count, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n")).collect()
    if not counted:
        return np.zeros(WEIGHTS + 1)
    number, counts = np.array([tuple(row) for row in counted]).T
    patterns = number[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    bad = np.zeros(3 ** len(HEURISTICS))
    bad[number] = pattern_probabilities(patterns, counts)

    @F.arrow_udf("struct<pattern:int,words:binary>")
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for part in words(texts, SPACED):
            found = features(part).astype(np.uint16)
            rows += [{"pattern": int(p), "words": found[a:b][::max(1, -(-(b - a) // training_words))].tobytes()} for p, a, b in zip(
                votes(part) @ 3 ** np.arange(len(HEURISTICS)), part.bounds[:-1].tolist(), part.bounds[1:].tolist())]
        return pa.array(rows, pa.struct([("pattern", pa.int32()), ("words", pa.binary())]))

    # An even sample of the different texts by hash, the same in every run; copies are counted before they meet.
    share = min(1.0, training_docs / counts.sum())
    sample = (docs.where((F.pmod(F.xxhash64(text, F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30))) & (F.length(text) > 0))
              .groupBy(F.xxhash64(text).alias("digest")).agg(F.any_value(text).alias("text"), F.count("*").alias("copies")))
    rows = [row for row in sample.select(describe("text").alias("d"), "copies").select("d.*", "copies").toLocalIterator() if row.words]
    if not rows:
        return np.zeros(WEIGHTS + 1)
    return fit_linear([np.frombuffer(row.words, np.uint16).astype(np.int64) for row in rows], bad[[row.pattern for row in rows]],
                      np.array([row.copies for row in rows], dtype=float))


def with_quality(docs: DataFrame, text: str = "text", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """`docs` with `bad`, the probability of poor quality, and `kept`.

    A text without words, or null, has the probability 0 and is kept. Repeated rows are scored alike.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, text, training_docs))

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(score(part, weights.value) for part in words(texts, SPACED))]))

    return docs.withColumn("bad", rate(F.col(text))).withColumn("kept", F.col("bad") < REJECT)


def toxic_words(docs: DataFrame, labels: DataFrame, key: str, text: str, labelled_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, of the words that labelled toxic documents have more than others, and the share toxic of the documents with each.

    About `labelled_docs` documents teach them. A share counts DOUBT further documents that are as toxic as all are on average,
    so a word of few documents says little.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    n, usual = marked.agg(F.count("*"), F.avg("toxic")).first()
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0)
    some = marked.where(F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1 << 30)) < int(min(1.0, labelled_docs / n) * (1 << 30)))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(0), ALPHANUMERIC, fold_case=True):
                owner = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
                once = np.unique(np.stack([owner.astype(np.uint64), part.hashes]), axis=1) if len(owner) else np.zeros((2, 0), np.uint64)
                toxic = batch.column(1).to_numpy()[part.first + once[0].astype(np.int64)]
                yield pa.record_batch([pa.array(once[1].view(np.int64)), pa.array(toxic.astype(np.int32))], names=["word", "toxic"])

    share = (F.sum("toxic") + DOUBT * usual) / (F.count("*") + DOUBT)
    # The sample holds about `labelled_docs` keys, so it is broadcast and no text is shuffled.
    found = (docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(some), key).select("text", "toxic").mapInArrow(meet, "word bigint, toxic int")
             .groupBy("word").agg(share.alias("share")).where(F.col("share") > 2 * usual + 0.1).collect())
    hashes = np.array([row.word for row in found], dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array([row.share for row in found], dtype=float)[order]


def with_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", labelled_docs: int = LABELLED_DOCS) -> DataFrame:
    """`docs` with `toxicity`: among labelled documents, the share toxic of those with the text's most telling word.

    From about one half on, a document is probably toxic. A text without telling words, or null, has 0. `labels` has the
    key and `toxic`, 0 or 1; a document labelled several times is toxic if one label says so.
    """
    telling = docs.sparkSession.sparkContext.broadcast(toxic_words(docs, labels, key, text, labelled_docs))

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        hashes, shares = telling.value
        out = [np.zeros(0)]
        for part in words(texts, ALPHANUMERIC, fold_case=True):
            worst = np.zeros(len(part.bounds) - 1)
            if len(hashes):
                at = np.minimum(np.searchsorted(hashes, part.hashes), len(hashes) - 1)
                hit = np.flatnonzero(hashes[at] == part.hashes)
                np.maximum.at(worst, np.searchsorted(part.bounds, hit, side="right") - 1, shares[at[hit]])
            out.append(worst)
        return pa.array(np.concatenate(out))

    return docs.withColumn("toxicity", rate(F.col(text)))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The probability that each document is of poor quality, whether it is kept, and how toxic its words are.

    Toxic documents are often well written, so `kept` doesn't depend on `toxicity`.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_toxicity(with_quality(docs), spark.read.parquet(f"{base}/labels.parquet")).select("doc_id", "bad", "kept", "toxicity")
