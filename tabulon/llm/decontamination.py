"""Finds passages of benchmark items in documents.

A passage is a window of an item: `window` successive words, or all words of a shorter item.
A document contains a window only if it contains every shingle of it, so one shingle per
window, the rarest in the documents, is enough to find all candidates. Its offset fixes where
the window would begin; a candidate that would leave the text is dropped, the others are
compared word by word.

The items are taken in blocks of bounded size, each broadcast to one scan of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.wordhash import ALPHANUMERIC, windows, words

#: Characters of item text in a block, and words in a shingle.
BLOCK_CHARS, SHINGLE = 10_000_000, 3
FOUND = "n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"


class Lookup:
    """Positions of sorted 64-bit values, with a table that turns most strangers away."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        bits = max(16, int(len(self.values) * 8).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.table = np.zeros(1 << bits, dtype=bool)
        self.table[self.values & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known hashes stand, and the number of the value at each."""
        at = np.flatnonzero(self.table[hashes & self.mask])
        number = np.searchsorted(self.values, hashes[at])
        known = self.values[np.minimum(number, len(self.values) - 1)] == hashes[at] if len(self.values) else number < 0
        return at[known], number[known]


class ItemWindows:
    """All windows of a block of items, as places in one row of word hashes; `groups` has those of each length."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.names = [name for name, _ in items]
        own: dict[int, list[tuple[int, int, int]]] = {}
        parts, before = [np.zeros(0, np.uint64)], 0
        for part in words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, fold_case=True):
            for i, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())):
                if length := min(window, b - a):
                    own.setdefault(length, []).append((before + a, b - a - length + 1, part.first + i))
            parts.append(part.hashes)
            before += len(part.hashes)
        self.words = np.concatenate(parts)
        self.groups, used = [], {}
        for length, places in own.items():
            first, count, item = np.array(places).T
            start = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            width = min(SHINGLE, length)
            self.groups.append((length, width, start.astype(np.int32), np.repeat(item, count).astype(np.int32)))
            marks = used.setdefault(width, np.zeros(len(self.words), dtype=bool))
            for i in range(length - width + 1):
                marks[start + i] = True
        self.shingles = {width: Lookup(windows(self.words, width)[np.flatnonzero(marks)]) for width, marks in used.items()}

    def choose(self, seen: dict[int, np.ndarray]) -> None:
        """Keep each window's rarest shingle, by the number of times it was seen in the documents."""
        self.anchors = []
        for length, width, start, item in self.groups:
            shingle, known = windows(self.words, width), self.shingles[width].values
            times = seen[width][np.minimum(np.searchsorted(known, shingle), len(known) - 1)]
            offset, fewest = np.zeros(len(start), np.int32), times[start]
            for i in range(1, length - width + 1):
                rarer = times[start + i] < fewest
                offset[rarer], fewest[rarer] = i, times[start + i][rarer]
            anchor = shingle[start + offset]
            order = np.argsort(anchor, kind="stable")
            self.anchors.append((length, width, Lookup(anchor), anchor[order], offset[order], start[order], item[order]))
        del self.groups, self.shingles

    def hits(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every occurrence of a window within a text."""
        out = [np.zeros((3, 0), np.int64)]
        for length, width, lookup, anchor, offset, own, item in self.anchors:
            at, number = lookup.find(windows(hashes, width))
            low, high = (np.searchsorted(anchor, lookup.values[number], side=side) for side in ("left", "right"))
            at = np.repeat(at, high - low)
            which = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - high, high - low)
            start = at - offset[which]
            text = np.searchsorted(bounds, at, side="right") - 1
            fits = (start >= bounds[text]) & (start + length <= bounds[text + 1])
            start, which = start[fits], which[fits]
            same = np.ones(len(start), dtype=bool)
            for i in range(length):
                same &= hashes[np.minimum(start + i, len(hashes) - 1)] == self.words[own[which] + i]
            out.append(np.stack([start[same], np.full(int(same.sum()), length), item[which[same]]]))
        return tuple(np.concatenate(out, axis=1))


def item_blocks(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[ItemWindows]:
    """The items' windows, BLOCK_CHARS of text at a time."""
    chars = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = benchmark.where(F.col(text).isNotNull() & (F.pmod(F.xxhash64(text, item), F.lit(blocks)) == block))
        yield ItemWindows([tuple(row) for row in rows.select(F.col(item).cast("string"), text).collect()], window)


def count_shingles(docs: DataFrame, shingles: dict[int, Lookup]) -> dict[int, np.ndarray]:
    """How often each of a block's shingles stands in the documents."""
    widths, shared = sorted(shingles), docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        seen = {width: np.zeros(len(known[width].values), np.int64) for width in widths}
        for batch in batches:
            for part in words(batch.column(0), ALPHANUMERIC, fold_case=True):
                for width in widths:
                    _, number = known[width].find(windows(part.hashes, width))
                    seen[width] += np.bincount(number, minlength=len(seen[width]))
        for width, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(np.full(len(at), width)), pa.array(at), pa.array(counts[at])],
                                  names=["width", "number", "seen"])

    total = (docs.select("text").mapInArrow(count, "width bigint, number bigint, seen bigint")
             .groupBy("width", "number").agg(F.sum("seen")).collect())
    out = {width: np.zeros(len(shingles[width].values), np.int64) for width in widths}
    for width, number, seen in total:
        out[width][number] = seen
    return out


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as one; starts are in order."""
    reach = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > reach[:-1]]) if len(starts) else np.zeros(0, bool)
    return starts[new], reach[np.concatenate([new[1:], [True]])] if len(starts) else ends


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per document: `key`, `digest` of the text, n_words, and the passages found in it.

    spans has the disjoint runs of words covered by passages (first word, word after the last);
    items the names of the items that they come from, as strings. Words are runs of digits, letters
    (A-Z read as a-z) and characters beyond ASCII. A null text has no words. Rows equal in key and
    text are one document. Items without words match nothing.
    """
    spark = docs.sparkSession
    read = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    kind = read.schema["key"].dataType.simpleString()
    found = None
    for block in item_blocks(benchmark, item, item_text, window):
        block.choose(count_shingles(read, block.shingles) if block.shingles else {})
        part = read.mapInArrow(_scan(spark.sparkContext.broadcast(block)), f"key {kind}, digest bigint, {FOUND}")
        found = part if found is None else found.unionByName(part)
    return found.groupBy(F.col("key").alias(key), "digest").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def _scan(block):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = block.value
        for batch in batches:
            for part in words(batch.column(2), ALPHANUMERIC, fold_case=True):
                starts, lengths, items = own.hits(part.hashes, part.bounds)
                order = np.argsort(starts, kind="stable")
                starts, ends, items = starts[order], (starts + lengths)[order], items[order]
                cuts = np.searchsorted(starts, part.bounds)
                spans, names = [], []
                for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                    begin, end = merged_spans(starts[a:b], ends[a:b])
                    shift = part.bounds[i]
                    spans.append([{"start": x, "end": y} for x, y in zip((begin - shift).tolist(), (end - shift).tolist())])
                    names.append([own.names[x] for x in np.unique(items[a:b])])
                rows = batch.slice(part.first, len(spans))
                yield pa.record_batch(
                    [rows.column(0), rows.column(1), pa.array(np.diff(part.bounds), pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array(names, pa.list_(pa.string()))], names=["key", "digest", "n_words", "spans", "items"])
    return scan


def covered_words(spans: str = "spans") -> F.Column:
    """Words that the spans cover, each once, also where spans of different blocks overlap."""
    state = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), state, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["reach"], x["start"]))).alias("n"),
        F.greatest(s["reach"], x["end"]).alias("reach")), lambda s: s["n"])


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    dirty = benchmark_overlaps(docs, benchmark).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_key"), F.col("digest").alias("_digest"))
    return docs.join(dirty, F.col("doc_id").eqNullSafe(F.col("_key")) & (F.xxhash64("text") == F.col("_digest")), "left_anti")


def document_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the words that stand in passages of benchmark items, and which items these are."""
    found = benchmark_overlaps(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    hit = covered_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
