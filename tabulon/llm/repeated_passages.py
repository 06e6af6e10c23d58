"""Removes passages that occur earlier in the corpus, by doubling window lengths.

A window of `length` words can only occur twice if its halves do. So windows of half the length
are looked at first, and only those that repeat are extended to twice their length. Below the
full length it is enough to look at one shorter window for each full one, the one with the
smallest hash: equal full windows agree on it.

Documents earlier in order of their key, then words earlier in a text, come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.byte_bpe import spread
from tabulon.llm.wordhash import SPACED, Words, inside_texts, mix, windows, words


def standing(part: Words, length: int, full: int, starts: np.ndarray) -> np.ndarray:
    """The window of `length` that stands for each full window: the one with the smallest hash in it."""
    if length == full or not len(starts):
        return starts
    views = np.lib.stride_tricks.sliding_window_view(windows(part.hashes, length), full - length + 1)
    return views[starts].argmin(axis=1) + starts


def _windows_of(kind: str, length: int, full: int, before: int | None):
    """Rows (hash, key, digest, start) for the windows of `length` in question; of full ones also a second hash, `check`.

    Within a batch, all but the first of equal windows are known to repeat; their start is given as -1 - start, and
    they are dealt out at random, so a very frequent passage sends one row per batch to the task that compares it.
    """
    names = ["hash", "key", "digest", "start", "check"][:5 if length == full else 4]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if before is not None:
                batch = batch.filter(batch.column(3).is_valid())
            keys, digests = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            order = pc.rank(keys, null_placement="at_start", tiebreaker="dense").to_numpy(zero_copy_only=False).astype(np.int64)
            columns = [[] for _ in range(4)]
            for part in words(batch.column(2), SPACED):
                starts = np.flatnonzero(inside_texts(part.bounds, full))
                if before is not None:  # extend only what repeats at the length before
                    repeats = np.zeros(len(part.hashes), dtype=bool)
                    repeats[in_slice(batch.column(3), part)] = True
                    starts = starts[repeats[standing(part, before, full, starts)]]
                if length < full:
                    starts = np.unique(standing(part, length, full, starts))
                row = np.searchsorted(part.bounds, starts, side="right") - 1
                for column, values in zip(columns, (windows(part.hashes, length)[starts], second_hashes(part, length, full, starts),
                                                    row + part.first, starts - part.bounds[row])):
                    column.append(values)
            if not columns[0]:
                continue
            hashes, check, row, start = map(np.concatenate, columns)
            line = np.lexsort((start, digests[row], order[row], check, hashes))
            hashes, check, row, start = hashes[line], check[line], row[line], start[line]
            same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (check[1:] == check[:-1])]) if len(line) else np.zeros(0, bool)
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(line)))) if len(line) else line
            if length < full:
                known = same.copy()
                known[first[same]] = True
            else:  # only what begins later, not the same window of a row that stands there twice
                known = same = same & ((order[row] != order[row[first]]) | (digests[row] != digests[row[first]]) | (start != start[first]))
            hashes[same], check[same] = mix(row[same].astype(np.uint64)), 0
            # Back in the order of the texts, where neighbouring rows are alike and compress well.
            place = np.argsort(line)
            hashes, check, row, start, known = (column[place] for column in (hashes, check, row, start, known))
            for i in range(0, len(line), 100_000):
                cut = slice(i, i + 100_000)
                columns = [pa.array(hashes[cut].view(np.int64)), keys.take(pa.array(row[cut])), pa.array(digests[row[cut]]),
                           pa.array(np.where(known[cut], -1 - start[cut], start[cut]).astype(np.int32)),
                           pa.array(check[cut].view(np.int64) >> 32, pa.int32())]
                yield pa.record_batch(columns[:len(names)], names=names)
    return find, f"hash bigint, key {kind}, digest bigint, start int" + ", check int" * (length == full)


def second_hashes(part: Words, length: int, full: int, starts: np.ndarray) -> np.ndarray:
    """Independent hashes that settle equality at the full length; before it a chance match does no harm."""
    return windows(part.hashes, length, 1)[starts] if length == full else np.zeros(len(starts), np.uint64)


def in_slice(lists: pa.Array, part: Words) -> np.ndarray:
    """Word positions given per text, as positions among all words of the slice."""
    lists = lists.slice(part.first, len(part.bounds) - 1)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(part.bounds[:-1], sizes)


def earlier_windows(docs: DataFrame, full: int = 20, first: int = 10) -> DataFrame:
    """key, digest and `starts`: where windows of `full` words begin that also begin earlier in the corpus.

    `docs` has the columns key, digest and text. `first` is the length compared first; it doubles up to `full`.
    """
    kind = docs.schema["key"].dataType.simpleString()
    lengths = [full]
    while lengths[0] > first:
        lengths.insert(0, -(-lengths[0] // 2))
    read, before = docs, None
    for length in lengths:
        rows = read.mapInArrow(*_windows_of(kind, length, full, before))
        if length < full:
            repeats = F.count("*").over(Window.partitionBy("hash")) > 1
        else:
            repeats = F.dense_rank().over(Window.partitionBy("hash", "check").orderBy("key", "digest", "start")) > 1
        start = F.when(F.col("start") < 0, -1 - F.col("start")).otherwise(F.col("start"))
        found = (rows.withColumn("repeats", (F.col("start") < 0) | repeats).where("repeats")
                 .groupBy("key", "digest").agg(F.collect_list(start).alias("starts")))
        # A left join, like the one that ends the job, so that both read one shuffle of the texts.
        read, before = docs.join(found, ["key", "digest"], "left").select("key", "digest", "text", "starts"), length
    return found


def with_first_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", full: int = 20) -> DataFrame:
    """`docs` and a struct `passages` (n_words, n_removed, kept) after removing repeated passages.

    kept has the words that are left, joined by one space. A word goes if a window of `full` words that
    covers it also begins earlier: in a document of smaller key, or before it in the same text. Windows are
    judged on the texts as given. Words are runs of anything but ASCII white space; a null text has none.
    Rows equal in key and text are one document and keep the same words. A document with a null key comes first
    and keeps all its words.
    """
    others = [F.col(name) for name in docs.columns if name not in (key, text)]
    keyed = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"),
                        *([F.struct(*others).alias("others")] if others else []))
    found = earlier_windows(keyed.select("key", "digest", "text"), full)

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for part in words(texts, SPACED):
            n = len(part.hashes)
            at = in_slice(starts, part)
            steps = np.bincount(at, minlength=n + 1)[:n + 1] - np.bincount(at + full, minlength=n + 1)[:n + 1]
            left = np.flatnonzero(np.cumsum(steps)[:n] == 0)
            sizes = part.ends[left] - part.starts[left] + 1
            out = np.concatenate([part.data, [np.uint8(0x20)]])[spread(part.starts[left], sizes)].astype(np.uint8)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            out[ends[1:] - 1] = 0x20
            cuts = np.searchsorted(left, part.bounds)
            counts.append(np.diff(part.bounds))
            removed.append(np.diff(part.bounds) - np.diff(cuts))
            kept += [out[a:max(a, b - 1)].tobytes() for a, b in zip(ends[cuts[:-1]].tolist(), ends[cuts[1:]].tolist())]
        if not counts:
            return pa.array([], pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(removed), pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    joined = keyed.join(found, ["key", "digest"], "left")
    return joined.select(F.col("key").alias(key), F.col("text").alias(text), *(["others.*"] if others else []),
                         remove("text", "starts").alias("passages"))


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the words left after removing passages of 20 words that occur earlier in the corpus."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_first_passages(docs).select("doc_id", "passages.n_words", "passages.n_removed",
                                            F.sha2("passages.kept", 256).alias("kept_sha256"))
