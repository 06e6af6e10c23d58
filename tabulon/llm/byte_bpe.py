"""Byte-level BPE encoding and decoding with numpy matrices.

Texts are split into pre-tokens. The distinct ones of a slice of texts are merged together:
pre-tokens of similar length form a padded matrix of token ids, and in every round each row
merges its leftmost pair of lowest rank. A pair's rank comes from a hash table; rows without
a mergeable pair leave the matrix. Vocabularies are rank files: one base64 token and its
rank on each line.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.token_counts import read_model
from tabulon.llm.wordhash import slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: The published split pattern of these vocabularies, with its letter and number classes left open.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{l}{n}]+|\s+(?!\S)|\s+"""
NONE = np.int32(0x7FFFFFFF)
#: Longest pre-token, in bytes, that goes into a matrix; longer ones are merged one by one.
MATRIX_WIDTH = 256
#: Merged pre-tokens that a worker remembers between slices of texts.
MEMORY = 400_000


def newer_characters() -> str:
    """Letters and numbers that the regex module knows and the tiktoken library doesn't yet, as ranges.

    The two follow different versions of Unicode. Only characters that Python's own, older
    tables lack can differ, and the library is asked about each.
    """
    import tiktoken
    known = regex.compile(r"[\p{L}\p{N}]")
    doubtful = [c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) == "Cn" and known.match(c)]
    ranks = {bytes([i]): i for i in range(256)} | {f"!{c}!".encode(): 256 + i for i, c in enumerate(doubtful)}
    probe = tiktoken.Encoding("probe", pat_str=SPLIT.format(L=r"\p{L}", N=r"\p{N}", l=r"\p{L}", n=r"\p{N}"),
                              mergeable_ranks=ranks, special_tokens={})
    newer = [ord(c) for c in doubtful if len(probe.encode_ordinary(f"!{c}!")) == 1]
    among = set(newer)
    opens, closes = [c for c in newer if c - 1 not in among], [c for c in newer if c + 1 not in among]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(opens, closes))


class Splitter:
    """Cuts texts into pre-tokens exactly as the tiktoken library does."""

    def __init__(self, newer: str):
        self.usual = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", l=r"\p{L}", n=r"\p{N}"))
        self.newer = re.compile(f"[{newer}]") if newer else None
        self.strict = regex.compile(SPLIT.format(L=rf"(?:(?![{newer}])\p{{L}})", N=rf"(?:(?![{newer}])\p{{N}})",
                                                 l=r"\p{L}", n=r"\p{N}").replace(
            r"[^\s\p{L}\p{N}]", rf"(?:[{newer}]|[^\s\p{{L}}\p{{N}}])")) if newer else None

    def __call__(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")  # a quick way to see that no newer character is there
        except UnicodeEncodeError:
            if self.newer and self.newer.search(text):
                return self.strict.findall(text)
        return self.usual.findall(text)


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Vocabulary:
    """Ranks of a byte-level BPE and a hash table of the pairs that merge."""

    def __init__(self, rank_file: bytes, newer: str = ""):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.split = Splitter(newer)
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        size = max(self.ranks.values()) + 1
        lengths = np.zeros(size + 1, dtype=np.int64)
        for token, rank in self.ranks.items():
            lengths[rank + 1] = len(token)
        self.offsets = np.cumsum(lengths)
        by_rank = sorted(self.ranks.items(), key=lambda item: item[1])
        self.bytes = np.frombuffer(b"".join(token for token, _ in by_rank), dtype=np.uint8)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._fill(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        self.forget()

    def _fill(self, keys: np.ndarray, values: np.ndarray) -> None:
        """An open-addressing table, at most an eighth full."""
        self.shift = np.uint64(64 - max(4, int(len(keys) * 8).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NONE, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, NONE where it doesn't merge; padding (-1) never merges."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        shape, keys = keys.shape, keys.ravel()
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out.reshape(shape)

    def merge_matrix(self, tokens: np.ndarray, rows: np.ndarray, out: list) -> None:
        """Merge the rows of a padded matrix; out[row] becomes each row's ids."""
        ranks = self.pair_ranks(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            done = best == NONE
            if done.any():
                for row, ids in zip(rows[done].tolist(), tokens[done]):
                    out[row] = ids[ids >= 0]
                keep = ~done
                tokens, ranks, rows, at, best = tokens[keep], ranks[keep], rows[keep], at[keep], best[keep]
                if not len(rows):
                    return
            n, width = tokens.shape
            line = np.arange(n)
            tokens[line, at] = best
            left = np.ones((n, width), dtype=bool)
            left[line, at + 1] = False
            tokens = tokens[left].reshape(n, width - 1)
            left = np.ones((n, width - 1), dtype=bool)
            left[line, at] = False
            ranks = ranks[left].reshape(n, width - 2)
            # The pairs on both sides of the new token have changed.
            before = at > 0
            ranks[line[before], at[before] - 1] = self.pair_ranks(tokens[line[before], at[before] - 1], best[before])
            after = at < width - 2
            ranks[line[after], at[after]] = self.pair_ranks(best[after], tokens[line[after], at[after] + 1])

    @cached_property
    def pairs(self) -> dict[int, int]:
        """Rank of each merged pair, for single questions; made when the first long pre-token is met."""
        used = self.keys >= 0
        return dict(zip(self.keys[used].tolist(), self.values[used].tolist()))

    def merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge one long pre-token: a heap gives the leftmost pair of lowest rank, and links lead to its neighbours."""
        ids, ranks = tokens.tolist(), self.pair_ranks(tokens[:-1], tokens[1:]).astype(np.int64)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        places = np.flatnonzero(ranks != NONE)
        heap = (ranks[places] << 32 | places).tolist()
        heapify(heap)
        current = [*ranks.tolist(), -1]  # rank of the pair that starts at each place now; -1 for none

        def renew(place: int) -> None:
            right = after[place]
            current[place] = rank = self.pairs.get(ids[place] << 32 | ids[right], -1) if right < len(ids) else -1
            if rank >= 0:
                heappush(heap, rank << 32 | place)

        while heap:
            entry = heappop(heap)
            rank, place = entry >> 32, entry & 0xFFFFFFFF
            if current[place] != rank:
                continue  # one of the two has been merged since
            gone = after[place]
            ids[place], ids[gone], current[gone] = rank, -1, -1
            after[place] = after[gone]
            if after[place] < len(ids):
                before[after[place]] = place
            renew(place)
            if before[place] >= 0:
                renew(before[place])
        merged = np.array(ids, dtype=np.int32)
        return merged[merged >= 0]

    def encode_distinct(self, pieces: list[str]) -> list[np.ndarray]:
        """Ids of each pre-token."""
        out: list = [None] * len(pieces)
        raw = [piece.encode() for piece in pieces]
        by_width: dict[int, list[int]] = {}
        for row, piece in enumerate(raw):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[row] = np.array([whole], dtype=np.int32)
            elif len(piece) > MATRIX_WIDTH:
                out[row] = self.merge_long(self.single[np.frombuffer(piece, np.uint8)])
            else:
                by_width.setdefault(-(-len(piece) // 4) * 4 if len(piece) <= 32 else 1 << (len(piece) - 1).bit_length(), []).append(row)
        for width, rows in by_width.items():
            step = max(1, (1 << 20) // width)
            for i in range(0, len(rows), step):
                part = rows[i:i + step]
                padded = np.frombuffer(b"".join(raw[row].ljust(width, b"\0") for row in part), np.uint8).reshape(-1, width)
                size = np.fromiter((len(raw[row]) for row in part), np.int64, len(part))
                tokens = np.where(np.arange(width) < size[:, None], self.single[padded], np.int32(-1))
                self.merge_matrix(tokens, np.array(part), out)
        return out

    def remember(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's pre-tokens; those not met before are merged now."""
        if len(self.numbers) > MEMORY or len(self.known) > 8 * MEMORY:
            self.forget()
        met = len(self.numbers)
        numbers = []
        for text in texts:
            pieces = self.split(text)
            numbers.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)))
        new = self.encode_distinct(list(islice(self.numbers, met, None)))
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, new), np.int64, len(new))])
        self.known = np.concatenate([self.known, *new])
        return numbers

    def forget(self) -> None:
        self.numbers, self.known, self.sizes = Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        numbers = self.remember(texts)
        starts = np.cumsum(self.sizes) - self.sizes
        per_text = np.array([int(self.sizes[part].sum()) for part in numbers], dtype=np.int64)
        order = np.concatenate(numbers)
        return self.known[spread(starts[order], self.sizes[order])], per_text

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the number of bytes of each id."""
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        return self.bytes[spread(starts, sizes)], sizes


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each span, one span after another."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes, newer: str = "") -> Vocabulary:
    """The worker's own vocabulary, kept between batches."""
    return Vocabulary(rank_file, newer)


def with_ids(docs: DataFrame, rank_file: bytes, text: str = "text", out: str = "ids") -> DataFrame:
    """`docs` and the array<int> column `out`: token ids of the whole text, without special tokens.

    A null text counts as empty: no ids. Other columns and repeated rows pass unchanged.
    """
    newer = newer_characters()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for row, end in slices(texts):
            flat, counts = vocabulary(rank_file, newer).encode(texts[row:end].to_pylist())
            ids.append(flat)
            sizes.append(counts)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)),
                                        pa.array(np.concatenate(ids)))

    return docs.withColumn(out, encode(F.col(text)))


def with_decoded(docs: DataFrame, rank_file: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """`docs` and the binary column `out`: the bytes that the ids stand for. Null ids give no bytes."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        own = vocabulary(rank_file)
        out = []
        for row in range(0, len(lists), 500):
            part = lists[row:row + 500]
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            data, sizes = own.decode(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
            out += [data[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        return pa.array(out, pa.binary())

    return docs.withColumn(out, decode(F.col(ids)))


def document_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = read_model(name=RANK_FILE)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    coded = with_decoded(with_ids(docs, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
