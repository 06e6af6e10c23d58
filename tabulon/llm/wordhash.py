"""Vectorised word and window hashes over Arrow string columns.

Equal words get equal 64-bit values on every machine and in every run. Words are
found on the UTF-8 bytes, so a word class is a table of 256 flags; every byte of
a character beyond ASCII must have the same flag, which holds for all classes here.
All arithmetic is modulo 2**64 on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Odd bases of the polynomial hashes: one within words, two for windows of words.
WORD_BASE, WINDOW_BASES = 0x9E3779B97F4A7C15, (0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
#: Bytes of text hashed at a time; a single longer text is still taken whole.
SLICE_BYTES = 1 << 21


def byte_class(separators: list[int]) -> np.ndarray:
    """256 flags: True for bytes that belong to words."""
    flags = np.ones(256, dtype=bool)
    flags[separators] = False
    return flags


#: Words are runs of anything but ASCII white space.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, lower-case letters and characters beyond ASCII.
ALPHANUMERIC = byte_class([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class Words(NamedTuple):
    """The words of some consecutive texts."""
    first: int             # row of the first text
    bounds: np.ndarray     # word number where each text begins, and the end
    hashes: np.ndarray     # uint64 per word
    starts: np.ndarray     # byte offset of each word in data
    ends: np.ndarray
    data: np.ndarray       # the texts' bytes, unchanged


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to n at least."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        have = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, dtype=np.uint64))])
                     for b in (base, pow(base, -1, 1 << 64)))
        if n <= 4 * SLICE_BYTES:  # tables for a very long text are not kept
            _POWERS[base] = have
    return have


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each span."""
    power, inverse = _powers(base, len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES of text each."""
    offsets = _offsets(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, min(end, len(texts))
        row = end


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1]


def words(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = False) -> Iterator[Words]:
    """The words of every text, a slice at a time; a null text has none.

    fold_case reads A-Z as a-z; other letters keep their case.
    """
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    offsets, buffer = _offsets(texts), texts.buffers()[2]
    whole = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    for row, end in slices(texts):
        edges = offsets[row:end + 1].astype(np.int64)
        data = whole[edges[0]:edges[-1]]
        edges = edges - edges[0]
        read = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data) if fold_case else data
        inside = np.concatenate([[False], word_bytes[read], [False]])
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cuts = edges[1:-1]  # a word never runs on into the next text
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        opens[cuts] = closes[cuts] = True
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        hashes = _span_hashes(read.astype(np.uint64) + np.uint64(1), starts, ends, WORD_BASE)
        yield Words(row, np.searchsorted(starts, edges), hashes, starts, ends, data)


def windows(hashes: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hash of every run of `length` successive words, also of runs across two texts."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return _span_hashes(hashes, starts, starts + length, WINDOW_BASES[which])


def inside_texts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Flags of the windows of `length` words that lie within one text."""
    total = int(bounds[-1])
    inside = np.ones(max(0, total - length + 1), dtype=bool)
    for back in range(1, length):
        at = bounds[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside
