"""Rearranges texts so that a model learns to fill in a missing middle.

A text consists of units: runs of ASCII letters, and every other character by itself. It is cut at two unit
boundaries into prefix, middle and suffix, and the middle is moved to the end, with a mark before each part.
Some texts stay as they are, and of the others some have the suffix first.

The boundaries are kept as a compressed set of character offsets. A block of 65,536 offsets holds those set in it
as a sorted array, a bitmap or a list of runs, whichever is smallest. Cumulative cardinalities of the blocks lead
to the block with the n-th boundary, and a search inside it to the boundary's offset.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 1 << 16
#: Marks before prefix, suffix and middle; a text that contains one of them is not rearranged.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class ArrayBlock(NamedTuple):
    """Few offsets, in order."""
    values: np.ndarray

    def select(self, number: int) -> int:
        return int(self.values[number])


class BitmapBlock(NamedTuple):
    """One bit for every offset of the block."""
    bits: np.ndarray

    def select(self, number: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(upto, number, side="right"))
        before = int(upto[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[number - before])


class RunBlock(NamedTuple):
    """Unbroken runs of offsets: where each starts and how many offsets lie before it."""
    starts: np.ndarray
    before: np.ndarray

    def select(self, number: int) -> int:
        run = int(np.searchsorted(self.before, number, side="right")) - 1
        return int(self.starts[run]) + number - int(self.before[run])


def smallest_block(flags: np.ndarray) -> ArrayBlock | BitmapBlock | RunBlock:
    """The smallest container of the offsets whose flags are set."""
    values = np.flatnonzero(flags)
    heads = np.flatnonzero(np.diff(values, prepend=-2) > 1)
    if 4 * len(heads) < min(2 * len(values), BLOCK // 8):
        return RunBlock(values[heads].astype(np.uint16), heads.astype(np.uint16))
    if 2 * len(values) <= BLOCK // 8:
        return ArrayBlock(values.astype(np.uint16))
    return BitmapBlock(np.packbits(flags))


class OffsetSet:
    """A set of offsets that finds its n-th smallest one."""

    def __init__(self, flags: np.ndarray):
        parts = [flags[at:at + BLOCK] for at in range(0, len(flags), BLOCK)]
        self.upto = np.cumsum([np.count_nonzero(part) for part in parts])
        self.blocks = [smallest_block(part) for part in parts]

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, number: int) -> int:
        block = int(np.searchsorted(self.upto, number, side="right"))
        return block * BLOCK + self.blocks[block].select(number - (int(self.upto[block - 1]) if block else 0))


def boundaries(text: str) -> OffsetSet:
    """The character offsets where a unit of the text starts or ends."""
    letters = (np.frombuffer(text.encode("utf-32-le"), "<u4") | np.uint32(0x20)) - np.uint32(ord("a")) < 26
    flags = np.ones(len(letters) + 1, dtype=bool)
    flags[1:-1] = ~(letters[1:] & letters[:-1])
    return OffsetSet(flags)


def cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and the offsets of the two boundaries that the random numbers choose."""
    found = []
    for text, a, b in zip(texts, one.to_pylist(), other.to_pylist()):
        marks = boundaries(text.as_py() or "")
        low, high = sorted((a % len(marks), b % len(marks)))
        found.append((len(marks) - 1, marks.select(low), marks.select(high)))
    columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["units", "first", "second"])


def with_middle_last(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                     rearranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """`docs` with `output`, the text to train on, its `form`, and `units`, `prefix_chars` and `middle_chars`.

    The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, for an unchanged text; a plain
    text has null prefix_chars and middle_chars. The random choices depend only on the seed and the key, so repeated
    rows are treated alike; a null key counts as an empty one. A null text counts as empty and is plain, as is one
    that contains a mark. Columns that have the new names already are replaced.
    """
    choose = F.arrow_udf(cuts, "struct<units:bigint,first:bigint,second:bigint>")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((whole == "") | marked | (draws[2] % 100 >= rearranged_percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    first, second = F.col("_cuts.first"), F.col("_cuts.second")

    def part(start: Column, length: Column) -> Column:
        return F.substr(whole, (start + 1).cast("int"), length.cast("int"))

    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX), part(second, F.char_length(whole) - second))
    middle = F.concat(F.lit(MIDDLE), part(first, second - first))
    changed = F.col("_form") != "plain"
    return docs.withColumns({"_cuts": choose(F.col(text), draws[0], draws[1]), "_form": form}).withColumns({
        "output": F.when(F.col("_form") == "psm", F.concat(prefix, suffix, middle))
                   .when(F.col("_form") == "spm", F.concat(suffix, prefix, middle)).otherwise(whole),
        "form": F.col("_form"), "units": F.col("_cuts.units"), "prefix_chars": F.when(changed, first),
        "middle_chars": F.when(changed, second - first)}).drop("_cuts", "_form")


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)


def document_middles(spark: SparkSession, base: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_middle_last(docs).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
