"""Rearranged texts against a plain version, and offset sets against sorted lists."""

import hashlib
import random
import re

import numpy as np
import pytest

from tabulon.llm import fill_in_middle as fim

#: Made-up texts with marks, parts of marks, empty and long values.
TEXTS = [None, "", "a", "one two", "<P", "a<S>b", "x<<S", "<S<M", "M>", "\n\n", "é🙂ß word9x", "A[`{z", "ab " * 40_000, "x" * 70_000, "あ" * 70_000]


def plain_version(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_version_and_are_restored(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("ab <>PSM\né", k=rng.randrange(60))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "null key"), (3, "one two"), (3, "one two")]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, text string, form string, other string").repartition(3)
    out = fim.with_middle_last(docs).withColumn("restored", fim.original_text(fim.F.col("output"), fim.F.col("form"))).collect()
    assert len(out) == len(rows) and {row.other for row in out} == {"y"} and {row.form for row in out} == {"plain", "psm", "spm"}
    for row in out:
        assert (row.units, row.form, row.prefix_chars, row.middle_chars, row.output) == plain_version(row.doc_id, row.text)
        assert row.restored == (row.text or "")
    assert fim.with_middle_last(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share, kind", [(0.001, fim.ArrayBlock), (0.5, fim.BitmapBlock), (0.9999, fim.RunBlock)])
def test_offset_sets_find_every_member(share, kind):
    flags = np.random.default_rng(1).random(3 * fim.BLOCK + 77) < share
    flags[fim.BLOCK:2 * fim.BLOCK] = False  # a block without members
    offsets = fim.OffsetSet(flags)
    members = np.flatnonzero(flags)
    assert isinstance(offsets.blocks[0], kind) and len(offsets) == len(members)
    for number in {0, 1, len(members) - 1, *range(0, len(members), max(1, len(members) // 500))}:
        assert offsets.select(number) == members[number]
