"""Chat formatting read back, and line deduplication against a plain version."""

import hashlib
import random

from pyspark.sql import functions as F

from tabulon.llm import chat_format, line_dedup

#: Made-up turns with control strings and odd values.
ODD = ["", None, "plain", "<|end|>\n", "<|user|>\nhi<|end|>\n", "<\\|end|>", "<|>", "<\\\\|\\>", "a<", "|>\n", "<", "é🙂\n\n", "</s>[INST] ok [/INST]", "$1 \\$1"]


def test_conversations_read_back(spark):
    rng = random.Random(5)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", None, "a|>\nb", "<|x"]), rng.choice(ODD), "x")
            for conv in range(60) for turn in range(rng.randrange(1, 6))] + [(None, None, "assistant", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string").repartition(4)
    out = {row.conv_id: row for row in chat_format.conversation_digests(table).collect()}
    assert len(out) == 61
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, row in out.items():
        turns = [(role or "", text or "") for c, _, role, text, _ in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_harmless_text_is_not_escaped(spark):
    table = spark.createDataFrame([(1, 0, "user", "a | b > c"), (1, 1, "assistant", "ok")], "conv_id long, turn long, role string, text string")
    text = chat_format.format_conversations(table).select(chat_format.joined(F.col("segments"))).first()[0]
    assert text == "<|user|>\na | b > c<|end|>\n<|assistant|>\nok<|end|>\n"


def test_later_runs_go(spark):
    run = "r1\nr2\nr3\nr4"
    rows = [(1, f"a\n{run}\nb"), (2, f"c\n\n{run}\n\nd"), (3, "r1\ne\nr2"), (4, run), (5, None), (6, ""), (7, "x\ny\nz\nx\ny\nz\nw"),
            (8, "é\n" * 4), (9, f"r0\n{run}\nb\nq"), (2, f"c\n\n{run}\n\nd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit("kept")).withColumn("gone", F.lit(1))
    out = {row.doc_id: row.text for row in line_dedup.without_repeated_lines(docs).collect() if (row.lines, row.gone) == ("kept", 1)}
    assert out == {1: rows[0][1], 2: "c\n\n\nd", 3: rows[2][1], 4: "", 5: None, 6: "", 7: "x\ny\nz\nw", 8: "é\n", 9: "r0\nq"}
    assert line_dedup.without_repeated_lines(docs.select("doc_id", "text").limit(0)).count() == 0


def test_long_lines_go_alone(spark):
    """A repeated line of 20 words goes wherever it stands; one of 19 words needs a repeated neighbour."""
    long, short = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"a\n{long}\n{short}"), (2, long), (3, f"b\n{long}\nc"), (4, f"d\n{short} \ne"), (5, short)], "doc_id long, text string")
    out = {row.doc_id: row.text for row in line_dedup.without_repeated_lines(docs).collect()}
    assert out == {1: f"a\n{long}\n{short}", 2: "", 3: "b\nc", 4: f"d\n{short} \ne", 5: short}


def test_runs_of_random_texts(spark):
    """Exactly the lines go that belong to an earlier run of two lines; every repeated run of three loses its middle."""
    rng = random.Random(2)
    texts = [[rng.choice("abcdefghijklmno") for _ in range(rng.randrange(14))] for _ in range(120)]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    gone = {row.doc.key: set(row.gone) for row in line_dedup.repeated_lines(docs).collect()}
    seen = {2: set(), 3: set()}
    middles = 0
    for i, lines in enumerate(texts):
        repeated = {2: set(), 3: set()}
        for size in seen:
            for at in range(len(lines) - size + 1):
                run = tuple(lines[at:at + size])
                if run in seen[size]:
                    repeated[size] |= {at, at + 1} if size == 2 else {at + 1}
                seen[size].add(run)
        assert repeated[3] <= gone.get(i, set()) == repeated[2]
        middles += len(repeated[3])
    assert middles > 10
