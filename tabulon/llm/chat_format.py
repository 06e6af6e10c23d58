r"""Formats conversations for training, proved by reading each one back.

A conversation is written as turns `<|role|>\ntext<|end|>\n`. The parser splits at `<|end|>\n`, takes
what stands between `<|` and the first `|>\n` as the role, and removes one backslash from every
`<\...|` and `|\...>`. Conversations that it doesn't read back as they were get one more backslash in
each such place, and then always read back identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\|\\(\\*)>", r"|$1>"), r"<\\(\\*)\|", r"<$1|")


def rendered(turns: Column, write, learned: str) -> Column:
    """The pieces of the formatted text in order, each with the flag whether it is trained on."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit("<|"), write(t["role"]), F.lit("|>\n")), F.lit(False)),
        piece(write(t["text"]), t["role"] == learned), piece(F.lit(END), F.lit(False)))))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, r"<\|end\|>\n", -1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "|>\n", 1)
        return F.struct(unescaped(F.substring(head, F.lit(3), F.char_length(head))).alias("role"),
                        unescaped(F.substring(part, F.char_length(head) + 4, F.char_length(part))).alias("text"))
    return F.transform(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_conversations(rows: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conv_id with `segments`: the formatted text in pieces (text, loss).

    `rows` has conv_id, turn, role and text; other columns are ignored. Turns are in order of `turn`
    (nulls first), then role and text; repeated rows are repeated turns. A null role or text counts as
    empty. Only texts of the role `learned` are trained on. Rows with a null conv_id are one conversation.
    """
    turns = (rows.select("conv_id", F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))).alias("row"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
             .select("conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns")))
    plain = turns.withColumn("plain", rendered(F.col("turns"), lambda text: text, learned))
    tried = plain.withColumn("same", parsed(joined(F.col("plain"))) == F.col("turns"))
    written = tried.select("conv_id", "turns", F.when(F.col("same"), F.col("plain"))
                           .otherwise(rendered(F.col("turns"), escaped, learned)).alias("segments"))
    proved = F.when(parsed(joined(F.col("segments"))) == F.col("turns"), F.col("segments")).otherwise(
        F.raise_error(F.lit("a formatted conversation doesn't read back as it was")).cast(written.schema["segments"].dataType))
    return written.select("conv_id", proved.alias("segments"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what reading the result back gives: turns, and text under the loss mask."""
    read = format_conversations(conversations).select("conv_id", "segments", joined(F.col("segments")).alias("formatted")).select(
        "conv_id", F.char_length("formatted").cast("bigint").alias("formatted_chars"), parsed(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
