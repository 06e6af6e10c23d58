"""SentencePiece encoding that knows which bytes of the text each token stands for, and decoding.

Texts are normalised by the vocabulary's compiled character map: at every character the longest string that the
map knows is replaced. The search walks the map's trie from all characters of many texts at once. Each byte of a
text keeps the number of normalised bytes that it became, so every token can be traced back to a span of the
text, also where characters were replaced, merged or left out.

In vocabularies whose tokens never join a character to a following word mark, a word mark and the characters up to
the next one encode independently. A worker merges each distinct segment once and remembers its tokens.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tabulon.llm.byte_bpe import Numbers, spread
from tabulon.llm.token_counts import MODEL_FILE, WORD_MARK, read_model
from tabulon.llm.wordhash import slices

MARK_BYTES = np.frombuffer(WORD_MARK.encode(), np.uint8)
SPACE = 0x20
#: A word mark with the characters up to the next one. Line ends are never part of a token, so they stand alone.
SEGMENT = re.compile(f"{WORD_MARK}+[^{WORD_MARK}\n]*|[^{WORD_MARK}\n]+|\n+")
#: Merged segments and tokens that a worker remembers between slices of texts.
MEMORY = 150_000
#: Kinds of vocabulary entries.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

codecs.register_error("each_byte_alone", lambda error: ("�", error.start + 1))


class CharacterMap:
    """Strings and their replacements, compiled into a double-array trie.

    The compiled form is the trie's size in bytes, the trie as 32-bit units, and the replacements, each ended by a
    zero byte. A unit holds a byte in bits 0 to 7 and the distance to its children from bit 10 on, counted in 256s if
    bit 9 is set. If bit 8 is set, a string ends there, and the first child is the place of its replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4) if size else np.zeros(0, np.uint32)
        self.strings = np.frombuffer(compiled, np.uint8, offset=4 + size) if size else np.zeros(0, np.uint8)
        self.ends = np.flatnonzero(self.strings == 0)

    def _children(self, units: np.ndarray) -> np.ndarray:
        return (units >> 10).astype(np.int64) << ((units >> 9 & 1) * 8).astype(np.int64)

    def longest(self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length and replacement of the longest known string at each start and before its limit; length 0 for none."""
        length, value = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        if not len(self.units):
            return length, value
        walking = np.arange(len(starts))
        node = np.full(len(starts), self._children(self.units[:1])[0])
        depth = 0
        while len(walking):
            inside = starts[walking] + depth < limits[walking]
            walking, node = walking[inside], node[inside]
            byte = data[starts[walking] + depth]
            node = node ^ byte
            unit = self.units[node]
            known = (unit & 0x800000FF) == byte
            walking, node, unit = walking[known], node[known], unit[known]
            node = node ^ self._children(unit)
            depth += 1
            ended = unit >> 8 & 1 == 1
            length[walking[ended]] = depth
            value[walking[ended]] = self.units[node[ended]] & 0x7FFFFFFF
        return length, value

    def sizes(self, values: np.ndarray) -> np.ndarray:
        """Bytes of each replacement."""
        return self.ends[np.searchsorted(self.ends, values)] - values if len(values) else values


def _successive(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flags of the matches that a reader from left to right meets, who goes on behind each match."""
    taken = np.ones(len(starts), dtype=bool)
    clash = np.flatnonzero(starts[1:] < (starts + lengths)[:-1])
    for at in clash.tolist():  # few: a match that starts inside the one before it
        last = at
        while last >= 0 and not taken[last]:
            last -= 1
        taken[at + 1] = starts[at + 1] >= starts[last] + lengths[last]
    return taken


class Normalised:
    """Some texts after normalisation, all in one row, and the way back to their own bytes."""

    def __init__(self, texts: list[str], characters: CharacterMap, lead: bool, squeeze: bool):
        raw = [text.encode() for text in texts]
        self.sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        led = lead & (self.sizes > 0)  # texts that get a word mark in front
        data = np.frombuffer(b"".join(b" " + part if lead and part else part for part in raw), np.uint8)
        ends = np.cumsum(self.sizes + led)
        self.offsets = ends - self.sizes  # where each text's own first byte lies
        out, owner = data, np.arange(len(data), dtype=np.int32)  # normalised bytes, and the byte that each stems from
        if len(characters.units):
            width, source = np.ones(len(data), np.int64), np.arange(len(data))
            own = np.ones(len(data), dtype=bool)
            own[(self.offsets - 1)[led]] = False
            starts = np.flatnonzero(own & (data & 0xC0 != 0x80))
            length, value = characters.longest(data, starts, ends[np.searchsorted(ends, starts, side="right")])
            hit = np.flatnonzero(length)
            hit = hit[_successive(starts[hit], length[hit])]
            width[spread(starts[hit], length[hit])] = 0
            width[starts[hit]] = characters.sizes(value[hit])
            source[starts[hit]] = len(data) + value[hit]
            owner = np.repeat(owner, width)
            out = np.concatenate([data, characters.strings])[spread(source, width)]
        if squeeze:  # no spaces at the ends of a text, and no two in a row
            text = np.searchsorted(ends, owner, side="right")
            space = out == SPACE
            again = space & np.concatenate([[not lead], space[:-1] | (text[1:] != text[:-1])])[:len(out)]
            if lead:  # the word mark in front is the one space that stays
                again &= np.concatenate([[False], text[1:] == text[:-1]])[:len(out)]
            out, owner, text = out[~again], owner[~again], text[~again]
            last = (out == SPACE) & np.concatenate([text[1:] != text[:-1], [True]])[:len(out)]
            out, owner = out[~last], owner[~last]
        weight = np.where(out == SPACE, 3, 1)
        self.owner = np.repeat(owner, weight)
        self.data = np.repeat(out, weight)
        marks = self.data == SPACE
        self.data[marks] = np.tile(MARK_BYTES, int(marks.sum()) // 3)
        self.ends = np.searchsorted(self.owner, ends)

    def texts(self) -> list[str]:
        return [self.data[a:b].tobytes().decode() for a, b in zip([0, *self.ends[:-1].tolist()], self.ends.tolist())]

    def token_ends(self, sizes: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Where each token ends in its own text, given the normalised bytes of each token and the tokens of each text."""
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(per_text)), per_text)
        inner = self.owner[np.minimum(ends, max(0, len(self.owner) - 1))] - self.offsets[text] if len(ends) else ends
        return np.where(ends == self.ends[text], self.sizes[text], np.maximum(inner, 0))


class Pieces:
    """A vocabulary with its normalisation, and the segments merged so far."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2
        own = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.kinds = np.array([piece.type for piece in own.pieces])
        names = [piece.piece for piece in own.pieces]
        if set(self.kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE} or BYTE not in self.kinds or own.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the vocabulary needs single bytes as tokens, and no symbols of its own or marks behind words")
        if any(WORD_MARK in name.lstrip(WORD_MARK) or "\n" in name for name, kind in zip(names, self.kinds) if kind == NORMAL):
            raise ValueError("the vocabulary joins words or lines, so segments don't encode independently")
        spec = own.normalizer_spec
        self.lead, self.squeeze, self.characters = spec.add_dummy_prefix, spec.remove_extra_whitespaces, CharacterMap(spec.precompiled_charsmap)
        # The merger gets normalised segments and must leave them as they are.
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=own.SerializeToString())
        shown = {CONTROL: lambda name: b"", UNKNOWN: lambda name: own.trainer_spec.unk_surface.encode(), BYTE: lambda name: bytes([int(name[1:-1], 16)]),
                 NORMAL: lambda name: name.replace(WORD_MARK, " ").encode()}
        surfaces = [shown[kind](name) for name, kind in zip(names, self.kinds)]
        self.shown = np.frombuffer(b"".join(surfaces), np.uint8)
        self.shown_ends = np.cumsum([0, *map(len, surfaces)])
        self.sizes = np.array([1 if kind == BYTE else len(name.encode()) for name, kind in zip(names, self.kinds)])
        self.forget()

    def forget(self) -> None:
        self.numbers, self.known, self.counts = Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, the byte of its text where each ends, and the number of ids of each text."""
        if len(self.numbers) > MEMORY or len(self.known) > 8 * MEMORY:
            self.forget()
        normalised = Normalised(texts, self.characters, self.lead, self.squeeze)
        met = len(self.numbers)
        numbers = []
        for text in normalised.texts():
            segments = SEGMENT.findall(text)
            numbers.append(np.fromiter(map(self.numbers.__getitem__, segments), np.int64, len(segments)))
        new = self.merger.encode(list(islice(self.numbers, met, None)), num_threads=1)
        self.counts = np.concatenate([self.counts, np.fromiter(map(len, new), np.int64, len(new))])
        self.known = np.concatenate([self.known, *(np.array(ids, np.int32) for ids in new)])
        starts, order = np.cumsum(self.counts) - self.counts, np.concatenate(numbers)
        ids = self.known[spread(starts[order], self.counts[order])]
        per_text = np.array([int(self.counts[part].sum()) for part in numbers], dtype=np.int64)
        return ids, normalised.token_ends(self.sizes[ids], per_text), per_text

    def decode(self, ids: np.ndarray, per_text: np.ndarray) -> list[str]:
        """The text of each list of ids. The word mark that encoding puts in front is taken off again."""
        starts, sizes = self.shown_ends[ids], np.diff(self.shown_ends)[ids]
        data, ends = self.shown[spread(starts, sizes)], np.concatenate([[0], np.cumsum(sizes)])
        out, row = [], 0
        for count in per_text.tolist():
            text = data[ends[row]:ends[row + count]].tobytes().decode(errors="each_byte_alone")
            if self.lead or self.squeeze:
                seen = np.flatnonzero(self.kinds[ids[row:row + count][:64]] != CONTROL)
                first = ids[row + seen[0]] if len(seen) else -1
                if first >= 0 and self.kinds[first] == NORMAL:
                    text = text.lstrip(" ") if self.squeeze else text.removeprefix(" ")
            out.append(text)
            row += count
        return out


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The worker's own vocabulary, kept between batches."""
    return Pieces(model)


def with_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", ends: str = "ends") -> DataFrame:
    """`docs` with the array<int> columns `ids`, the tokens of the whole text, and `ends`, the bytes where they end.

    A token stands for the bytes of the text from the end of the token before it (0 for the first) up to its own end,
    in UTF-8. Begin and end tokens are not added, and special strings in a text are ordinary characters. A null text
    counts as empty: no ids. Other columns and repeated rows pass unchanged; columns named like the new ones are replaced.
    """
    kept = [name for name in docs.columns if name not in (ids, ends)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A text's ids and ends take several times its own memory, so they leave the task a slice of texts at a time.
        for batch in batches:
            texts = batch.column(text).fill_null("")
            for row, end in slices(texts):
                tokens, upto, counts = pieces(model).encode(texts[row:end].to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                columns = [pa.ListArray.from_arrays(offsets, pa.array(part.astype(np.int32))) for part in (tokens, upto)]
                yield pa.RecordBatch.from_arrays([*batch.select(kept).slice(row, end - row).columns, *columns], [*kept, ids, ends])

    schema = StructType([docs.schema[name] for name in kept]).add(ids, ArrayType(IntegerType())).add(ends, ArrayType(IntegerType()))
    return docs.mapInArrow(encode, schema)


def with_text(docs: DataFrame, model: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """`docs` and the string column `out`: the text of the ids. Null ids give an empty text.

    Bytes that form no character become U+FFFD each, and control tokens give nothing.
    """
    def decode(lists: pa.Array) -> pa.Array:
        texts = []
        for row in range(0, len(lists), 500):
            part = lists[row:row + 500]
            texts += pieces(model).decode(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                                          part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        return pa.array(texts, pa.string())

    return docs.withColumn(out, F.arrow_udf(decode, "string")(F.col(ids)))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them, and the bytes covered."""
    model = read_model(name=MODEL_FILE)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    covered = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("bigint")
    coded = with_pieces(docs, model).select("doc_id", "ids", covered.alias("bytes_covered"))
    return with_text(coded, model).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "bytes_covered")
