"""Groups documents whose sets of word shingles are nearly equal, exactly.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded number of shingles, H. All
possible shingles are dealt by hash into segments. With more than H segments, two such sets are equal in
at least one, so sets that share the hash of a whole segment are candidates. H depends on the sizes, so
there is a number of segments for each band of sizes, and a set also takes part in the next larger band.

Equal empty segments prove nothing. Each band has spare segments for them, as many as are cheapest. Sets
with more empty segments than that also use half as many, larger segments, of which one must be equal up
to one shingle; their hashes are those of each segment and of each segment without one of its shingles.

Equal sets are one class from the start. Of the classes that share a hash, one is the centre. Each class is
first compared with the centre that it shares most hashes with, which joins most groups. What is left are near
classes of different groups around one centre. A sketch of about one bit a shingle rules out most of them: each
shingle flips one bit, so two sketches differ in no more bits than the sets do in shingles. Only classes that the
sketches leave in doubt are compared exactly. Their differences to the centre settle all pairs, since two classes
differ where their differences do. Comparisons run in blocks, so no task holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.wordhash import SPACED, inside_texts, mix, windows, words
from tabulon.session import run_folder

#: Classes in a block of those that are compared with each other.
BLOCK = 512


class Band(NamedTuple):
    """Set sizes from low to high, and the segments for pairs whose larger set is among them."""
    low: int
    high: int
    segments: int   # whole segments must be equal; 0: not used
    spare: int      # empty segments that they allow for
    halves: int     # segments that may differ in one shingle


def plan_band(low: int, percent: int) -> Band:
    high = low * 100 // percent
    differ = 2 * high * (100 - percent) // (100 + percent)
    halves = (differ + 2) // 2
    best = (low + halves, 0, -1)  # everything by larger segments
    for spare in range(0, differ + 20):
        segments = differ + 1 + spare
        empty = segments * (1 - 1 / segments) ** low
        more = 1 - sum(math.exp(i * math.log(empty) - empty - math.lgamma(i + 1)) for i in range(spare + 1)) if empty > 0 else 0.0
        best = min(best, (segments + max(0.0, more) * (low + halves), segments, spare))
        if segments > best[0]:
            break
    return Band(low, high, best[1], best[2], halves)


@lru_cache(maxsize=8)
def bands(percent: int, largest: int) -> list[Band]:
    """Bands for all sizes up to `largest` and one more."""
    out = [plan_band(1, percent)]
    while out[-1].low <= largest:
        out.append(plan_band(out[-1].high + 1, percent))
    return out


class Sets(NamedTuple):
    """Shingle sets of some consecutive texts."""
    first: int
    bounds: np.ndarray    # where each text's shingles begin, and the end
    shingles: np.ndarray  # distinct and in order within a text
    ids: np.ndarray       # equal for equal sets; 0 for the empty set


def shingle_sets(texts: pa.Array, size: int) -> Iterator[Sets]:
    """The distinct runs of `size` words of each text; a shorter text has its whole sequence as one."""
    for part in words(texts, SPACED, fold_case=True):
        starts = np.flatnonzero(inside_texts(part.bounds, size))
        row = np.searchsorted(part.bounds, starts, side="right") - 1
        shingles = windows(part.hashes, size)[starts]
        lengths = np.diff(part.bounds)
        for short in range(1, size):
            texts_of = np.flatnonzero(lengths == short)
            if len(texts_of):
                row = np.concatenate([row, texts_of])
                shingles = np.concatenate([shingles, mix(windows(part.hashes, short)[part.bounds[texts_of]] + np.uint64(short))])
        order = np.lexsort((shingles, row))
        row, shingles = row[order], shingles[order]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])]) if len(row) else np.zeros(0, bool)
        row, shingles = row[new], shingles[new]
        bounds = np.searchsorted(row, np.arange(len(lengths) + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
        total = sums[bounds[1:]] - sums[bounds[:-1]]
        yield Sets(part.first, bounds, shingles, np.where(np.diff(bounds) > 0, mix(total + np.diff(bounds).astype(np.uint64)), np.uint64(0)))


def _segment_sums(shingles: np.ndarray, owner: np.ndarray, segments: np.ndarray, number: np.ndarray):
    """Segment of each shingle, numbered through all sets, with the hash and size of every segment.

    owner: the set of each shingle; segments: how many each set has; number: the band of each set.
    """
    starts = np.cumsum(segments) - segments
    spread = mix(shingles)
    at = starts[owner] + ((spread >> np.uint64(11)) % segments[owner].astype(np.uint64)).astype(np.int64)
    sums = np.zeros(int(segments.sum()), dtype=np.uint64)
    np.add.at(sums, at, spread)
    of = np.repeat(np.arange(len(segments)), segments)
    place = (np.arange(len(sums)) - starts[of]).astype(np.uint64) + (number[of].astype(np.uint64) << np.uint64(40))
    return at, sums, np.bincount(at, minlength=len(sums)), of, mix(place), spread


def signatures(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that each set shares with every set near it, and the number of the set in the slice."""
    sizes = np.diff(sets.bounds)
    plan = bands(percent, int(sizes.max(initial=1)))
    highs = np.array([band.high for band in plan])
    own = np.searchsorted(highs, sizes)
    out, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):  # the set's own band, and the next if a near set can be in it
        chosen = np.flatnonzero((sizes > 0) & ((step == 0) | (sizes * 100 // percent > highs[own])))
        number = own[chosen] + step
        column = lambda name: np.array([getattr(band, name) for band in plan], dtype=np.int64)[number]
        shingles = np.concatenate([np.zeros(0, np.uint64), *(sets.shingles[a:b] for a, b in zip(sets.bounds[chosen].tolist(), sets.bounds[chosen + 1].tolist()))])
        owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
        whole, spare = column("segments"), column("spare")
        used = whole > 0
        empty = np.full(len(chosen), 1)
        if used.any():
            rank = np.cumsum(used) - 1
            _, sums, count, of, place, _ = _segment_sums(shingles[used[owner]], rank[owner[used[owner]]], whole[used], number[used])
            full = count > 0
            out.append(mix(sums + place)[full])
            owners.append(chosen[used][of[full]])
            empty[used] = np.bincount(of[~full], minlength=int(used.sum()))
        more = empty > spare
        if more.any():
            rank = np.cumsum(more) - 1
            at, sums, _, of, place, spread = _segment_sums(shingles[more[owner]], rank[owner[more[owner]]], column("halves")[more], number[more])
            place = mix(place + np.uint64(1))
            out += [mix(sums + place), mix(sums[at] - spread + place[at])]
            owners += [chosen[more][of], chosen[more][of[at]]]
    return np.concatenate(out), np.concatenate(owners)


def sketches(sets: Sets) -> pa.ListArray:
    """Parity bits of each set, as 64-bit words: at least one bit a shingle, and a power of two of them."""
    sizes = np.diff(sets.bounds)
    widths = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(widths)])
    bit = mix(sets.shingles + np.uint64(2)) & np.repeat(widths * 64 - 1, sizes).astype(np.uint64)
    out = np.zeros(ends[-1], dtype=np.uint64)
    np.bitwise_xor.at(out, np.repeat(ends[:-1], sizes) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(out.view(np.int64)))


def fold(rows: np.ndarray, width: int) -> np.ndarray:
    """Sketches of the same sets with fewer words."""
    return np.bitwise_xor.reduce(rows.reshape(len(rows), -1, width), axis=1)


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in shingle_sets(batch.column(1), size):
                own = (batch.column(i).slice(sets.first, len(sets.ids)) for i in (0, 2))
                yield pa.record_batch([*own, pa.array(np.diff(sets.bounds), pa.int64()), pa.array(sets.ids.view(np.int64)), sketches(sets)],
                                      names=["key", "digest", "n", "id", "sketch"])
    return describe


def _sign(size: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met: set[int] = set()
            for sets in shingle_sets(batch.column(0), size):
                fresh = np.array([not (i in met or met.add(i)) for i in sets.ids.tolist()], dtype=bool)
                hashes, owner = signatures(sets, percent)
                keep = fresh[owner]
                order = np.argsort(owner[keep], kind="stable")  # neighbouring rows are alike and compress well
                # 48 bits: a chance match costs one comparison, and the rows take a fifth less room.
                yield pa.record_batch([pa.array((hashes[keep][order] >> np.uint64(16)).view(np.int64)), pa.array(sets.ids[owner[keep][order]].view(np.int64))],
                                      names=["hash", "id"])
    return sign


def _elements(size: int):
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in shingle_sets(batch.column(0), size):
                ids = pa.array(sets.ids.view(np.int64))
                right = pc.equal(ids, batch.column(1).slice(sets.first, len(ids)))
                rows = pa.record_batch([ids, pa.ListArray.from_arrays(pa.array(sets.bounds.astype(np.int32)), pa.array(sets.shingles.view(np.int64)))],
                                       names=["id", "shingles"])
                yield rows.filter(right)
    return elements


def _hopeful(percent: int):
    """Pairs of a class and its centre whose sketches don't rule out that they are near."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch["n"].to_numpy() + batch["centre_n"].to_numpy()
            apart = np.zeros(len(total), dtype=np.int64)
            for row, sides in enumerate(zip(batch["sketch"], batch["centre_sketch"])):
                one, other = (side.values.to_numpy().view(np.uint64)[None] for side in sides)
                width = min(one.shape[1], other.shape[1])
                apart[row] = np.bitwise_count(fold(one, width) ^ fold(other, width)).sum()
            yield batch.select(["id", "centre"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * total))
    return check


def _doubtful(percent: int):
    """Of a pair of blocks, the asking classes and those of other groups that their sketches may be near."""
    def find(table: pa.Table) -> pa.Table:
        n, group, asks = (table[name].to_numpy() for name in ("n", "group", "asks"))
        lists = table["sketch"].combine_chunks()
        widths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        data, starts = lists.flatten().to_numpy().view(np.uint64), np.cumsum(widths) - widths
        found = np.zeros(len(n), dtype=bool)
        for wide in np.unique(widths[asks]).tolist():
            for other in np.unique(widths[~asks]).tolist():
                left, right = np.flatnonzero(asks & (widths == wide)), np.flatnonzero(~asks & (widths == other))
                ones, others = (fold(data[starts[rows][:, None] + np.arange(width)], min(wide, other)) for rows, width in ((left, wide), (right, other)))
                for row, one in zip(left.tolist(), ones):
                    apart = np.bitwise_count(others ^ one).sum(axis=1, dtype=np.int64)
                    near = (group[right] != group[row]) & ((100 + percent) * apart <= (100 - percent) * (n[right] + n[row]))
                    found[right[near]] = True
                    found[row] |= near.any()
        return table.select(["centre", "id"]).filter(pa.array(found))
    return find


def _link_block(percent: int):
    """Links between the asking and the other classes of a pair of blocks, as one edge per class that has any."""
    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        n, size = table["n"].to_numpy(), table["size"].to_numpy()
        asks = table["asks"].to_numpy()
        lists = table["differ"].combine_chunks()
        row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
        values, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        place = np.zeros(len(ids), dtype=np.int64)
        place[left], place[right] = np.arange(len(left)), np.arange(len(right))
        common = np.zeros((len(left), len(right)), dtype=np.float32)
        both = (np.bincount(column[asks[row]], minlength=len(values)) > 0) & (np.bincount(column[~asks[row]], minlength=len(values)) > 0)
        number = np.cumsum(both) - 1
        for start in range(0, int(both.sum()), 4096):
            some = both[column] & (number[column] >= start) & (number[column] < start + 4096)
            parts = []
            for side, own in ((asks, left), (~asks, right)):
                at = some & side[row]
                matrix = np.zeros((len(own), 4096), dtype=np.float32)
                matrix[place[row[at]], number[column[at]] - start] = 1
                parts.append(matrix)
            common += parts[0] @ parts[1].T
        apart = size[left][:, None] + size[right] - 2 * common.astype(np.int64)
        total = n[left][:, None] + n[right]
        near = 100 * (total - apart) >= percent * (total + apart)
        label = np.arange(len(ids))  # least row that each row is linked to, directly or not
        while near.any():
            lower = np.minimum(label[left], np.where(near, label[right], len(ids)).min(axis=1))
            other = np.minimum(label[right], np.where(near, lower[:, None], len(ids)).min(axis=0))
            if (lower == label[left]).all() and (other == label[right]).all():
                break
            label[left], label[right] = lower, other
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})
    return link


def components(edges: DataFrame, folder: str) -> DataFrame:
    """id and `root`, equal for all ids that edges (a, b) connect; ids without an edge are left out.

    Each round joins every node to one of its neighbours, chosen by a hash that changes with the round, and
    continues with the edges between the joined nodes. What remains shrinks by a fixed share on average.
    """
    spark = edges.sparkSession
    edges.where("a != b").distinct().write.parquet(f"{folder}/edges0")
    roots, step = None, 0
    while not (edges := spark.read.parquet(f"{folder}/edges{step}")).isEmpty():
        order = lambda node: F.struct(F.xxhash64(node, F.lit(step)).alias("order"), F.col(node).alias("node"))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        (ends.groupBy("a").agg(F.min(order("b")).alias("best")).select(F.col("a").alias("node"), F.least("best", order("a"))["node"].alias("next"))
         .write.parquet(f"{folder}/next{step}"))
        after = spark.read.parquet(f"{folder}/next{step}")
        roots = after.select(F.col("node").alias("id"), F.col("next").alias("root")) if roots is None else (
            roots.join(after, roots["root"] == after["node"], "left").select("id", F.coalesce("next", "root").alias("root")))
        roots.write.parquet(f"{folder}/roots{step}")
        roots = spark.read.parquet(f"{folder}/roots{step}")
        a, b = after.select(F.col("node").alias("a"), F.col("next").alias("x")), after.select(F.col("node").alias("b"), F.col("next").alias("y"))
        step += 1
        edges.join(a, "a").join(b, "b").where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().write.parquet(f"{folder}/edges{step}")
    return roots if roots is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


class Grouped(NamedTuple):
    """sets: key, digest, n and id of every document; roots: id and root, equal for the classes of one group."""
    sets: DataFrame
    roots: DataFrame


def _identity(key: str) -> Column:
    """What tells documents apart and orders them: the key, nulls last, then a digest of the text."""
    return F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.col("digest").alias("digest"))


def grouped(docs: DataFrame, key: str, text: str, shingle: int, percent: int) -> Grouped:
    """The classes of equal sets of shingles, and the groups that links between them form."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    read = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
    kind = read.schema["key"].dataType.simpleString()

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = kept(read.mapInArrow(_describe(shingle), f"key {kind}, digest bigint, n bigint, id bigint, sketch array<bigint>"), "sets")
    classes = sets.where("n > 0").groupBy("id").agg(F.min(_identity("key")).alias("first"), F.max("n").alias("n"), F.any_value("sketch").alias("sketch"))

    hashes = read.select("text").mapInArrow(_sign(shingle, percent), "hash bigint, id bigint")
    pairs = kept(hashes.withColumn("centre", F.first("id").over(Window.partitionBy("hash").orderBy("id")))
                 .where("id != centre").groupBy("id", "centre").agg(F.count("*").alias("shared")), "pairs")

    def with_shingles(some: DataFrame, name: str) -> DataFrame:
        """Pairs of a class and its centre, with the shingles of both."""
        wanted = some.select(F.explode(F.array("id", "centre")).alias("id")).distinct().join(classes, "id").select("id", "first")
        same = read["key"].eqNullSafe(wanted["first.key"]) & (read["digest"] == wanted["first.digest"])
        shingles = kept(read.join(wanted, same).select("text", "id").mapInArrow(_elements(shingle), "id bigint, shingles array<bigint>"), name)
        return some.join(shingles, "id").join(shingles.select(F.col("id").alias("centre"), F.col("shingles").alias("others")), "centre")

    def dealt(members: DataFrame, asking: str, columns: list[str]) -> DataFrame:
        """Blocks of the asking members of each centre, each beside every block of all its members."""
        own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        side = lambda rows, asks: rows.withColumn("own", own).withColumn("other", other).select(
            "centre", F.col("own" if asks else "other").alias("row"), F.col("other" if asks else "own").alias("column"), *columns, F.lit(asks).alias("asks"))
        return side(members.where(asking), True).unionByName(side(members, False)).groupBy("centre", "row", "column")

    # Each class and its closest centre.
    edge = lambda rows: rows.select(F.col("id").alias("a"), F.col("centre").alias("b"))
    closest = pairs.groupBy("id").agg(F.max_by("centre", F.struct("shared", "centre")).alias("centre"))
    sketch = classes.select("id", "n", "sketch")
    hopeful = kept(closest.join(sketch, "id").join(sketch.toDF("centre", "centre_n", "centre_sketch"), "centre")
                   .mapInArrow(_hopeful(percent), "id bigint, centre bigint"), "hopeful")
    common = F.size(F.array_intersect("shingles", "others"))
    joined = kept(edge(with_shingles(hopeful, "closest_shingles").where(
        100 * common >= percent * (F.size("shingles") + F.size("others") - common))), "joined")
    groups = components(joined, f"{folder}/joined_groups")

    # Classes of different groups around one centre that may be near each other.
    around = (pairs.select("id", "centre").unionByName(pairs.select(F.col("centre").alias("id"), "centre").distinct())
              .join(groups, "id", "left").select("id", "centre", F.coalesce("root", "id").alias("group")))
    mixed = (around.groupBy("centre").agg(F.count("*").alias("members"), F.min("group").alias("least"), F.max("group").alias("most"),
                                          F.max(F.when(F.col("id") == F.col("centre"), F.col("group"))).alias("main"))
             .where("least != most").select("centre", "main", F.ceil(F.col("members") / BLOCK).alias("blocks")))
    doubtful = kept(dealt(around.join(mixed, "centre").join(sketch, "id"), "group != main", ["id", "n", "group", "sketch"])
                    .applyInArrow(_doubtful(percent), "centre bigint, id bigint").where("id != centre").distinct(), "doubtful")
    stars = kept(with_shingles(doubtful, "doubtful_shingles").select(
        "centre", "id", F.size("shingles").alias("n"), F.size("others").alias("centre_n"),
        F.concat(F.array_except("shingles", "others"), F.array_except("others", "shingles")).alias("differ"))
        .withColumn("size", F.size("differ"))
        .withColumn("linked", 100 * (F.col("n") + F.col("centre_n") - F.col("size")) >= percent * (F.col("n") + F.col("centre_n") + F.col("size"))), "stars")

    # Classes linked to the centre are one group already; the others are compared with all classes of the star.
    unlinked = (stars.groupBy("centre").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("unlinked"))
                .where("unlinked > 0 and members > 1").select("centre", F.ceil(F.col("members") / BLOCK).alias("blocks")))
    found = dealt(stars.join(unlinked, "centre"), "not linked", ["id", "n", "size", "differ"]).applyInArrow(_link_block(percent), "a bigint, b bigint")
    roots = components(joined.unionByName(edge(stars.where("linked"))).unionByName(found), folder)

    return Grouped(sets, classes.join(roots, "id", "left").select("id", F.col("first.key").alias("first"), F.coalesce("root", "id").alias("root")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `key`, n_shingles and component_id, the smallest key of its group.

    Documents are linked if 100 * (common shingles) >= percent * (all shingles of both); a group is what links
    connect. Shingles are runs of `shingle` words, A-Z read as a-z. Texts without words, and null, are linked with
    nothing. Repeated rows are equal documents. Documents with a null key take part like others; component_id is null
    only if no document of the group has a key. Equal sets are recognised by 64-bit hashes.
    """
    sets, roots = grouped(docs, key, text, shingle, percent)
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    by_class = roots.join(smallest, "root").select("id", "component_id")
    return sets.join(by_class, "id", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group of near duplicates: that of the smallest key, nulls last.

    Of rows that repeat a key and text one stays. All rows without words stay.
    """
    sets, roots = grouped(docs, key, text, shingle, percent)
    rows = sets.where("n > 0").join(roots, "id").groupBy("root", _identity("key").alias("one")).agg(F.count("*").alias("copies"))
    chosen = rows.groupBy("root").agg(F.min(F.struct("one", "copies")).alias("best")).select("best.one.key", "best.one.digest", "best.copies")
    wordless = sets.where("n = 0").select("key", "digest").distinct().withColumn("copies", F.lit(1).cast("bigint"))
    folder = run_folder(docs.sparkSession, "without_near_duplicates")
    chosen.unionByName(wordless).write.parquet(folder)
    stay = docs.sparkSession.read.parquet(folder)

    def of(some: DataFrame) -> DataFrame:
        return docs.join(some, docs[key].eqNullSafe(some["key"]) & (F.xxhash64(docs[text]) == some["digest"]), "left_semi")

    repeated = stay.where("copies > 1")
    if repeated.isEmpty():
        return of(stay)
    return of(stay.where("copies = 1")).unionByName(of(repeated).dropDuplicates([key, text]))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their runs of three words."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), shingle=3, percent=90)
