"""Exact ranks and running counts without a single-task window over the table.

A window with no partition (or one partition per class) sends a whole table,
or a whole class, to one task.  These helpers instead cut the sort key into
many fine buckets, count each bucket with a partial aggregate, take running
totals over the bucket counts (a table of at most ``2**bits`` rows per group),
and rank exactly only inside the few buckets where it matters.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import run_folder

HASH_BUCKET_BITS = 20
#: Enough buckets to leave few rows to rank where only one place in each group is looked for.
QUOTA_BUCKET_BITS = 14


def class_quotas(counts: dict, test_share: float) -> dict:
    """Training rows per class: floor shares of n_train, leftovers by largest remainder.

    n_test = ceil(share * n).  Leftover rows go one each to the classes with
    the largest remainders; ties go to the larger class, then the smaller label.
    """
    n = sum(counts.values())
    share = Fraction(str(test_share))
    n_test = -((-n * share.numerator) // share.denominator)
    n_train = n - n_test
    quotas = {c: (n_train * k) // n if n else 0 for c, k in counts.items()}
    remainders = {c: (n_train * k) % n if n else 0 for c, k in counts.items()}
    leftover = n_train - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-remainders[c], -counts[c], c))
    for c in order[:leftover]:
        quotas[c] += 1
    return quotas


def seeded_hash(seed: int, key_columns: list[str]) -> Column:
    """A 64-bit pseudo-random value that depends only on the seed and the key."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_columns])


def take_smallest_per_group(df: DataFrame, group: str, quotas: dict, hash_col: str,
                            tie_columns: list[str], flag: str) -> DataFrame:
    """Flag, in each group, the ``quotas[group]`` rows smallest by (hash, tie columns).

    Exact and skew-proof: rows are bucketed by the top bits of the hash, bucket
    counts are summed cumulatively, and only the one boundary bucket of each
    group is ranked row by row (about n / 2**14 rows). The last row taken then
    decides for all others by comparison, so the table itself is not moved.
    """
    bucket = F.shiftrightunsigned(F.col(hash_col), 64 - QUOTA_BUCKET_BITS)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = counts.withColumn("_through", F.sum("_n").over(running))
    spark = df.sparkSession
    quota_df = spark.createDataFrame([(k, int(v)) for k, v in quotas.items()],
                                     f"{group} {df.schema[group].dataType.simpleString()}, _quota bigint")
    # One row per class: a domain-sized broadcast.
    boundary = (cumulative.join(F.broadcast(quota_df), group)
                .where((F.col("_through") - F.col("_n") < F.col("_quota"))
                       & (F.col("_through") >= F.col("_quota")))
                .select(group, F.col("_bucket").alias("_cut"),
                        (F.col("_quota") - (F.col("_through") - F.col("_n"))).alias("_need")))
    cuts = {r[group]: (r["_cut"], r["_need"]) for r in boundary.collect()}

    def of_group(values: dict) -> Column:
        """The value of a row's group."""
        return F.coalesce(*[F.when(F.col(group) == F.lit(value), x) for value, x in values.items()], F.lit(None))

    if not cuts:
        return df.withColumn(flag, F.lit(False))
    on_edge = F.coalesce(F.col("_bucket") == of_group({v: F.lit(cut) for v, (cut, _) in cuts.items()}), F.lit(False))
    need = of_group({v: F.lit(n) for v, (_, n) in cuts.items()})
    order = [hash_col, *tie_columns]
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    edge = with_bucket.where(on_edge)
    around = edge.select(group, "_bucket", *order).withColumn("_place", place).where(F.col("_place").between(need, need + 1))
    last, after = ({r[group]: r for r in around.where(F.col("_place") == need + k).collect()} for k in (0, 1))
    if any(v in after and all(after[v][c] == row[c] for c in order) for v, row in last.items()):
        # Equal rows lie on both sides of a boundary, so only their places tell them apart.
        inner = F.coalesce(F.col("_bucket") < of_group({v: F.lit(cut) for v, (cut, _) in cuts.items()}), F.lit(False))
        plain = with_bucket.where(~on_edge).withColumn(flag, inner)
        return plain.unionByName(edge.withColumn(flag, place <= need)).drop("_bucket")
    position = F.struct(bucket.alias("_bucket"), *order)
    ends = {v: F.struct(F.lit(cuts[v][0]).cast("bigint").alias("_bucket"), *[F.lit(row[c]).cast(df.schema[c].dataType).alias(c) for c in order])
            for v, row in last.items()}
    return df.withColumn(flag, F.coalesce(position <= of_group(ends), F.lit(False)))


def places_in_groups(df: DataFrame, group: str, hash_col: str, tie_columns: list[str], out: str) -> DataFrame:
    """Add ``out``: each row's place in its group, from 0, in order of (hash, tie columns).

    Rows are bucketed by the top bits of the hash. Running totals over the bucket counts say how many rows lie before
    a bucket, and a window numbers those inside it, so no task holds a whole group.
    """
    keyed = df.withColumn("_bucket", F.shiftrightunsigned(F.col(hash_col), 64 - HASH_BUCKET_BITS))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(hash_col, *tie_columns))
    return keyed.join(before, [group, "_bucket"]).withColumn(out, F.col("_before") + inside - 1).drop("_bucket", "_before")


def in_ranges(counted: DataFrame, order: list[str], job: str) -> DataFrame:
    """Add ``part``: rows dealt into ranges of similar size along ``order``.

    Ranges depend on a sample, so they are written once and never drawn again.
    """
    folder = run_folder(counted.sparkSession, job)
    counted.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    return counted.sparkSession.read.parquet(folder)


def total_below(placed: DataFrame, keys: list[str], order: str, count: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``count`` over rows of the same ``keys`` that come before a row in ``order``.

    ``placed`` has the ``part`` that :func:`in_ranges` gives, and no two rows equal in keys and order. Running totals
    over the parts, then within each, spare any task a whole group.
    """
    first = Window.unboundedPreceding
    offset = F.sum("_part_total").over(Window.partitionBy(*keys).orderBy("part").rowsBetween(first, -1))
    offsets = placed.groupBy(*keys, "part").agg(F.sum(count).alias("_part_total")).select(
        *keys, "part", F.coalesce(offset, F.lit(0)).alias("_offset"))
    inside = F.sum(count).over(Window.partitionBy(*keys, "part").orderBy(order).rowsBetween(first, -1))
    return (placed.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(offsets, [*keys, "part"])
            .withColumn(out, F.col("_offset") + F.col("_inside")).drop("_offset", "_inside"))


def exact_roc_auc(scores: DataFrame, label: str, score: str) -> DataFrame:
    """Exact ROC AUC, ties counting half: sum(pos * (neg_below + neg / 2)) / (P * N).

    Rows are first collapsed to distinct scores, which are dealt into ranges of similar size,
    however closely they crowd.
    """
    per_score = scores.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    ranked = total_below(in_ranges(per_score, ["score"], "exact_roc_auc"), [], "score", "neg", "below")
    total = ranked.agg(F.sum(F.col("pos") * (F.col("below").cast("double") + F.col("neg") / 2.0)).alias("wins"),
                       F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return total.select(F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("wins") / (F.col("p").cast("double") * F.col("n")))
                        .alias("roc_auc"))


def exact_quantiles(df: DataFrame, columns: list[tuple[str, str]], probabilities: list[float],
                    by: str | None = None, sets: Column | None = None) -> DataFrame:
    """One row per column (and value of ``by``): column_name, q0, q1, ... for the probabilities.

    Quantiles are exact, linear between order statistics at (n - 1) p; nulls don't count, and a
    column without values has no row.  Rows are counted per value, and the values are dealt into
    ranges of similar size.  Running totals over the ranges, then within each, give the positions
    that every value covers, so no task holds more than one range.

    With ``sets``, an array column made from ``by``, rows count for each of those values instead of their own.
    """
    keys = ["column_name"] + ([by] if by else [])
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(c).cast("double").alias("value"))
                       for name, c in columns])
    counted = (df.select(*keys[1:], F.inline(values)).where(F.col("value").isNotNull())
               .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")))
    if sets is not None:
        counted = counted.withColumn(by, F.explode(sets)).groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    counted = in_ranges(counted, [*keys, "value"], "exact_quantiles")
    column = Window.partitionBy(*keys)
    parts = counted.groupBy(*keys, "part").agg(F.sum("n").alias("part_rows")).select(
        *keys, "part", F.sum("part_rows").over(column).alias("total"),
        (F.sum("part_rows").over(column.orderBy("part")) - F.col("part_rows")).alias("before"))
    through = F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value"))
    placed = (counted.withColumn("through", through).join(parts, [*keys, "part"])
              .withColumn("end", F.col("before") + F.col("through")).withColumn("start", F.col("end") - F.col("n")))

    def at(position):
        return F.max(F.when((F.col("start") <= position) & (position < F.col("end")), F.col("value")))

    places = [(F.col("total") - 1) * F.lit(float(p)) for p in probabilities]
    found = placed.groupBy(*keys).agg(*[c for i, place in enumerate(places) for c in (
        at(F.floor(place)).alias(f"low{i}"), at(F.ceil(place)).alias(f"high{i}"),
        F.max(place - F.floor(place)).alias(f"share{i}"))])
    return found.select(*keys, *[
        F.when(F.col(f"share{i}") == 0, F.col(f"low{i}"))
        .otherwise((1 - F.col(f"share{i}")) * F.col(f"low{i}") + F.col(f"share{i}") * F.col(f"high{i}")).alias(f"q{i}")
        for i in range(len(probabilities))])


def dense_ids(df: DataFrame, key: str, id_column: str = "id", start: int = 1,
              rows_per_bucket: int = 500_000, by: tuple[str, ...] = ()) -> DataFrame:
    """Number rows 1, 2, ... in order of a unique whole-number ``key``, without one big task.

    With ``by``, each combination of those columns, none of them null, is numbered on its own.

    Every ``rows_per_bucket`` successive key values form a bucket, which no more rows can share.
    Running totals over the bucket counts give each bucket's offset, and a window numbers the
    rows inside it.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col(key) / F.lit(rows_per_bucket)))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        *by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by, "_bucket").orderBy(key)
    return (keyed.join(offsets, [*by, "_bucket"])
            .withColumn(id_column, F.lit(start - 1).cast("bigint") + F.col("_offset") + F.row_number().over(within))
            .drop("_bucket", "_offset"))
