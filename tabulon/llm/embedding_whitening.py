"""Whitens embeddings along their strongest principal components.

Vectors are put on a grid of whole numbers, so equal vectors are found exactly and each counts once. Their covariance
matrix is summed on Spark; it has the size of a vector squared, whatever the number of rows, and its eigenvectors are
found on the driver.

The eigenvectors of an interval of eigenvalues come from a contour integral around it: the sum of a few solved systems
with complex shifts projects random vectors onto the space that the wanted eigenvectors span, and a Rayleigh-Ritz step
takes them out of it. How many eigenvalues lie above a bound is known exactly from the inertia of the shifted matrix,
which shows where to put the interval and proves that none was missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import run_folder

#: Steps of the grid in one unit of an embedding, and components that are found.
STEPS, COMPONENTS = 256, 4
#: Eigenvalues below this share of all variance count as zero.
FLAT = 1e-12
#: Points on half the contour, as nodes and weights on [-1, 1].
NODES, WEIGHTS = np.polynomial.legendre.leggauss(8)
#: Tasks that add up the sums of all others.
ADDERS = 16


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above any bound.

    Reflections turn the matrix into one with three diagonals and the same eigenvalues. The pivots of that matrix
    less the bound have the signs of its eigenvalues less the bound.
    """

    def __init__(self, matrix: np.ndarray):
        a = matrix.astype(float)
        for i in range(len(a) - 2):
            v = a[i + 1:, i].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            length = np.linalg.norm(v)
            if length:
                v /= length
                a[i + 1:] -= 2 * np.outer(v, v @ a[i + 1:])
                a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ v, v)
        self.diagonal, self.beside = np.diag(a).tolist(), np.square([0.0, *np.diag(a, 1)]).tolist()
        self.top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger

    def above(self, bound: float) -> int:
        count, pivot = 0, 1.0
        for value, square in zip(self.diagonal, self.beside):
            pivot = value - bound - square / pivot or -1e-300
            count += pivot > 0
        return count

    def gap_below(self, number: int) -> float:
        """A bound with at least `number` eigenvalues above it, halfway down to the next one if that is clearly smaller."""
        edges = []
        for wanted in (number, number + 1):
            low, high = -self.top, self.top
            while high - low > 1e-10 * self.top:
                middle = (low + high) / 2
                low, high = (middle, high) if self.above(middle) >= wanted else (low, middle)
            edges.append(low)
        return sum(edges) / 2 if edges[0] - edges[1] > 1e-9 * self.top else edges[0] - 1e-9 * self.top


def top_eigenvectors(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues that aren't zero, `number` of them at most, and their unit vectors as columns."""
    inertia = Inertia(matrix)
    number = min(number, inertia.above(FLAT * np.trace(matrix)))
    if not number:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, high = inertia.gap_below(number), inertia.top * 1.01
    inside = inertia.above(low)
    centre, radius = (low + high) / 2, (high - low) / 2
    arc = radius * np.exp(-0.5j * np.pi * (NODES - 1))
    space = np.random.default_rng(0).standard_normal((len(matrix), min(len(matrix), 2 * inside + 4)))
    for _ in range(60):
        projected = sum(weight / 2 * (z * np.linalg.solve((centre + z) * np.eye(len(matrix)) - matrix, space)).real for z, weight in zip(arc, WEIGHTS))
        basis = np.linalg.qr(projected)[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turn
        error = np.linalg.norm(matrix @ space[:, -inside:] - space[:, -inside:] * values[-inside:], axis=0).max()
        if error < 1e-13 * inertia.top and (values > low).sum() == inside:
            return values[::-1][:number], space[:, ::-1][:, :number]
    raise ArithmeticError(f"{inside} eigenvalues lie above {low}, but only {(values > low).sum()} were found with an error of {error}")


class Whitening(NamedTuple):
    """What the distinct vectors say: their number, sums and components. `basis` whitens a vector less the mean."""
    n: int
    sums: np.ndarray
    basis: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vector: Column) -> Column:
    """Whole grid steps of each entry; null for a vector that is null or has an entry that is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("bigint")))


def matrix_of(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, term, kind: type) -> np.ndarray:
    """Sum over all vectors of term(matrix of some vectors), an array of the same shape each time.

    Each task sends one array. A few tasks add those up, so the driver gets a bounded number of them.
    """
    def add(batches: Iterator[pa.RecordBatch], read) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in read(batch.column(0)):
                total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(batches, lambda column: [term(matrix_of(column[row:row + 4096])) for row in range(0, len(column), 4096)])

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(batches, lambda column: [np.frombuffer(value.as_py(), kind) for value in column])

    rows = vectors.mapInArrow(first, "total binary").repartition(ADDERS).mapInArrow(second, "total binary").collect()
    return sum(np.frombuffer(row.total, kind) for row in rows)


def fit(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct grid vectors of the commonest length; None if there is no vector with entries."""
    spark = rows.sparkSession
    folder = run_folder(spark, "embedding_whitening")
    rows.select(on_grid(F.col(vector)).alias("x")).where("size(x) > 0").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return None
    size, n = lengths
    distinct = distinct.where(F.size("x") == size)
    sums = summed(distinct, lambda x: x.sum(axis=0), np.int64)
    mean = sums / n

    def spread_of(basis: np.ndarray) -> np.ndarray:
        """Covariance of the vectors less their mean, seen along the basis."""
        def term(x: np.ndarray) -> np.ndarray:
            centred = (x - mean) @ basis
            return (centred.T @ centred).ravel()
        return summed(distinct, term, np.float64).reshape(basis.shape[1], -1) / n

    covariance = spread_of(np.eye(size))
    values, vectors = top_eigenvectors((covariance + covariance.T) / 2, components)
    basis = vectors / np.sqrt(values)
    error = float(np.abs(spread_of(basis) - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(n, sums, basis, values / max(np.trace(covariance), 1e-300), error)


def with_whitened(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """`rows` with `whitened`, an array<double>, and `deviation`, and the whitening itself.

    whitened holds the vector less the mean along each component, over the component's standard deviation. deviation is
    the sum over all entries of (n x - sum of x) squared, exact, as decimal(38,0). Rows without a usable vector are left
    out: a null or empty one, one with an entry that is null or not finite, or one of another length than most. Repeated
    vectors are whitened alike and weigh once. There are fewer components where the vectors vary in fewer directions.
    """
    fitted = fit(rows, vector, components)
    size = len(fitted.sums) if fitted else -1
    usable = rows.withColumn("_grid", on_grid(F.col(vector))).where(F.size("_grid") == size)

    def whiten(vectors: pa.Array) -> pa.Array:
        x = matrix_of(vectors)
        largest = fitted.n * float(np.abs(x).max(initial=0)) + float(np.abs(fitted.sums).max())
        exact = x if largest * largest * size < 2 ** 62 else x.astype(object)  # Python's own numbers where 64 bits are too few
        deviation = ((fitted.n * exact - fitted.sums) ** 2).sum(axis=1)
        along = (x - fitted.sums / fitted.n) @ fitted.basis
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * along.shape[1])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(along.ravel())),
                                           pa.array(map(Decimal, deviation.tolist()), pa.decimal128(38, 0))], ["whitened", "deviation"])

    out = usable.withColumn("_out", F.arrow_udf(whiten, "struct<whitened:array<double>,deviation:decimal(38,0)>")(F.col("_grid")))
    return out.withColumns({"whitened": F.col("_out.whitened"), "deviation": F.col("_out.deviation")}).drop("_grid", "_out"), fitted


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the strongest components, one row for each component.

    A deviation beyond 64 bits is null.
    """
    rows, fitted = with_whitened(spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding"))
    explained = F.array(*map(F.lit, fitted.explained.tolist() if fitted else [])).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("bigint").alias("n"),
        F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"))
