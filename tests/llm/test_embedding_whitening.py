"""Eigenvectors against numpy's own, and whitened rows against a plain version."""

import math
import os

import numpy as np
import pytest

from tabulon.llm import embedding_whitening as ew


@pytest.mark.parametrize("values", [np.arange(1.0, 31), np.geomspace(1e-9, 1e6, 40), np.repeat([1.0, 5.0, 9.0], 6), np.array([3.0, 2.0]), np.array([7.0]),
                                    np.array([0.0, 0.0, 4.0, 0.0]), np.zeros(5), np.array([*[1.0] * 20, 1.0001, 1.0002, 1.0003, 1.0004])])
def test_top_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = ew.top_eigenvectors(matrix, 4)
    expected = np.sort(values[values > 0])[::-1][:4]
    assert found == pytest.approx(expected, rel=1e-12, abs=1e-13 * values.max(initial=0))
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-12 * values.max()
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12


def test_inertia_counts_every_eigenvalue():
    matrix = np.random.default_rng(2).standard_normal((25, 25))
    matrix += matrix.T
    values, inertia = np.linalg.eigvalsh(matrix), ew.Inertia(matrix)
    for low, high in zip(values, values[1:]):
        assert inertia.above((low + high) / 2) == (values > low).sum() - (0 if low < high else 1)


def plain_version(vectors):
    """deviation and, for up to 4 components, whitened values and explained shares of each usable row."""
    x = {key: np.array([math.floor(float(c) * 256) for c in v]) for key, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)}
    distinct = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:4]
    return n, {key: (sum(int(n * a - s) ** 2 for a, s in zip(v.tolist(), sums.tolist())), (v - sums / n) @ components[:, order] / np.sqrt(values[order]))
               for key, v in x.items()}, values[order] / values.sum()


def check(rows, vectors):
    n, expected, explained = plain_version(vectors)
    assert len(rows) == 4 * len(expected)
    sign = {}
    for row in sorted(rows, key=lambda row: (row.vec_id, row.component)):
        deviation, whitened = expected[row.vec_id]
        value = whitened[row.component - 1]
        if abs(value) > 1e-3:
            assert sign.setdefault(row.component, np.sign(value * row.whitened)) == np.sign(value * row.whitened)
        assert (row.n, row.deviation) == (n, deviation) and abs(row.whitened) == pytest.approx(abs(value), rel=1e-7, abs=1e-8)
        assert row.explained == pytest.approx(explained[row.component - 1], rel=1e-9) and row.identity_error < 1e-9


def test_query_equals_a_plain_version(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    vectors = [(row.vec_id, row.embedding) for row in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    check(ew.whitened_embeddings(spark, base).collect(), vectors)


def test_odd_vectors(spark, scratch):
    """Null, empty, infinite, short and repeated vectors, and a number of rows too small for four components."""
    rng = np.random.default_rng(5)
    usual = [(i, rng.normal(size=6).tolist()) for i in range(40)]
    odd = [(100, None), (101, []), (102, [1.0, None, 0.0]), (103, [math.nan] * 6), (104, [math.inf, 0.0])]
    table = [(key, v, "x") for key, v in usual + odd + [(i + 50, usual[0][1]) for i in range(30)]]
    spark.createDataFrame(table, "vec_id long, embedding array<double>, whitened string").write.parquet(f"{scratch}/embeddings.parquet")
    check(ew.whitened_embeddings(spark, scratch).collect(), [row[:2] for row in table])
    short = spark.createDataFrame([*table, (200, [1.0, 2.0], "x")], "vec_id long, embedding array<double>, whitened string")
    assert ew.with_whitened(short)[0].count() == 70
    assert ew.with_whitened(short.where("vec_id < 2"))[1].basis.shape == (6, 1)
    assert ew.with_whitened(short.where("vec_id = 0"))[0].first().whitened == []
    assert ew.with_whitened(short.limit(0))[0].count() == ew.with_whitened(short.where("vec_id = 101"))[0].count() == 0


def test_deviations_beyond_64_bits_are_exact(spark):
    table = spark.createDataFrame([(1, [3e9, 0.0]), (2, [-3e9, 1.0]), (3, [1.0, 5.0])], "vec_id long, embedding array<double>")
    _, expected, _ = plain_version([(row.vec_id, row.embedding) for row in table.collect()])
    assert {row.vec_id: int(row.deviation) for row in ew.with_whitened(table)[0].collect()} == {key: value for key, (value, _) in expected.items()}
