"""Class-weighted logistic regression by Newton's method: few passes over the rows, each a sum over all tasks.

A row is given by its numbers and by one slot for each category. The wide one-hot matrix is never made: its products are
sums by slot and by pair of slots. Rows are packed into blocks once, so a pass hands few large values to Python. The
second derivatives have the size of the number of features squared, and are solved for on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tabulon.functions.workers import ship_by_value
from tabulon.operators.sums import summed

#: Types of numbers, slots, label and weight in a block of rows.
KINDS = (np.float64, np.int32, np.float64, np.float64)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch of rows (numbers, slots, label, weight), with the bytes of each column; a null slot is no slot."""
    for batch in batches:
        if batch.num_rows:
            columns = [batch.column(0).flatten(), batch.column(1).flatten().fill_null(np.iinfo(np.int32).max), batch.column(2), batch.column(3)]
            values = [column.to_numpy(zero_copy_only=False).astype(kind).tobytes() for column, kind in zip(columns, KINDS)]
            yield pa.record_batch([pa.array([value], pa.binary()) for value in values], names=["numbers", "slots", "label", "weight"])


def derivatives(beta: np.ndarray, sizes: list[int]) -> Callable[[pa.RecordBatch], np.ndarray]:
    """For some packed blocks of rows: weighted loss, then its first and second derivatives.

    `sizes` holds the number of slots of each category; a slot beyond them is no slot. The intercept comes last in beta.
    """
    width, n_numbers = len(beta), len(beta) - 1 - sum(sizes)
    plain = np.append(np.arange(n_numbers), width - 1)
    starts = n_numbers + np.cumsum([0, *sizes])[:-1]

    def block(numbers: np.ndarray, slots: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
        n = len(label)
        # Numbers and the intercept by column, and each category's slots, where those beyond it share one more.
        x = np.vstack([numbers.reshape(n, -1).T, np.ones(n)])
        places = [np.minimum(own, size).astype(np.int64) for own, size in zip(slots.reshape(n, -1).T, sizes)]
        z = beta[plain] @ x
        for own, start, size in zip(places, starts, sizes):
            z += np.append(beta[start:start + size], 0.0)[own]
        chance = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
        error, bend = weight * (chance - label), weight * chance * (1 - chance)
        slope, curve = np.zeros(width), np.zeros((width, width))
        bent = x * bend
        slope[plain], curve[np.ix_(plain, plain)] = x @ error, bent @ x.T
        for i, (own, start, size) in enumerate(zip(places, starts, sizes)):
            here = slice(start, start + size)
            slope[here] = np.bincount(own, error, size + 1)[:size]
            for k, values in zip(plain, bent):
                curve[k, here] = curve[here, k] = np.bincount(own, values, size + 1)[:size]
            curve[here, here] = np.diag(curve[here, -1])
            for other, begin, count in zip(places[i + 1:], starts[i + 1:], sizes[i + 1:]):
                there = slice(begin, begin + count)
                both = np.bincount(own * (count + 1) + other, bend, (size + 1) * (count + 1)).reshape(size + 1, -1)[:size, :count]
                curve[here, there], curve[there, here] = both, both.T
        return np.concatenate([[weight @ (np.logaddexp(0, z) - label * z)], slope, curve.ravel()])

    def term(batch: pa.RecordBatch) -> np.ndarray:
        return sum(block(*(np.frombuffer(column[i].as_buffer(), kind) for column, kind in zip(batch.columns, KINDS)))
                   for i in range(batch.num_rows))

    return term


def fit(rows: DataFrame, n_numbers: int, sizes: list[int], c_value: float = 1.0, tolerance: float = 1e-9,
        max_passes: int = 100, start: np.ndarray | None = None) -> tuple[np.ndarray, float, int]:
    """Coefficients, intercept and passes that minimise |b|^2 / 2 + C * sum of weight * log loss.

    `rows` has the columns numbers, slots, label and weight, in this order. The intercept isn't penalised. It ends when
    no derivative exceeds `tolerance` times the loss, and halves a step that raised the loss. `start` is where it
    begins, the intercept last: near the minimum, few passes are left.
    """
    width = n_numbers + sum(sizes) + 1
    penalty = np.append(np.ones(width - 1), 0.0)
    beta, step, best = np.zeros(width), np.zeros(width) if start is None else start, np.inf
    # Every pass reads the blocks, so they are kept, in the partitions of the input.
    blocks = rows.mapInArrow(packed, "numbers binary, slots binary, label binary, weight binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for passes in range(1, max_passes + 1):
            total = c_value * summed(blocks, derivatives(beta + step, sizes)) + np.zeros(1 + width + width * width)
            loss = total[0] + 0.5 * penalty @ (beta + step) ** 2
            if loss > best + 1e-10 * abs(best):
                step = step / 2
                continue
            beta, best = beta + step, loss
            slope = total[1:width + 1] + penalty * beta
            if np.abs(slope).max() <= tolerance * max(1.0, best):
                return beta[:-1], float(beta[-1]), passes
            step = -np.linalg.lstsq(total[width + 1:].reshape(width, width) + np.diag(penalty), slope, rcond=None)[0]
    finally:
        blocks.unpersist()
    raise ArithmeticError(f"the fit has not converged after {max_passes} passes")


ship_by_value(__name__)
