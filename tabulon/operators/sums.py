"""Sums of numpy arrays over all rows of a table, with a bounded number of arrays on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabulon.functions.workers import ship_by_value

#: Tasks that add up the sums of all others.
ADDERS = 8


def summed(rows: DataFrame, term: Callable[[pa.RecordBatch], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Sum over all rows of term(some rows), a flat array of the same length each time; of an empty table 0.

    Each task sends one array. A few tasks add those up, so the driver gets no more than ADDERS.
    """
    def add(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for value in values:
            total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch([pa.array([total.astype(kind).tobytes()], pa.binary())], names=["total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(term(batch) for batch in batches if batch.num_rows)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(value.as_py(), kind) for batch in batches for value in batch.column(0))

    parts = rows.mapInArrow(first, "total binary").repartition(ADDERS).mapInArrow(second, "total binary").collect()
    return sum(np.frombuffer(part.total, kind) for part in parts)


ship_by_value(__name__)
