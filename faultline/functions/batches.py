"""Sums over all rows that NumPy computes batch by batch inside Spark's tasks.

Fits that repeat one aggregation with new coefficients would make Spark compile
new code in every step if the coefficients were written into column expressions.
Here they travel with a function over matrices instead, and each task returns a
single vector, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faultline.functions.text import quoted


def matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """The named columns of a batch as doubles; NULL is NaN."""
    if not columns:
        return np.zeros((batch.num_rows, 0))
    return np.column_stack([batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])


def row_sums(data: DataFrame, columns: Sequence[str], terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | float:
    """The sum of ``terms(rows)`` over matrices of all rows; 0 without rows."""
    columns = list(columns)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.asarray(terms(matrix(batch, columns)), float)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})

    return sum(np.frombuffer(r["total"]) for r in data.select(*map(quoted, columns)).mapInArrow(add, "total binary").collect())
