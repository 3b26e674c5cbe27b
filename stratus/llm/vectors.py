"""Helpers for columns of vectors, shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """True if ``vector`` is there and none of its components is null, NaN or infinite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """The lists of ``column`` as rows of a matrix; lists shorter than ``width`` end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
