"""Embedding columns as numbers that tasks can compute with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def width_of(rows: DataFrame, vector_col: str = "embedding") -> int:
    """The largest number of components; shorter vectors count as padded with zeros."""
    return max(rows.agg(F.max(F.size(vector_col))).first()[0] or 0, 0)


def finite(vector_col: str = "embedding"):
    """True for vectors that are not null and have neither null nor non-finite components."""
    values = F.col(vector_col)
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return values.isNotNull() & ~F.coalesce(bad, F.lit(True))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column without nulls as float64 rows."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths), np.concatenate([np.arange(n) for n in lengths] or [[]]).astype(int)] = values
    return out


def packed_rows(rows: np.ndarray) -> pa.Array:
    """Each row's float64 values as a binary value."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(rows)], pa.binary())


def unpacked(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, width)
