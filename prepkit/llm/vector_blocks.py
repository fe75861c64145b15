"""Vectors as whole numbers, for operators that need the same exact result on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector array<double>) of rows whose embedding is neither null nor holds a null, NaN or infinite value."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    return rows.filter("vector IS NOT NULL AND NOT exists(vector, v -> v IS NULL OR isnan(v) OR abs(v) = double('infinity'))")


def largest_component(vector: Column) -> Column:
    """Largest absolute value in a column of vectors; an aggregate."""
    return F.max(F.greatest(F.array_max(vector), -F.array_min(vector)))


def floored(column: pa.Array | pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Matrix of floor(scale * component), one row for each vector; shorter vectors end in zeros."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(rows), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.floor(scale * rows.flatten().to_numpy(zero_copy_only=False))
    return matrix
