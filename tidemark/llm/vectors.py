"""Embedding columns as numpy matrices, and which rows of a table hold a usable vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that has entries, none of them null, NaN or infinite."""
    values = vector.cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(values) > 0), F.lit(False))


def fixed_point(vector: Column, scale: int) -> Column:
    """Entries rounded down to multiples of 1/``scale`` and given as whole numbers, so that sums are exact in any order."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))


def same_length(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has the most frequent length; of equally frequent ones, the smallest."""
    sizes = vectors.groupBy(F.size(vector_col).alias("entries")).count()
    usual = sizes.orderBy(F.desc("count"), "entries").first()
    return vectors.where(F.size(vector_col) == (usual.entries if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1 if len(flat) else 0)
