"""Embedding vectors as whole numbers, so that sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Components beyond this count as this, so that inner products of some thousand dimensions stay within 64 bits.
LARGEST = 1 << 25


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and every entry is a finite number."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def whole_numbers(vector: Column) -> Column:
    """``floor(256 c)`` of every entry, taken as a double."""
    limited = lambda c: F.least(F.greatest(c.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
    return F.transform(vector, lambda c: F.floor(limited(c)).cast("int"))


def with_whole_vectors(vectors: DataFrame, vec_col: str = "embedding") -> tuple[DataFrame, int]:
    """The rows with a usable vector, its whole numbers as ``x``, and the number of dimensions.

    A vector that is shorter than the longest one counts as ending in zeros.
    """
    rows = vectors.where(is_usable(F.col(vec_col)))
    dims = rows.agg(F.max(F.size(vec_col))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0), F.lit(dims) - F.size(vec_col))
    return rows.withColumn("x", F.concat(whole_numbers(F.col(vec_col)), zeros)), dims


def as_matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """One row of 64-bit whole numbers for each vector of an Arrow column of equally long lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), dims)
