"""Vectors that a numeric operator can use, as dense matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, vector_col: str, columns: dict[str, str]) -> tuple[DataFrame, int]:
    """Rows whose vector ``v`` is complete and finite, and the length that all of them have.

    ``columns`` maps the names of further columns of the result to those of
    ``vectors``.  Null vectors, vectors with null or non-finite components and
    vectors of another length than most (of equally common ones, the longest)
    are left out.  Without any usable vector the length is 0.
    """
    rows = vectors.select(*(F.col(c).alias(name) for name, c in columns.items()),
                          F.col(vector_col).cast("array<double>").alias("v"))
    whole = rows.filter(F.coalesce(F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False)))
    size = F.size("v").alias("size")
    common = whole.groupBy(size).count().filter("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    length = common["size"] if common else 0
    return whole.filter(F.size("v") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow column, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), length)


def floored(values: np.ndarray, scale: float, largest: int) -> np.ndarray:
    """``floor(scale * values)`` as integers; raises where one is not below ``largest`` in size."""
    scaled = np.floor(values * scale)
    if scaled.size and np.abs(scaled).max() >= largest:
        raise ValueError(f"a vector component is too large: its size must stay below {largest / scale:g}")
    return scaled.astype(np.int64)
