"""Tables of vectors: which rows can be compared, and their components in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers.

    Spark orders NaN above infinity, so one comparison finds both.
    """
    plain = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(plain & (F.size(vector) > 0), F.lit(False))


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """The length that most vectors have (of equally common ones the largest), 0 without vectors."""
    lengths = vectors.groupBy(F.size(vector_col).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def components(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
