"""Helpers for vector columns, both as Spark expressions and as Arrow arrays inside a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Check whether a vector is non-null and all its components are finite. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)`` as a long. Return null if the vector fails ``is_finite``."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones. The input must not contain nulls."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), dimensions), values.dtype)
    matrix[np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]] = (
        values
    )
    return matrix
