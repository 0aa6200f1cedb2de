"""Helpers for validating, converting and normalizing embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketrail.llm.arrays import RaggedArray


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or all zeros, or that has a null or non-finite component."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padding shorter ones."""
    rows = RaggedArray.of_lists(vectors)
    matrix = np.zeros((len(rows), width or rows.lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix


def norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    matrix = rescale_rows(matrix)
    return matrix / norms(matrix)[:, None]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which prevents overflow when squaring without losing precision."""
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
