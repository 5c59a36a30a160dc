"""Embedding validation and NumPy kernels for batched similarity and distance computation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    lit,
    size,
    sqrt,
    transform,
)

from threshmill.functions.common import is_finite


def is_valid_embedding(embedding: Column, dimensions: int) -> Column:
    """Return whether an embedding has exactly `dimensions` finite values, not all zero."""
    min_value = array_min(embedding)
    max_value = array_max(embedding)
    # When the value is absent, array_contains returns null iff the array has a null element.
    no_nulls = array_contains(embedding, lit(float("inf")).cast("float")).isNotNull()
    all_finite = is_finite(min_value) & is_finite(max_value)
    return (
        (size(embedding) == dimensions)
        & no_nulls
        & all_finite
        & ((min_value != 0) | (max_value != 0))
    )


def to_unit_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of valid embeddings to a float64 matrix of L2-normalized rows."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return matrix / np.sqrt(rowwise_dot(matrix, matrix))[:, None]


def unit_vector(embedding: Column) -> Column:
    """L2-normalize a valid embedding in double precision."""
    return aggregate(
        embedding,
        lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda squared_norm: transform(embedding, lambda x: x / sqrt(squared_norm)),
    )


def rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike matmul, equal rows give bit-identical results."""
    return (a * b).sum(axis=1)


def squared_centroid_distances(
    centroids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from each unit vector to each centroid."""
    return 1 + rowwise_dot(centroids, centroids) - 2 * vectors @ centroids.T


def cosine_matrix(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities of unit vectors. Duplicate targets tie exactly."""
    target_bytes = (
        np.ascontiguousarray(targets + 0.0).view(f"V{targets[0].nbytes}").ravel()
    )
    _, first_indices, inverse = np.unique(
        target_bytes, return_index=True, return_inverse=True
    )
    scores = queries @ targets.T
    duplicates = np.flatnonzero(first_indices[inverse] != np.arange(len(targets)))
    scores[:, duplicates] = scores[:, first_indices[inverse[duplicates]]]
    return scores


def pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` finite scores.

    The selected scores are set to -inf in place. Ties are broken by lowest column index.
    """
    row_indices = np.arange(len(scores))
    rows, columns = [], []
    for _ in range(k):
        best_columns = scores.argmax(axis=1)
        finite_mask = np.isfinite(scores[row_indices, best_columns])
        rows.append(row_indices[finite_mask])
        columns.append(best_columns[finite_mask])
        scores[row_indices, best_columns] = -np.inf
    return np.concatenate(rows), np.concatenate(columns)
