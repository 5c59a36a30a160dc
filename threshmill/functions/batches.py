"""Helpers for kernels that operate on Arrow batches."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def slice_batches(batches: Iterable[Batch], n_bytes: int = 1 << 21) -> Iterator[Batch]:
    """Split batches into slices of about `n_bytes` to bound memory usage.

    A kernel needs many times its input size in memory. Sizes are estimated per row, so a run
    of long texts among short ones is also split.
    """
    for batch in batches:
        offsets = np.append(0, np.cumsum(_estimate_row_bytes(batch)))
        start = 0
        while start < len(batch):
            end = max(
                start + 1, offsets.searchsorted(offsets[start] + n_bytes, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def lowercase_texts(texts: pa.Array) -> list[str]:
    """Lowercase texts with full Unicode case mapping, which Arrow lacks. Nulls become empty."""
    return [
        text.lower() if text else "" for text in texts.to_numpy(zero_copy_only=False)
    ]


def _estimate_row_bytes(batch: pa.Array | pa.RecordBatch) -> np.ndarray:
    """Estimate row sizes by apportioning the batch's bytes according to string and list lengths."""
    if isinstance(batch, pa.RecordBatch):
        return sum(map(_estimate_row_bytes, batch.columns), np.zeros(len(batch)))
    weights = np.ones(len(batch))
    if batch.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        weights += pc.binary_length(batch).fill_null(0).to_numpy()
    elif pa.types.is_list(batch.type) or pa.types.is_large_list(batch.type):
        weights += pc.list_value_length(batch).fill_null(0).to_numpy()
    return weights * (batch.nbytes / max(1, weights.sum()))
