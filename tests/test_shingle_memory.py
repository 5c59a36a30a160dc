"""Shingling processes one small slice of a batch at a time and returns only required columns."""

import pyarrow as pa
import pytest

from tests.support import create_docs_df, assert_same_rows
from threshmill.functions.batches import slice_batches
from threshmill.operators.near_copies.similarity import (
    Similarity,
    minhash_signatures,
    shingle_sets_with_bands,
)


@pytest.mark.parametrize(
    "long, short", [("x" * 8000, "x"), ([1] * 1000, [1])], ids=["str", "list"]
)
def test_slice_size_is_bounded_for_consecutive_long_rows(long, short):
    values = pa.array([long] * 50 + [short, None] * 2500)
    for batch in (values, pa.record_batch({"id": range(len(values)), "value": values})):
        slices = list(slice_batches([batch, batch[:0]], 20_000))
        assert sum((chunk.to_pylist() for chunk in slices), []) == batch.to_pylist()
        assert max(chunk.nbytes for chunk in slices) < 5 * 20_000


def test_minhash_signatures_match_shingle_set_band_keys(spark):
    docs = create_docs_df(spark, [None, "too short", "a b c d e", "A b c d e f g"])
    expected = shingle_sets_with_bands(docs, Similarity()).drop("shingles")
    assert_same_rows(minhash_signatures(docs, Similarity()), expected)
