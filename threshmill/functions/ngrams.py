"""Word n-gram hashes and MinHash band keys, vectorized over Arrow batches.

Spark interprets array lambdas element by element, so equivalent built-in expressions are
several times slower.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from threshmill.functions.batches import slice_batches, lowercase_texts

# Any odd number is a valid base for a polynomial hash modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
# Shingling needs many times its input size in memory, so results are emitted one slice at a time.
_BYTES_PER_SLICE = 1 << 19


class HashedWords:
    """Rolling hashes over the lowercased words of a batch of texts.

    Words are indexed consecutively across the batch. ``row`` maps each word to its text, and
    ``first_word`` maps each text to the index of its first word.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(
            pa.array(lowercase_texts(texts), pa.large_string())
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        self.row = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.first_word = np.searchsorted(self.row, np.arange(len(texts)))

        words = tokens.flatten().filter(is_word).dictionary_encode()
        unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, unique_words)), "<u8"
        )
        hashes = digests.reshape(-1, 2).T.take(words.indices.to_numpy(), axis=1)
        self._sums = np.zeros((2, len(words) + 1), np.uint64)
        np.cumsum(
            hashes * _powers(_HASH_BASE, len(words)), axis=1, out=self._sums[:, 1:]
        )
        self._rewind = _powers(pow(_HASH_BASE, -1, 1 << 64), len(words))

    def position(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return word_indices - self.first_word[self.row[word_indices]]

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start indices of the n-grams that do not cross a text boundary."""
        end_rows = self.row[n - 1 :]
        return np.flatnonzero(self.row[: len(end_rows)] == end_rows)

    def hash(
        self, starts: np.ndarray, length: int | np.ndarray, lane: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each word span. Lanes 0 and 1 are independent hash functions."""
        prefix_sums = self._sums[lane]
        return (
            (prefix_sums[starts + length] - prefix_sums[starts]) * self._rewind[starts]
        ).view(np.int64)

    def lowest_phrases(self, n: int, k: int) -> np.ndarray:
        """Return the minimum k-gram hash (the minimizer) in each sliding window of `n` words."""
        minima = self.hash(np.arange(len(self.row) - k + 1), k)
        window_size = 1
        while step := min(window_size, n - k + 1 - window_size):
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        return minima


def iter_shingle_sets(batch: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's lowercased word n-grams."""
    for texts in slice_batches([batch], _BYTES_PER_SLICE):
        yield from _compute_shingle_sets(texts, n)


def shingle_set(text: Column, n: int) -> Column:
    """Return the shingle hashes from `iter_shingle_sets` as an array column."""

    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_shingle_batches(batches, n)

    return arrow_udf(compute_shingles, "array<bigint>")(text)


def shingle_set_with_bands(
    text: Column, n: int, n_bands: int, rows_per_band: int
) -> Column:
    """Return a struct of ``shingles`` and MinHash ``bands`` for a text of at least `n` words.

    Two sets with Jaccard similarity s share a given band key with probability
    s ** `rows_per_band`.
    """

    def compute_shingles_and_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in _iter_shingle_batches(batches, n):
            keys = _compute_band_keys(shingle_sets, n_bands, rows_per_band)
            yield pa.StructArray.from_arrays(
                [shingle_sets, keys], ["shingles", "bands"]
            )

    return arrow_udf(
        compute_shingles_and_bands, "shingles array<bigint>, bands array<bigint>"
    )(text)


def band_keys(text: Column, n: int, n_bands: int, rows_per_band: int) -> Column:
    """Return the ``bands`` of `shingle_set_with_bands` without sending the shingles to the JVM."""

    def compute_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in _iter_shingle_batches(batches, n):
            yield _compute_band_keys(shingle_sets, n_bands, rows_per_band)

    return arrow_udf(compute_bands, "array<bigint>")(text)


def _iter_shingle_batches(
    batches: Iterator[pa.Array], n: int
) -> Iterator[pa.ListArray]:
    for texts in slice_batches(batches, _BYTES_PER_SLICE):
        yield pa.array(_compute_shingle_sets(texts, n), pa.list_(pa.int64()))


def _compute_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    words = HashedWords(texts)
    starts = words.ngram_starts(n)
    hashes_by_text = np.split(
        words.hash(starts, n), starts.searchsorted(words.first_word[1:])
    )
    return list(map(_sorted_unique, hashes_by_text))


def _compute_band_keys(
    shingle_sets: pa.ListArray, n_bands: int, rows_per_band: int
) -> pa.ListArray:
    values = (shingle_sets.values.to_numpy() >> 32).astype(np.uint32)
    starts = shingle_sets.offsets.to_numpy()[:-1]
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(shingle_sets), 1))
    permuted = np.empty_like(values)
    for i in range(n_bands * rows_per_band):
        np.bitwise_xor(values, xxhash.xxh32_intdigest(b"mask", i), out=permuted)
        permuted *= xxhash.xxh32_intdigest(b"factor", i) | 1
        band = keys[:, i // rows_per_band]
        band *= _HASH_BASE
        band += np.minimum.reduceat(permuted, starts)
    offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * n_bands
    return pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
