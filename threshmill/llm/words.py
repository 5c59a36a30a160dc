"""Bytes, words and shingles of a batch of texts as flat NumPy arrays, for use inside tasks."""

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ASCII_FOLD_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)
_PUNCTUATION_TO_SPACE_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)


@dataclass(frozen=True)
class Hashes:
    """A list of 64-bit hashes for each text: text i has ``values[borders[i]:borders[i + 1]]``."""

    values: np.ndarray
    borders: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.borders[text] : self.borders[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.borders)

    @property
    def owners(self) -> np.ndarray:
        """The text of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def where(self, keep: np.ndarray) -> "Hashes":
        """The same lists with only the marked values."""
        kept = np.flatnonzero(keep)
        return Hashes(self.values[kept], kept.searchsorted(self.borders))

    def distinct(self) -> "Hashes":
        """Each list as a sorted set."""
        values = self.values.copy()
        for start, end in pairwise(self.borders.tolist()):
            values[start:end].sort()
        is_new = mark_run_starts(values)
        is_new[self.borders[self.borders < len(values)]] = True
        return Hashes(values, self.borders).where(is_new)

    def shingles(self, n: int, short_as_one: bool = False) -> "Hashes":
        """A hash of each run of `n` values. A shorter list has none, or is itself the only one."""
        sizes, total = self.sizes, len(self.values)
        padded = np.concatenate([self.values, np.zeros(n, np.uint64)])
        short = np.flatnonzero((sizes > 0) & (sizes < n) & short_as_one)
        runs = np.zeros(total, np.uint64)
        whole = np.zeros(len(short), np.uint64)
        for k in range(n):
            runs *= _HASH_MULTIPLIER
            runs += padded[k : k + total]
            whole = whole * _HASH_MULTIPLIER + padded[self.borders[short] + k] * (
                k < sizes[short]
            )
        runs[self.borders[short]] = whole
        counts = np.maximum(sizes - n + 1, 0)
        counts[short] = 1
        return Hashes(
            splitmix64(runs[concat_ranges(self.borders[:-1], counts)]),
            sizes_to_offsets(counts),
        )

    def to_arrow(self) -> pa.ListArray:
        """The lists as a column of type ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.borders.astype(np.int32), self.values.view(np.int64)
        )


def hash_whitespace_words(texts: pa.Array) -> Hashes:
    """The stretches between ASCII white space, with A to Z lower-cased. Null has none."""
    return _Words(texts, _ASCII_FOLD_TABLE).hashes()


def hash_alphanumeric_words(texts: pa.Array) -> Hashes:
    """The lower-cased runs of letters and digits. A Chinese or Japanese character is a word."""
    return _split_alphanumeric_words(texts).hashes()


def hash_words_and_stems(texts: pa.Array) -> Hashes:
    """The `plain_words`, and the first 4 to 8 bytes of longer ones, which their forms share."""
    words = _split_alphanumeric_words(texts)
    stem_bytes = np.arange(4, 9)
    whole = words.hashes()
    stems = words.chunks()[:, None] & _LOW_BYTE_MASKS[stem_bytes]
    terms = np.column_stack([whole.values | 1 << 63, stems])
    exists = words.lengths[:, None] > [0, *stem_bytes]
    return Hashes(terms.ravel(), whole.borders * terms.shape[1]).where(exists.ravel())


def stem_lengths(terms: np.ndarray) -> np.ndarray:
    """The bytes in each stem of `words_and_stems`. A whole word counts as the longest."""
    return _LOW_BYTE_MASKS.searchsorted(terms)


def to_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the borders between rows. Null is empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    borders = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def from_bytes_and_offsets(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`: a binary column."""
    buffers = [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, end to end."""
    borders = sizes_to_offsets(counts)
    return np.arange(borders[-1]) + np.repeat(starts - borders[:-1], counts)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return is_new


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers in which every bit affects every other (SplitMix64)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _split_alphanumeric_words(texts: pa.Array) -> "_Words":
    plain = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    plain = pc.replace_substring_regex(
        plain, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return _Words(plain, _PUNCTUATION_TO_SPACE_TABLE)


class _Words:
    """The stretches of some texts that are not spaces after `folding` their bytes."""

    def __init__(self, texts: pa.Array, folding: bytes):
        data, self._borders = to_bytes_and_offsets(texts)
        self._folded = data.tobytes().translate(folding) + b" " * 8
        inside = np.frombuffer(self._folded, np.uint8) != 0x20
        follows = np.roll(inside, 1)
        is_edge = inside != follows
        is_edge[self._borders] = True
        self._starts = np.flatnonzero(is_edge & inside)
        self.lengths = np.flatnonzero(is_edge & follows) - self._starts

    def chunks(
        self, chosen: np.ndarray | slice = slice(None), skipped: int = 0
    ) -> np.ndarray:
        """Up to eight bytes of each chosen word as one number."""
        everywhere = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        n_bytes = np.minimum(self.lengths[chosen] - skipped, 8)
        return everywhere[self._starts[chosen] + skipped] & _LOW_BYTE_MASKS[n_bytes]

    def hashes(self) -> Hashes:
        """All words are hashed together, chunk by chunk, and only very long ones one by one."""
        hashes = self.lengths.astype(np.uint64) * _HASH_MULTIPLIER
        unread = slice(None)
        for done in range(0, 32, 8):
            hashes[unread] = splitmix64(hashes[unread] ^ self.chunks(unread, done))
            unread = np.flatnonzero(self.lengths > done + 8)
        places = zip(self._starts[unread].tolist(), self.lengths[unread].tolist())
        hashes[unread] = [
            xxhash.xxh3_64_intdigest(self._folded[at : at + n]) for at, n in places
        ]
        return Hashes(hashes, self._starts.searchsorted(self._borders))
