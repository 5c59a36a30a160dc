"""A size-bounded broadcast Bloom filter for testing hash membership inside tasks."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threshmill.session import broadcast_bytes

# The bitmap is built in segments, sized so that a bit offset within one fits in two bytes.
_SEGMENT_BITS = 1 << 16
# A task sorts about this many hashes at a time, and emits one row per segment that they map to.
_HASHES_PER_CHUNK = 1 << 19


class BloomFilter:
    """A single-probe Bloom filter over a column of about `n_hashes` random 64-bit integers.

    There are no false negatives. The false positive rate is about 1%, and rises if the bitmap is
    capped by the broadcast size limit or `bits_per_hash` is lowered. `admitted_share` holds the
    expected rate.
    """

    def __init__(self, hashes: DataFrame, n_hashes: int, bits_per_hash: int = 128):
        spark = hashes.sparkSession
        n_words = max(
            1, min(n_hashes * bits_per_hash // 64, broadcast_bytes(spark) // 8)
        )
        segment_bitmaps = (
            hashes.select(hashes[0].alias("hash"))
            .mapInArrow(
                partial(_bits_by_segment, n_words),
                "segment bigint, bits array<smallint>",
            )
            .groupBy("segment")
            .applyInArrow(_build_segment_bitmap, "segment bigint, bitmap binary")
            .toArrow()
        )
        words_per_segment = _SEGMENT_BITS // 64
        segments = np.zeros(
            (n_words // words_per_segment + 1, words_per_segment), np.int64
        )
        for segment, bitmap in zip(*segment_bitmaps.columns):
            segments[segment.as_py()] = np.frombuffer(bitmap.as_buffer(), "<i8")
        words = segments.ravel()[:n_words]
        self.admitted_share = np.bitwise_count(words.view(np.uint64)).mean() / 64
        self._words = spark.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership inside a task. False means definitely not in the set."""
        words = self._words.value
        return (words[(hashes >> 16) % len(words)] >> (hashes >> 58 & 63) & 1).astype(
            bool
        )


def _bits_by_segment(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct ``bits`` to set in each ``segment``, one batch per chunk of hashes."""
    for hashes in _iter_hash_chunks(batches):
        bits = np.sort((hashes >> 16) % n_words * 64 + (hashes >> 58 & 63))
        bits = bits[np.diff(bits, prepend=-1) > 0]
        segments = bits // _SEGMENT_BITS
        starts = np.flatnonzero(np.diff(segments, prepend=-1))
        offsets = np.append(starts, len(bits)).astype(np.int32)
        bit_lists = pa.ListArray.from_arrays(offsets, bits.astype(np.int16))
        yield pa.record_batch([segments[starts], bit_lists], names=["segment", "bits"])


def _iter_hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["hash"].to_numpy())
        n_buffered += len(batch)
        if n_buffered >= _HASHES_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _build_segment_bitmap(rows: pa.Table) -> pa.Table:
    is_set = np.zeros(_SEGMENT_BITS, bool)
    for bits in rows["bits"].chunks:
        is_set[bits.flatten().to_numpy().view(np.uint16)] = True
    bitmap = np.packbits(is_set, bitorder="little").tobytes()
    return pa.table({"segment": rows["segment"][:1], "bitmap": [bitmap]})
