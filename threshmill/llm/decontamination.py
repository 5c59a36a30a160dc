"""Find short benchmark items inside long documents using size-partitioned MinHash search.

Based on Zhu et al., "LSH Ensemble: Internet-Scale Domain Search" (2016). A short item and a long
document always have low Jaccard similarity, so items are partitioned by shingle set size, and each
partition is compared with document windows of twice its maximum size. If a document contains a
fraction t of an item's q shingles, any given MinHash value of the item collides with that of some
w-shingle window with probability at least t * q / (q + w), wherever those shingles occur. Each
partition uses as many bands as this bound requires. Each band is a single MinHash value, because
multi-value bands would miss an item that is spread across several windows.

Every candidate is verified by its exact containment in the full document. The index is broadcast,
so no document text or shingles are shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from threshmill.functions.batches import slice_batches
from threshmill.llm.rows import content, sanitize_utf8, select_id_and_text
from threshmill.llm.words import (
    Hashes,
    splitmix64,
    hash_alphanumeric_words,
    concat_ranges,
)
from threshmill.operators.joins import lookup
from threshmill.scratch import measure, materialize

_FILTER_SLOTS_PER_KEY = 16
_MATCHES_SCHEMA = "content binary, item binary, n_shared bigint, n_shingles bigint"


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``content``, ``item_id`` and ``containment`` for each matching text and item.

    `items` has ``item_id`` and ``text``. A text matches an item if it contains at least a
    `threshold` fraction of the item's distinct `n`-word shingles, ignoring case and punctuation.
    The false negative probability is below `miss_rate`, and there are no false positives. Null
    texts and texts shorter than `n` words never match, on either side. Duplicate items count once.
    Invalid UTF-8 is treated as punctuation.

    Items are indexed in blocks of about `block_bytes`, each of which requires one scan of `docs`.
    """
    if n < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "n must be positive, and threshold and miss_rate between 0 and 1."
        )
    items = items.select("item_id", col("text").cast("string")).where(
        "text IS NOT NULL"
    )
    items = items.withColumn("item", content())
    text = sanitize_utf8(col("text")).alias("text")
    distinct_items = measure(items.select("item", text).distinct())
    n_blocks = max(1, math.ceil(distinct_items.n_bytes / block_bytes))
    texts = select_id_and_text(docs).select(text, content())

    def search_block(block: int) -> DataFrame:
        block_items = distinct_items.rows.where(
            pmod(xxhash64("item"), lit(n_blocks)) == block
        )
        index = _LshIndex(block_items.toArrow(), n, threshold, miss_rate)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

        def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(broadcast_index.value.matches, slice_batches(batches, 1 << 20))

        block_matches = materialize(texts.mapInArrow(probe_index, _MATCHES_SCHEMA))
        broadcast_index.destroy()
        return block_matches

    matches = reduce(DataFrame.union, map(search_block, range(n_blocks))).distinct()
    return lookup(matches, items.select("item", "item_id").distinct(), ["item"]).select(
        "content", "item_id", (col("n_shared") / col("n_shingles")).alias("containment")
    )


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, matched ``item_ids`` and max ``containment``.

    `options` are passed to `find_benchmark_matches`. Each row is checked by its own text, including
    duplicates and rows with a null id. A clean row has empty ``item_ids`` and a containment of 0.
    Other columns are ignored. If `items` is empty, every row is clean.
    """
    matches_by_content = (
        find_benchmark_matches(docs, items, **options)
        .groupBy("content")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    keyed_docs = select_id_and_text(docs).select("doc_id", content())
    return lookup(keyed_docs, matches_by_content, ["content"], "left").select(
        "doc_id",
        col("containment").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("containment").alias("containment"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows that `flag_contaminated` marks as clean, with all columns."""
    contaminated = (
        find_benchmark_matches(docs, items, **options).select("content").distinct()
    )
    keyed_docs = docs.select(struct("*").alias("doc"), content())
    return lookup(keyed_docs, contaminated, ["content"], "left_anti").select("doc.*")


class _LshIndex:
    """MinHash LSH index for one block of items. Partition p holds sets of up to 2 ** p shingles."""

    def __init__(self, items: pa.Table, n: int, threshold: float, miss_rate: float):
        self.n, self.threshold = n, threshold
        self.names = items["item"].combine_chunks()
        self.sets = hash_alphanumeric_words(items["text"]).shingles(n).distinct()
        nonempty_items = np.flatnonzero(self.sets.sizes)
        sizes = self.sets.sizes[nonempty_items]
        partitions = np.ceil(np.log2(sizes)).astype(np.int64)
        self.n_bands = np.zeros(partitions.max(initial=0) + 1, np.int64)
        collision_prob = threshold * sizes / (sizes + (2 << partitions))
        required_bands = np.ceil(
            math.log(miss_rate) / np.log1p(-collision_prob)
        ).astype(np.int64)
        np.maximum.at(self.n_bands, partitions, required_bands)

        hashes = self.sets.values.astype(np.uint32)
        entries = [np.empty((2, 0), np.int64)]
        for band, multiplier in enumerate(self._factors()):
            min_hashes = np.minimum.reduceat(
                hashes * multiplier, self.sets.borders[nonempty_items]
            )
            band_entries = np.stack(
                [_band_key(partitions, band, min_hashes), nonempty_items]
            )
            entries.append(band_entries[:, band < self.n_bands[partitions]])
        keys, item_indices = np.hstack(entries)
        order = keys.argsort()
        self.keys = keys[order]
        self.owners = item_indices[order].astype(np.int32)
        n_bits = min(max((_FILTER_SLOTS_PER_KEY * len(keys)).bit_length(), 20), 25)
        self.filter = np.zeros(1 << n_bits, bool)
        self.filter[keys & len(self.filter) - 1] = True

    def matches(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the candidate pairs whose exact containment meets the threshold."""
        shingles = hash_alphanumeric_words(docs["text"]).shingles(self.n)
        rows, items = self.candidates(shingles)
        sizes = self.sets.sizes[items]
        n_shared = np.zeros(len(rows), np.int64)
        for row, start, count in zip(
            *np.unique(rows, return_index=True, return_counts=True)
        ):
            span = slice(start, start + count)
            doc_shingles = np.sort(shingles[row])
            item_shingles = self.sets.values[
                concat_ranges(self.sets.borders[items[span]], sizes[span])
            ]
            is_shared = (
                doc_shingles.take(doc_shingles.searchsorted(item_shingles), mode="clip")
                == item_shingles
            )
            n_shared[span] = np.add.reduceat(
                is_shared, sizes[span].cumsum() - sizes[span], dtype=int
            )
        return pa.record_batch(
            [docs["content"].take(rows), self.names.take(items), n_shared, sizes],
            names=["content", "item", "n_shared", "n_shingles"],
        ).filter(n_shared / sizes >= self.threshold)

    def candidates(self, shingles: Hashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, item) pairs that collide in any band, ordered by text."""
        keys, starts, ends = np.hstack(
            [np.empty((3, 0), np.int64), *self._windows(shingles)]
        )
        first_match = self.keys.searchsorted(keys)
        n_items = self.keys.searchsorted(keys, "right") - first_match
        items = self.owners[concat_ranges(first_match, n_items)]
        # Texts in a batch are concatenated, so a window maps to every text it overlaps.
        first_row = np.repeat(
            shingles.borders.searchsorted(starts, "right") - 1, n_items
        )
        n_rows = (
            np.repeat(shingles.borders[:-1].searchsorted(ends), n_items) - first_row
        )
        pairs = np.unique(
            concat_ranges(first_row, n_rows) << 32 | np.repeat(items, n_rows)
        )
        pairs = pairs[shingles.sizes[pairs >> 32] > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _windows(self, shingles: Hashes) -> Iterator[np.ndarray]:
        """Yield the band key, start and end of the windows whose key may be in the index."""
        if not len(self.keys) or not len(shingles.values):
            return
        min_partition, max_partition = np.flatnonzero(self.n_bands)[[0, -1]].tolist()
        hashes = shingles.values.astype(np.uint32)
        hashes = np.pad(hashes, (0, -len(hashes) % (2 << max_partition)), "edge")
        window_columns = np.ascontiguousarray(hashes.reshape(-1, 2 << min_partition).T)
        permuted = np.empty_like(window_columns)
        for band, multiplier in enumerate(self._factors()):
            min_hashes = np.multiply(window_columns, multiplier, out=permuted).min(
                axis=0
            )
            for partition in range(min_partition, max_partition + 1):
                if partition > min_partition:
                    min_hashes = np.minimum(min_hashes[::2], min_hashes[1::2])
                if band < self.n_bands[partition]:
                    hits = np.flatnonzero(
                        self.filter[min_hashes & len(self.filter) - 1]
                    )
                    keys = _band_key(partition, band, min_hashes[hits])
                    width = 2 << partition
                    yield np.stack([keys, hits * width, (hits + 1) * width])

    def _factors(self) -> np.ndarray:
        """Return one odd multiplier per band, used to permute the 32-bit shingle hashes."""
        return (
            splitmix64(np.arange(1, self.n_bands.max() + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )


def _band_key(
    partition: np.ndarray | int, band: int, min_hashes: np.ndarray
) -> np.ndarray:
    return (partition << 24 | band) << 32 | min_hashes.astype(np.int64)
