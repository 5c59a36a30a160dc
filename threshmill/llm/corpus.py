"""Deduplicate the texts of a corpus and compute exact corpus-wide counts of hashes from them."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from threshmill.llm.rows import content
from threshmill.llm.words import mark_run_starts
from threshmill.scratch import materialize, stashed
from threshmill.session import settings

_HASHES_PER_RANGE = 1 << 20


def stash_compressed(df: DataFrame) -> DataFrame:
    """Call `materialize` with zstd compression, for text-heavy DataFrames."""
    with settings(df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}):
        return materialize(df)


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a one-dimensional NumPy array."""
    return pc.list_flatten(lists).to_numpy()


class DistinctTexts:
    """Deduplicated non-null texts, materialized in shards of about `shard_bytes`.

    `rows` has ``text_no``, ``content``, ``text``, ``n_copies``, the lowest id among the duplicates
    as ``first_id``, and the other columns of that row as the struct ``first_row``.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = 4 << 20):
        other_columns = struct("*").dropFields("text")
        id_nulls_last = struct(col("doc.doc_id").isNull(), "doc.doc_id")
        self.rows = stash_compressed(
            docs.where(col("text").isNotNull())
            .select(content(), col("text").cast("string"), other_columns.alias("doc"))
            .groupBy("content")
            .agg(
                first("text").alias("text"),
                count("*").alias("n_copies"),
                F.min("doc.doc_id").alias("first_id"),
                min_by("doc", id_nulls_last).alias("first_row"),
            )
            .withColumn("n_bytes", octet_length("text"))
            .withColumn("text_no", monotonically_increasing_id())
        )
        n_texts, n_bytes = self.rows.agg(count("*"), F.sum("n_bytes")).first()
        self._n_bytes = n_bytes or 1
        self._texts_per_shard = max(1, shard_bytes * n_texts // self._n_bytes)

    def map_with_counts(
        self,
        hash_fn: Callable[[pa.Table], np.ndarray],
        bytes_per_hash: int,
        kernel: Callable[[pa.Table, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
        **derived_columns: Column,
    ) -> DataFrame:
        """Count the hashes from `hash_fn` exactly over all texts, then run `kernel` on each shard.

        `kernel` receives a shard and a function that maps its hashes to their corpus-wide counts.
        Counts are pre-aggregated per shard, so even a hash found in every text creates no hot key.
        Hashes are shuffled as arrays, one per hash range, and `bytes_per_hash` is used to size the
        ranges. The kernel's output is materialized together with any `derived_columns`.
        """
        shard = call_function("div", col("text_no"), lit(self._texts_per_shard))
        texts = self.rows.select("text_no", "text", "n_copies", shard.alias("shard"))
        n_ranges = max(
            4 * texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(self._n_bytes / bytes_per_hash / _HASHES_PER_RANGE),
        )

        def count_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards = batch["shard"].to_numpy()
                for start, end in pairwise(
                    [*np.flatnonzero(mark_run_starts(shards)), len(batch)]
                ):
                    hashes = hash_fn(pa.table(batch[start:end]))
                    yield _counts_by_range(hashes, shards[start], n_ranges)

        def apply_kernel(shard_texts: pa.Table, totals: pa.Table) -> pa.Table:
            return kernel(shard_texts, _make_count_lookup(totals))

        counts_schema = "shard bigint, hashes array<bigint>, counts array<int>"
        partial_counts = texts.mapInArrow(
            count_by_shard, f"{counts_schema}, hash_range bigint"
        )
        with stashed(
            partial_counts.groupBy("hash_range").applyInArrow(
                _aggregate_duplicate_counts, counts_schema
            )
        ) as totals:
            cogrouped = texts.groupBy("shard").cogroup(totals.groupBy("shard"))
            return stash_compressed(
                cogrouped.applyInArrow(apply_kernel, schema).withColumns(
                    derived_columns
                )
            )


def _counts_by_range(hashes: np.ndarray, shard: int, n_ranges: int) -> pa.RecordBatch:
    hashes, counts = np.unique(hashes, return_counts=True)
    hash_range, hashes, counts = _group_into_arrays(
        (hashes >> 32) * n_ranges >> 32, hashes, counts
    )
    columns = [np.full(len(hash_range), shard), hashes, counts, hash_range]
    return pa.record_batch(columns, names=["shard", "hashes", "counts", "hash_range"])


def _aggregate_duplicate_counts(reports: pa.Table) -> pa.Table:
    """Sum the partial counts of one hash range and return totals above 1, keyed by source shard."""
    hashes = flatten_to_numpy(reports["hashes"])
    _, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(inverse, flatten_to_numpy(reports["counts"]))[inverse].clip(
        0, np.iinfo(np.int32).max
    )
    sizes = reports["hashes"].combine_chunks().value_lengths()
    shards = np.repeat(reports["shard"].to_numpy(), sizes)
    is_duplicate = totals > 1
    columns = _group_into_arrays(
        shards[is_duplicate], hashes[is_duplicate], totals[is_duplicate]
    )
    return pa.table(columns, names=["shard", "hashes", "counts"])


def _group_into_arrays(
    keys: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> list:
    """Group hashes and counts into list arrays, with one row per run of equal keys."""
    starts = np.flatnonzero(mark_run_starts(keys))
    offsets = np.append(starts, len(keys)).astype(np.int32)
    return [
        keys[starts].astype(np.int64),
        pa.ListArray.from_arrays(offsets, hashes.view(np.int64)),
        pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    ]


def _make_count_lookup(totals: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    duplicate_hashes = pa.array(flatten_to_numpy(totals["hashes"]).view(np.uint64))
    counts = pa.array(flatten_to_numpy(totals["counts"]))

    def lookup_counts(hashes: np.ndarray) -> np.ndarray:
        return (
            counts.take(pc.index_in(hashes, duplicate_hashes)).fill_null(1).to_numpy()
        )

    return lookup_counts
