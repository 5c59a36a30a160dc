"""Pack documents into sequences with best-fit decreasing, splitting only those that cannot fit.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). A document longer than a
sequence is first split into full-window chunks and a remainder. Chunks are then processed longest
first, and each is assigned to the open sequence with the smallest remaining capacity that fits it.

Bin packing uses only the chunk lengths. Sorted lengths are distributed round-robin across shards of
bounded size, so every shard has the same length distribution, and shards are packed in parallel.
"""

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    zeroifnull,
)

from threshmill.functions.batches import slice_batches
from threshmill.llm.byte_pairs import BytePairEncoder
from threshmill.llm.corpus import stash_compressed
from threshmill.llm.rows import sanitize_utf8
from threshmill.llm.words import sizes_to_offsets, from_bytes_and_offsets, concat_ranges
from threshmill.operators.ordered import aggregate_before
from threshmill.session import settings

_BYTES_PER_ID = 4
# Tokenization uses many times the input size in memory. Spark ends a batch just past this size.
_TEXT_BYTES_PER_BATCH = 3 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def tokenize_and_chunk(
    docs: DataFrame,
    end_token: int,
    window: int = 2048,
    tokenizer_path: str | None = None,
    read_special_tokens: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_token`, and split it into chunks of up to `window` tokens.

    Each chunk has ``doc_id``, its ``start`` within the document, its ``length``, the document's
    total ``doc_tokens``, and its ``ids`` as little-endian 32-bit integers. A null or empty text
    yields only the end token. Every row is treated as a document, including duplicates and rows
    with a null id. Other columns are ignored. Invalid UTF-8 is replaced with U+FFFD.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the directory ``$TOKENIZER_DIR``. Special
    tokens that appear in a text are encoded as ordinary text unless `read_special_tokens` is set.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(path, read_special_tokens)
        for batch in slice_batches(batches, _TEXT_BYTES_PER_BATCH * 5 // 4):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_token)
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // window)
            row = np.repeat(np.arange(len(batch)), n_chunks)
            start = concat_ranges(0, n_chunks) * window
            length = np.minimum(doc_tokens[row] - start, window)
            chunks = from_bytes_and_offsets(
                ids.astype("<u4"), _BYTES_PER_ID * sizes_to_offsets(length)
            )
            yield pa.record_batch(
                [batch["doc_id"].take(row), start, length, doc_tokens[row], chunks],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_utf8(col("text")).alias("text")
    )
    return texts.mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame, window: int = 2048, shard_size: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Chunks require ``doc_id``, ``start`` and a ``length`` from 1 to `window`. Ties in length are
    broken by id and start, so the result does not depend on input partitioning. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns
    no rows.
    """
    nested = chunks.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    with settings(
        chunks.sparkSession, {_ARROW_BATCH_BYTES_CONF: _TEXT_BYTES_PER_BATCH}
    ):
        materialized = stash_compressed(
            nested.withColumn("piece_no", monotonically_increasing_id())
        )
    n_shards = max(1, math.ceil(materialized.count() / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        sequence, offset = pack_best_fit(shard["length"].to_pylist(), window)
        sequence_id = sequence * n_shards + shard["shard"].to_numpy()
        return pa.table(
            [shard["piece_no"], sequence_id, offset], names=assignment_columns
        )

    assignment_columns = ["piece_no", "sequence_id", "offset"]
    sizes = materialized.select(
        "piece_no", "piece.doc_id", "piece.start", "piece.length"
    ).withColumns({"room": window - col("length"), "one": lit(1)})
    assignments = (
        aggregate_before(
            sizes, [], ["room", "doc_id", "start", "piece_no"], F.sum, "one", "rank"
        )
        .select("piece_no", "length", zeroifnull("rank").alias("rank"))
        .withColumn("shard", col("rank") % n_shards)
        .groupBy("shard")
        .applyInArrow(
            pack_shard, ", ".join(f"{name} bigint" for name in assignment_columns)
        )
    )
    return materialized.join(assignments, "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_token: int, window: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, ``ids`` padded to `window`, and chunk offsets."""
    chunks = col("pieces")
    concatenated = aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_token.to_bytes(_BYTES_PER_ID, "little"))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            rpad(concatenated, _BYTES_PER_ID * window, padding).alias("ids"),
            chunks["doc_id"].alias("doc_ids"),
            chunks["offset"].alias("offsets"),
        )
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in the given order and return the sequence index and offset of each."""
    if lengths and not 1 <= min(lengths) <= max(lengths) <= window:
        raise ValueError(f"Every piece must have from 1 to {window} tokens.")
    open_sequences = _CapacitySegmentTree(window)
    n_sequences = 0
    assignments = []
    for length in lengths:
        if capacity := open_sequences.tightest(length):
            sequence = open_sequences.take(capacity)
        else:
            sequence = n_sequences
            capacity = window
            n_sequences = n_sequences + 1
        assignments.append((sequence, window - capacity))
        if capacity > length:
            open_sequences.put(capacity - length, sequence)
    return tuple(np.array(assignments, np.int64).reshape(-1, 2).T)


class _CapacitySegmentTree:
    """Max segment tree over open sequences, indexed by their remaining capacity."""

    def __init__(self, window: int):
        self._n_leaves = 1 << window.bit_length()
        self._most = [0] * (2 * self._n_leaves)
        self._sequences: list[list[int]] = [[] for _ in range(window + 1)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits `length`, or 0 if there is none."""
        if self._most[1] < length:
            return 0
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return self._most[node]

    def put(self, capacity: int, sequence: int) -> None:
        self._sequences[capacity].append(sequence)
        self._refresh(capacity)

    def take(self, capacity: int) -> int:
        sequence = self._sequences[capacity].pop()
        self._refresh(capacity)
        return sequence

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        max_capacity = capacity if self._sequences[capacity] else 0
        while node and self._most[node] != max_capacity:
            self._most[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most[node ^ 1])
