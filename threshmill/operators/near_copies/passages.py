"""Find passages: sets of shingles that occur in exactly the same two or more documents.

With one row per shingle, the data would be shuffled and sorted twice, once to count and once to
join the counts back. Instead, shingles are shuffled once, packed by the thousand into binary
values, and only the shared ones are sent back.

Each task splits its documents into *blocks* and assigns an id to each *group* of shingles that
occur in the same documents of a block. A block's distinct shingles are then hash-partitioned into
*buckets*, where they are aggregated across all blocks. Boilerplate is therefore shuffled once per
block, however many documents contain it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size, zeroifnull
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from threshmill.functions.batches import slice_batches
from threshmill.scratch import checkpoint
from threshmill.session import shuffle_partitions

# Target size of blocks and buckets; their number scales with the input.
_SHINGLES_PER_PART = 1 << 19
_PARTS_PER_TASK = 8
_BLOCK_SHINGLE_DTYPE = np.dtype(
    [("shingle", "<i8"), ("group", "<i4"), ("n_docs", "<i4")]
)
_SHARED_SHINGLE_DTYPE = np.dtype(
    [("shingle", "<i8"), ("holders", "<u8"), ("group", "<i4"), ("n_docs", "<i8")]
)
_BLOCK_SCHEMA = (
    "block bigint, bucket bigint, packed binary, size int, groups array<int>"
)
_PASSAGE_SCHEMA = "block bigint, group int, n_docs bigint, passage bigint, weight int"


def find_shared_passages(sets: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and shared ``passage``, with the document's ``size``.

    A passage is identified by its lowest shingle, has ``weight`` shingles and occurs in ``n_docs``
    documents. `sets` (``doc_id``, distinct ``shingles``) is scanned twice.
    """
    sized_sets = sets.select("doc_id", size("shingles").alias("size"), "shingles")
    (n_shingles,) = sized_sets.agg(zeroifnull(F.sum("size"))).first()
    n_buckets = max(1, math.ceil(n_shingles / _SHINGLES_PER_PART))
    default_tasks = min(n_buckets, shuffle_partitions(sets.sparkSession))
    n_tasks = max(default_tasks, n_buckets // _PARTS_PER_TASK)

    # Block boundaries depend on row order, so checkpoint to stop task retries from changing them.
    blocks = checkpoint(_build_blocks(sized_sets, n_buckets))
    passages = (
        blocks.where("bucket IS NOT NULL")
        .select("block", "bucket", "packed")
        .repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_shingles, "block bigint, packed binary")
        .repartition(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(_merge_shingles, _PASSAGE_SCHEMA)
    )
    memberships = blocks.select(
        "doc_id", "size", "block", explode("groups").alias("group")
    )
    return memberships.join(passages.hint("merge"), ["block", "group"]).drop(
        "block", "group"
    )


def _build_blocks(sized_sets: DataFrame, n_buckets: int) -> DataFrame:
    """Split documents into blocks of one ``groups`` row each plus one ``packed`` row per bucket."""
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "doc_id", sized_sets.schema["doc_id"].dataType
    )
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(block: int, n_rows: int, **columns: pa.Array) -> pa.RecordBatch:
        columns["block"] = pa.repeat(block, n_rows)
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, docs in enumerate(
            slice_batches(batches, 8 * _SHINGLES_PER_PART), first_block
        ):
            groups, records = _group_shingles(docs["shingles"])
            yield to_record_batch(
                block,
                len(docs),
                doc_id=docs["doc_id"],
                size=docs["size"],
                groups=groups,
            )
            buckets, packed = _pack(
                records, _splitmix64(records["shingle"]) % n_buckets
            )
            yield to_record_batch(block, len(buckets), bucket=buckets, packed=packed)

    return sized_sets.mapInArrow(split_into_blocks, schema)


def _group_shingles(sets: pa.ListArray) -> tuple[pa.ListArray, np.ndarray]:
    """Return a block's group ids per document, and its distinct shingles with their group."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_indices = sets.value_parent_indices().to_numpy()[order]
    starts, n_docs = _runs(shingles)
    doc_set_hashes = np.add.reduceat(_splitmix64(doc_indices), starts)
    groups = np.unique(doc_set_hashes, return_inverse=True)[1]

    memberships = np.sort(doc_indices << 32 | np.repeat(groups, n_docs))
    memberships = memberships[_runs(memberships)[0]]
    offsets = memberships.searchsorted(np.arange(len(sets) + 1) << 32).astype(np.int32)
    groups_by_doc = pa.ListArray.from_arrays(offsets, memberships.astype(np.int32))
    return groups_by_doc, np.rec.fromarrays(
        [shingles[starts], groups, n_docs], _BLOCK_SHINGLE_DTYPE
    )


def _find_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return a bucket's shared shingles, packed by block, each with a hash of its document set."""
    records, lengths = _unpack(bucket, _BLOCK_SHINGLE_DTYPE)
    order = np.argsort(records["shingle"])
    records, blocks = (
        records.take(order),
        np.repeat(bucket["block"].to_numpy(), lengths)[order],
    )
    starts, n_blocks = _runs(records["shingle"])
    n_docs = np.repeat(
        np.add.reduceat(records["n_docs"], starts, dtype=np.int64), n_blocks
    )
    records, blocks, n_docs = (
        column[n_docs > 1] for column in (records, blocks, n_docs)
    )

    starts, n_blocks = _runs(records["shingle"])
    group_hashes = _splitmix64(_splitmix64(blocks) + records["group"].astype(np.uint64))
    doc_set_hashes = np.repeat(np.add.reduceat(group_hashes, starts), n_blocks)
    shared = np.rec.fromarrays(
        [records["shingle"], doc_set_hashes, records["group"], n_docs],
        _SHARED_SHINGLE_DTYPE,
    )
    return pa.table(list(_pack(shared, blocks)), names=["block", "packed"])


def _merge_shingles(block: pa.Table) -> pa.Table:
    """Merge a block's shared shingles into passages. A passage never spans the block's groups."""
    shared, _ = _unpack(block, _SHARED_SHINGLE_DTYPE)
    shared = shared.take(np.lexsort([shared["n_docs"], shared["holders"]]))
    starts, weights = _runs(shared[["holders", "n_docs"]])
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "group": shared["group"][starts],
            "n_docs": shared["n_docs"][starts],
            "passage": np.minimum.reduceat(shared["shingle"], starts),
            "weight": weights.astype(np.int32),
        }
    )


def _pack(records: np.ndarray, keys: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Group `records` by `keys` and return the distinct keys with each key's serialized records."""
    order = np.argsort(keys)
    records = records.take(order)
    keys = keys[order].astype(np.int64)
    starts, _ = _runs(keys)
    offsets = pa.array(np.append(starts, len(records)) * records.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    return pa.array(keys[starts]), pa.Array.from_buffers(
        pa.binary(), len(starts), buffers
    )


def _unpack(rows: pa.Table, kind: np.dtype) -> tuple[np.ndarray, list[int]]:
    """Deserialize the ``packed`` column and return all records with the record count per row."""
    payloads = rows["packed"].to_pylist()
    return np.frombuffer(b"".join(payloads), kind), [
        len(payload) // kind.itemsize for payload in payloads
    ]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value. Their sum is an order-independent set hash."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31
