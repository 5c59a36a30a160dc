"""Approximate nearest neighbours of every vector, in near-linear time.

The vector space is recursively partitioned into overlapping cells: random members of a cell become
pivots, each member is assigned to its nearest few pivots, and oversized cells are split again.
Pivots are sampled from the data, so dense regions get more of them and are split evenly. Vectors
are compared only within leaf cells, whose size is bounded.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from threshmill.functions.batches import slice_batches
from threshmill.functions.hashing import uniform_hash
from threshmill.functions.vectors import (
    cosine_matrix,
    rowwise_dot,
    pop_top_k,
    to_unit_matrix,
)
from threshmill.operators.components import ConvergenceError
from threshmill.operators.exact_copies import find_exact_duplicates
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.operators.vector_search import exact_search, rank_by_cosine
from threshmill.scratch import checkpoint, measure

# These limits keep every cosine similarity matrix in a task under 80 MB.
MAX_CELL_SIZE = 3072
_MAX_PIVOTS = 2048
_ROWS_PER_PART = 2048

# Limits on recursion depth and partitioning attempts. Beyond these, the search raises an error
# instead of returning low-quality neighbours.
_MAX_DEPTH = 20
_MAX_CARVINGS = 30

# Recall is estimated on a sample of this size. A neighbour counts as a hit if its cosine is within
# the tolerance of a true neighbour's.
_RECALL_SAMPLE_SIZE = 200
_COSINE_TOLERANCE = 1e-6
# Duplicates are rare, so estimating their recall needs a larger sample.
_DUPLICATE_RECALL_SAMPLE_SIZE = 2048

_PAIR_SCHEMA = "doc_id bigint, other_id bigint, cosine double"


def build_knn_graph(
    vectors: DataFrame,
    k: int = 5,
    min_recall: float = 0.9,
    overlap: Sequence[int] = (5, 2),
    max_cell: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return each document's approximate `k` nearest neighbours as ``neighbor_id`` and ``cosine``.

    `overlap` is the number of cells a vector is assigned to at each depth; the last value applies
    to all deeper levels. Partitioning is repeated with a new seed, and the neighbours merged, until
    the graph reaches `min_recall` against an exact search on a few hundred sampled documents.
    """

    def find_neighbors(ids: np.ndarray, rows: np.ndarray) -> pa.Table:
        scores = cosine_matrix(rows, rows)
        np.fill_diagonal(scores, -np.inf)
        return _build_pair_table(ids, rows, *pop_top_k(scores, k))

    measured = measure(vectors.select("doc_id", "embedding"))
    vectors = measured.rows
    sample = vectors.orderBy(xxhash64("doc_id")).limit(_RECALL_SAMPLE_SIZE)
    ground_truth = _exact_neighbors(vectors, sample, k)
    cutoffs = measure(
        ground_truth.groupBy("doc_id").agg(
            (F.min("cosine") - _COSINE_TOLERANCE).alias("bar")
        )
    )

    edges = ground_truth.limit(0)
    for attempt in range(_MAX_CARVINGS):
        graph = measure(
            _merge_neighbors(
                edges, _in_cells(vectors, find_neighbors, overlap, max_cell, attempt), k
            )
        )
        edges = graph.rows
        n_hits = (
            adaptive_join(edges, cutoffs, ["doc_id"]).where("cosine >= bar").count()
        )
        if n_hits >= min_recall * cutoffs.n_rows * min(k, measured.n_rows - 1):
            break
    else:
        raise ConvergenceError(
            f"Recall was still below {min_recall}; raise the overlap."
        )

    if graph.n_rows < measured.n_rows * min(k, measured.n_rows - 1):
        # An outlier's cells may hold fewer than k other vectors, so backfill from a random sample.
        incomplete = vectors.join(
            edges.where(col("position") == k), "doc_id", "left_anti"
        )
        pool = vectors.orderBy(xxhash64("doc_id")).limit(max(max_cell, k + 1)).toArrow()
        edges = _merge_neighbors(
            edges, _search_broadcast_pool(pool.sort_by("doc_id"), incomplete, k), k
        )
    return edges.select(
        "doc_id", "position", col("other_id").alias("neighbor_id"), "cosine"
    )


def mark_semantic_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    overlap: Sequence[int] = (3, 2),
    max_cell: int = MAX_CELL_SIZE,
    min_recall: float = 0.95,
) -> DataFrame:
    """Flag each ``doc_id`` as ``keep``, or as a ``duplicate_of`` a lower id with their ``cosine``.

    There are no false positives. Identical vectors are always found, but a few near-duplicates may
    be missed. Partitioning is repeated with a new seed until it reaches `min_recall` against an
    exact search on about two thousand sampled documents. Raises `ConvergenceError` otherwise.
    """

    def find_nearest_lower_id(ids: np.ndarray, rows: np.ndarray) -> pa.Table:
        scores = np.where(np.tri(len(ids), k=-1, dtype=bool), rows @ rows.T, -np.inf)
        return _build_pair_table(ids, rows, *pop_top_k(scores, 1))

    vectors = vectors.select("doc_id", "embedding")
    content_hash = struct(
        *(xxhash64(lit(seed), "embedding").alias(seed) for seed in "ab")
    )
    exact_duplicates = measure(
        find_exact_duplicates(vectors.withColumn("content", content_hash))
    )
    deduplicated = adaptive_join(vectors, exact_duplicates, ["doc_id"], "left_anti")
    missed_ids = _find_duplicates_in_sample(deduplicated, threshold)
    max_missed = (1 - min_recall) * len(missed_ids)
    matches = []
    for attempt in range(_MAX_CARVINGS):
        candidates = _in_cells(
            deduplicated, find_nearest_lower_id, overlap, max_cell, attempt
        )
        matches.append(checkpoint(candidates.where(col("cosine") >= threshold)))
        missed_ids -= _collect_distinct_ids(
            matches[-1].where(col("doc_id").isin(missed_ids))
        )
        if len(missed_ids) <= max_missed:
            break
    else:
        raise ConvergenceError(
            f"Recall was still below {min_recall}; raise the overlap."
        )
    return (
        reduce(DataFrame.union, matches)
        .union(exact_duplicates.rows.withColumn("cosine", lit(1.0)))
        .unionByName(vectors.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("cosine").isNull().alias("keep"),
            max_by("other_id", struct("cosine", "other_id")).alias("duplicate_of"),
            F.max("cosine").alias("cosine"),
        )
    )


def _in_cells(
    vectors: DataFrame,
    compare: Callable[[np.ndarray, np.ndarray], pa.Table],
    overlap: Sequence[int],
    max_cell: int,
    seed: int = 0,
) -> DataFrame:
    """Partition `vectors` and run `compare` on each leaf cell's sorted ids and unit vectors."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        return compare(cell["doc_id"].to_numpy(), to_unit_matrix(cell["embedding"]))

    rows = vectors.withColumn("cell", lit(seed).cast("long"))
    leaves = []
    for depth in range(_MAX_DEPTH):
        rows = checkpoint(rows)
        oversized = measure(rows.groupBy("cell").count().where(col("count") > max_cell))
        if oversized.n_rows == 0:
            cells = reduce(DataFrame.unionByName, leaves, rows)
            return cells.groupBy("cell").applyInArrow(compare_cell, _PAIR_SCHEMA)
        leaves.append(lookup(rows, oversized, ["cell"], "left_anti"))
        cells_per_row = overlap[min(depth, len(overlap) - 1)]
        rows = _split_cells(
            lookup(rows, oversized, ["cell"]), cells_per_row, max_cell // 6
        )
    raise ConvergenceError(f"Some cells were still too large at depth {_MAX_DEPTH}.")


def _split_cells(rows: DataFrame, cells_per_row: int, target_size: int) -> DataFrame:
    """Split each ``cell`` of size ``count`` by assigning its rows to their nearest pivots."""
    rows = rows.withColumn("draw", xxhash64("cell", "doc_id"))
    cell_size = col("count")
    n_pivots = least(
        greatest(cell_size / target_size, lit(6)) * cells_per_row, lit(_MAX_PIVOTS)
    )
    n_parts = ceil(cell_size / _ROWS_PER_PART)
    members = rows.withColumn("part", pmod("draw", n_parts))
    pivots = rows.where(
        uniform_hash(col("draw"), "pivot") < n_pivots / cell_size
    ).select(
        col("cell").alias("parent"),
        col("draw").alias("child"),
        col("embedding").alias("pivot"),
        explode(sequence(lit(0), n_parts - 1)).alias("copy"),
    )

    def assign_to_pivots(part: pa.Table, cell_pivots: pa.Table) -> pa.Table:
        vectors = part.select(["doc_id", "embedding"])
        if not len(part) or not len(cell_pivots):
            return vectors.append_column("cell", [part["cell"].to_numpy() + 1])
        child_ids = cell_pivots["child"].to_numpy()
        scores = (
            to_unit_matrix(part["embedding"]) @ to_unit_matrix(cell_pivots["pivot"]).T
        )
        # Break ties with deterministic jitter of about 1e-12, so that identical vectors are
        # distributed evenly across identical pivots.
        scores += np.multiply.outer(part["draw"].to_numpy(), child_ids) * 1e-31
        member_idx, pivot_idx = pop_top_k(scores, cells_per_row)
        return vectors.take(member_idx).append_column("cell", [child_ids[pivot_idx]])

    cogrouped = members.groupBy("cell", "part").cogroup(
        pivots.groupBy("parent", "copy")
    )
    return cogrouped.applyInArrow(
        assign_to_pivots, rows.select("doc_id", "embedding", "cell").schema
    )


def _exact_neighbors(vectors: DataFrame, sample: DataFrame, k: int) -> DataFrame:
    results = exact_search(
        vectors, sample.withColumnRenamed("doc_id", "probe_id"), k + 1
    )
    neighbors = (
        results.where("probe_id <> doc_id")
        .drop("position")
        .toDF("doc_id", "other_id", "cosine")
    )
    return rank_by_cosine(neighbors, "doc_id", "other_id", k)


def _find_duplicates_in_sample(vectors: DataFrame, threshold: float) -> set[int]:
    """Return the ids in a bounded sample that have a near-duplicate with a lower id.

    The sample is compared against all `vectors` by exact search.
    """
    sample = (
        vectors.orderBy(xxhash64("doc_id"))
        .limit(_DUPLICATE_RECALL_SAMPLE_SIZE)
        .toArrow()
    )
    if not len(sample):
        return set()
    sample_ids = sample["doc_id"].to_numpy()
    sample_matrix = to_unit_matrix(sample["embedding"])

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_duplicate = np.zeros(len(sample_ids), bool)
        for batch in slice_batches(batches, 1 << 18):
            is_similar = (
                to_unit_matrix(batch["embedding"]) @ sample_matrix.T >= threshold
            )
            is_duplicate |= (
                is_similar & (batch["doc_id"].to_numpy()[:, None] < sample_ids)
            ).any(axis=0)
        yield pa.record_batch([sample_ids[is_duplicate]], names=["doc_id"])

    return _collect_distinct_ids(
        vectors.mapInArrow(find_duplicates, vectors.select("doc_id").schema)
    )


def _collect_distinct_ids(df: DataFrame) -> set[int]:
    return set(df.agg(collect_set("doc_id")).first()[0])


def _search_broadcast_pool(pool: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """Return each vector's `k` nearest neighbours in a small `pool` shipped in the task closure."""
    pool_ids = pool["doc_id"].to_numpy()
    pool_matrix = to_unit_matrix(pool["embedding"])

    def search_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 19):
            query_ids = batch["doc_id"].to_numpy()
            queries = to_unit_matrix(batch["embedding"])
            scores = np.where(
                query_ids[:, None] == pool_ids,
                -np.inf,
                cosine_matrix(queries, pool_matrix),
            )
            query_idx, pool_idx = pop_top_k(scores, k)
            columns = [
                query_ids[query_idx],
                pool_ids[pool_idx],
                rowwise_dot(queries[query_idx], pool_matrix[pool_idx]),
            ]
            yield pa.record_batch(columns, names=["doc_id", "other_id", "cosine"])

    return vectors.mapInArrow(search_pool, _PAIR_SCHEMA)


def _merge_neighbors(edges: DataFrame, new_edges: DataFrame, k: int) -> DataFrame:
    combined = edges.drop("position").union(new_edges.drop("position"))
    return rank_by_cosine(
        combined.repartition("doc_id").distinct(), "doc_id", "other_id", k
    )


def _build_pair_table(
    ids: np.ndarray, rows: np.ndarray, doc_idx: np.ndarray, other_idx: np.ndarray
) -> pa.Table:
    cosines = rowwise_dot(rows[doc_idx], rows[other_idx])
    return pa.table(
        {"doc_id": ids[doc_idx], "other_id": ids[other_idx], "cosine": cosines}
    )
