"""Top-k cosine similarity search over document (``doc_id``) embeddings.

Probes (query vectors, identified by ``probe_id``) are broadcast in blocks of bounded size. Each
batch of documents is scored locally, and only its top k results per probe are shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from threshmill.functions.vectors import (
    cosine_matrix,
    squared_centroid_distances,
    is_valid_embedding,
    rowwise_dot,
    pop_top_k,
    to_unit_matrix,
)
from threshmill.operators.joins import adaptive_join
from threshmill.operators.topics import (
    compute_centroids,
    nearest_centroid,
    with_clusters,
)
from threshmill.scratch import Measured, checkpoint, measure
from threshmill.sources.table import LoadId, Table

DIMENSIONS = 64

_PROBES_PER_BLOCK = 1024
_RESULT_COLUMNS = ["probe_id", "position", "doc_id", "cosine"]


def filter_valid_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Keep rows with a valid ``embedding``. All vector operators expect input filtered this way."""
    return vectors.where(is_valid_embedding(col("embedding"), dimensions))


def rank_by_cosine(
    pairs: DataFrame, query_col: str, neighbor_col: str, k: int
) -> DataFrame:
    """Return the top `k` pairs by ``cosine`` for each `query_col`, ranked in ``position``.

    Ties are broken by the lowest `neighbor_col`.
    """
    rank_window = Window.partitionBy(query_col).orderBy(desc("cosine"), neighbor_col)
    ranked = pairs.withColumn("position", row_number().over(rank_window))
    return ranked.where(col("position") <= k)


def exact_search(docs: DataFrame, probes: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` documents with the highest ``cosine`` similarity to each probe."""
    results = [_scan(docs, block, k) for block in _iter_probe_blocks(probes)]
    return reduce(DataFrame.union, results).select(_RESULT_COLUMNS)


class VectorIndex:
    """An inverted file (IVF) index that groups vectors into k-means cells, so a search scans few.

    An index of n vectors has about sqrt(n) cells, capped at `max_cells` to bound the centroids held
    in memory. The clustering only affects how much data a search reads, so k-means does not need
    to converge within `n_passes` iterations.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_cells: int = 16_384, n_passes: int = 5
    ):
        self.table = Table(spark, path, partition_by=["kind"])
        self._max_cells = max_cells
        self._n_passes = n_passes

    def build(self, docs: DataFrame, version: LoadId | None = None) -> None:
        """Index `docs`, overwriting any existing index and recording `version` in the table."""
        self.table.overwrite(
            self._in_cells(measure(docs.select("doc_id", "embedding"))), version
        )

    def add(self, docs: DataFrame) -> None:
        """Add documents to the existing cells, skipping any already indexed or removed."""
        new_docs = self._unknown(
            docs.select("doc_id", "embedding"), ["member", "removed"]
        )
        if new_docs.n_rows:
            self.table.append(self._in_cells(new_docs, self._centres()))

    def remove(self, ids: DataFrame) -> None:
        """Write a tombstone for each ``doc_id``, so that a replayed load cannot reinsert it."""
        ids_to_remove = self._unknown(ids.select("doc_id").distinct(), ["removed"])
        if ids_to_remove.n_rows:
            tombstones = ids_to_remove.rows.withColumn("kind", lit("removed"))
            empty_df = self.table.read(kind=[])
            self.table.append(
                empty_df.unionByName(tombstones, allowMissingColumns=True)
            )

    def search(self, probes: DataFrame, k: int = 10, n_cells: int = 8) -> DataFrame:
        """Return each probe's approximate `k` nearest documents, starting from `n_cells` cells.

        The number of cells scanned for a probe doubles until it has `k` results, all from the
        nearer half of those cells. A probe with no close neighbours therefore reads more data
        instead of losing recall.
        """
        centroids = self._centres()
        tombstones = self.table.read(kind=["removed"]).select("doc_id")
        docs = adaptive_join(
            self.table.read(kind=["member"]), tombstones, ["doc_id"], "left_anti"
        )
        results = [
            _expand_search(docs, block, centroids, k, n_cells)
            for block in _iter_probe_blocks(probes)
        ]
        return reduce(DataFrame.union, results).select(_RESULT_COLUMNS)

    def _centres(self) -> np.ndarray:
        """Load the centroids as a matrix in which row i is the centroid of cell i."""
        centroids = self.table.read(kind=["centre"]).toArrow().sort_by("cell")
        if centroids["cell"].to_pylist() != list(range(len(centroids))):
            raise ValueError(
                f"The cells of {self.table.path} have gaps; build it again."
            )
        return np.array(centroids["embedding"].to_pylist())

    def _unknown(self, rows: DataFrame, kinds: list[str]) -> Measured:
        stored_ids = self.table.read(kind=kinds).select("doc_id")
        matched_ids = adaptive_join(
            stored_ids, rows.select("doc_id"), ["doc_id"], "left_semi"
        )
        return measure(adaptive_join(rows, matched_ids, ["doc_id"], "left_anti"))

    def _in_cells(
        self, docs: Measured, centroids: np.ndarray | tuple = ()
    ) -> DataFrame:
        """Build index rows for `docs`. If no centroids are given, train and include them too."""
        rows = docs.rows.select(lit(0).alias("cell"), "*", lit("member").alias("kind"))
        if docs.n_rows == 0:
            return rows
        centroid_rows = rows.limit(0)
        if not len(centroids):
            n_cells = min(self._max_cells, math.isqrt(docs.n_rows))
            points = with_clusters(
                docs, n_cells, initMode="random", maxIter=self._n_passes
            )
            means = compute_centroids(points).toArrow().sort_by("cluster")["centre"]
            means = means.cast(pa.list_(pa.float32()))
            centroids = np.array(means.to_pylist())
            centroid_table = pa.table(
                {"cell": np.arange(len(means), dtype=np.int32), "embedding": means}
            )
            centroid_rows = rows.sparkSession.createDataFrame(
                centroid_table
            ).withColumn("kind", lit("centre"))
        cell = nearest_centroid(col("embedding"), centroids).centre_no.cast("int")
        members = checkpoint(rows.withColumn("cell", cell)).repartitionByRange(
            "cell", "doc_id"
        )
        index_rows = members.unionByName(centroid_rows, allowMissingColumns=True)
        return index_rows.sortWithinPartitions("kind", "cell")


def _expand_search(
    docs: DataFrame, probes: pa.Table, centroids: np.ndarray, k: int, n_cells: int
) -> DataFrame:
    """Scan cells nearest first, doubling their number each round for the unfinished probes.

    A probe is finished once it has `k` results, all from the nearer half of the scanned cells.
    """
    if not len(probes) or not len(centroids):
        return _scan(docs.limit(0), probes, k)
    results, n_scanned = None, 0
    while len(probes) and n_scanned < len(centroids):
        cell_order = squared_centroid_distances(
            centroids, to_unit_matrix(probes["embedding"])
        ).argsort(kind="stable")
        ranks = cell_order.argsort().astype(np.int32)
        ranks[(ranks < n_scanned) | (ranks >= n_cells)] = -1
        cells_to_scan = np.flatnonzero((ranks >= 0).any(axis=0)).tolist()
        results = _scan(
            docs.where(col("cell").isin(cells_to_scan)), probes, k, ranks, results
        )
        near_counts = (
            results.where(col("cell_rank") < n_cells // 2).groupBy("probe_id").count()
        )
        finished_ids = (
            near_counts.where(col("count") == k).toArrow()["probe_id"].to_numpy()
        )
        probes = probes.filter(~np.isin(probes["probe_id"].to_numpy(), finished_ids))
        n_scanned, n_cells = n_cells, 2 * n_cells
    return results


def _iter_probe_blocks(probes: DataFrame) -> Iterator[pa.Table]:
    """Yield the probes in blocks of about `_PROBES_PER_BLOCK`. Always yields at least one block."""
    measured = measure(probes.select("probe_id", "embedding"))
    n_blocks = max(1, math.ceil(measured.n_rows / _PROBES_PER_BLOCK))
    for block_id in range(n_blocks):
        yield measured.rows.where(
            pmod(xxhash64("probe_id"), lit(n_blocks)) == block_id
        ).toArrow()


def _scan(
    docs: DataFrame,
    probes: pa.Table,
    k: int,
    ranks: np.ndarray | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Score `docs`, merge with the `earlier` results, and return the top `k` per probe.

    If given, `ranks` holds each cell's rank for each probe; a rank of -1 skips that cell for that
    probe.
    """
    probe_broadcast = docs.sparkSession.sparkContext.broadcast((probes, ranks))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, cell_ranks = probe_broadcast.value
        for batch in batches:
            if cell_ranks is None:
                yield from _top_k_pairs(
                    batch.sort_by("doc_id"), block, np.zeros(len(block), int), k
                )
                continue
            batch = batch.sort_by([("cell", "ascending"), ("doc_id", "ascending")])
            cells = np.unique(batch["cell"], return_index=True, return_counts=True)
            for cell, offset, count in zip(*cells):
                yield from _top_k_pairs(
                    batch.slice(offset, count), block, cell_ranks[:, cell], k
                )

    pairs = docs.mapInArrow(
        score_batches, "probe_id bigint, doc_id bigint, cosine double, cell_rank int"
    )
    if earlier is not None:
        pairs = pairs.union(earlier.drop("position"))
    results = checkpoint(rank_by_cosine(pairs, "probe_id", "doc_id", k))
    probe_broadcast.unpersist()
    return results


def _top_k_pairs(
    docs: pa.RecordBatch, probes: pa.Table, ranks: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    probes = probes.filter(ranks >= 0)
    ranks = ranks[ranks >= 0]
    if len(probes):
        probe_matrix = to_unit_matrix(probes["embedding"])
        doc_matrix = to_unit_matrix(docs["embedding"])
        probe_idx, doc_idx = pop_top_k(cosine_matrix(probe_matrix, doc_matrix), k)
        yield pa.record_batch(
            {
                "probe_id": probes["probe_id"].to_numpy()[probe_idx],
                "doc_id": docs["doc_id"].take(doc_idx),
                "cosine": rowwise_dot(probe_matrix[probe_idx], doc_matrix[doc_idx]),
                "cell_rank": ranks[probe_idx].astype(np.int32),
            }
        )
