"""Exact cosine similarity self-join of embeddings, using epsilon grid order.

Based on Böhm et al., "Epsilon Grid Order: An Algorithm for the Similarity Join on Massive
High-Dimensional Data" (2001). For unit vectors, a minimum cosine similarity is equivalent to a
maximum distance epsilon. Vectors are projected onto their top principal axes, which never increases
distances, and sorted by their cell in a grid of width epsilon. Two ranges of the sorted sequence
are joined recursively, and pruned if their bounding boxes are more than epsilon apart.

The recursion runs as Spark joins down to equal-sized blocks, then continues in a single task for
each remaining block pair. Tasks return link counts and spanning edges, never the full set of pairs.
Pruning is data-dependent: if vectors are spread uniformly over many dimensions, no range can be
pruned and the cost is quadratic, though evenly balanced across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    mode,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from threshmill.functions.common import floor_divide
from threshmill.functions.vectors import is_valid_embedding
from threshmill.llm.corpus import flatten_to_numpy
from threshmill.llm.rows import create_literal_df, assign_component_ids
from threshmill.operators.components import connected_components, merge_roots
from threshmill.operators.joins import lookup
from threshmill.operators.ordered import aggregate_before
from threshmill.scratch import materialize

_VALUES_PER_BLOCK = 1 << 20
_FAN_OUT = 8
_LEAF_SIZE = 512
# Much larger than any floating-point error, so rounding never causes a close pair to be pruned.
_TOLERANCE = 1e-9


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    n_axes: int = 8,
    block_size: int | None = None,
) -> DataFrame:
    """Cluster rows by linking all pairs whose ``embedding`` cosine is at least `threshold`.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to
    it), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether its id
    equals ``component_id``). Cosine similarity is computed in double precision. Each task joins two
    blocks, which by default hold about a million values each.

    Embeddings that are null, empty, all zeros, or contain a null or non-finite value are never
    linked, nor are embeddings of different dimensions. Duplicate rows are linked to each other. A
    null id is used as ``component_id``, and marked as kept, only if the component has no non-null
    id. Other columns are ignored, and empty input gives empty output.
    """
    if not -1 <= threshold < 1:
        raise ValueError("The threshold must be from -1 to below 1.")
    embedding = col("embedding")
    dedup_key = struct(xxhash64(embedding), xxhash64(lit(1), embedding))
    keyed_df = vectors.select(
        "vec_id",
        embedding,
        when(is_valid_embedding(embedding, F.size(embedding)), dedup_key).alias("key"),
    )
    points_df = materialize(
        keyed_df.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.first(embedding).alias("embedding"),
            F.count("*").alias("n_copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumns(
            {"width": F.size(embedding), "point": monotonically_increasing_id()}
        )
    )
    epsilon = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    axes = _compute_principal_axes(points_df, n_axes)
    block_size = block_size or max(1, _VALUES_PER_BLOCK // len(axes))
    grid_df = materialize(_assign_grid_blocks(points_df, axes, epsilon, block_size))

    def join_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("rank")
        dims = table["width"].to_numpy()
        joins = (
            _BlockPairJoin(table.filter(dims == dim), threshold, epsilon)
            for dim in np.unique(dims)
        )
        return pa.concat_tables([join.links() for join in joins])

    links_df = materialize(
        _close_blocks(grid_df, n_axes, epsilon, math.ceil(grid_df.count() / block_size))
        .withColumn("block", explode(array_distinct(array("a", "b"))))
        .join(grid_df, "block")
        .groupBy("a", "b")
        .applyInArrow(join_block_pair, "point bigint, root bigint, n_links bigint")
    )
    roots = connected_components(links_df.select("point", "root"))
    degrees_df = links_df.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    components_df = (
        assign_component_ids(points_df.drop("embedding", "width"), "point", roots)
        .join(degrees_df, "point", "left")
        .select(
            "key",
            "component_id",
            (zeroifnull("n_links") + col("n_copies") - 1).alias("n"),
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup(keyed_df.drop("embedding"), components_df, ["key"], "left").select(
        "vec_id",
        zeroifnull("n").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _compute_principal_axes(points_df: DataFrame, n_axes: int) -> np.ndarray:
    """Return orthonormal PCA axes as columns, fitted on unit vectors of the modal dimension."""
    dim = points_df.agg(mode("width", deterministic=True)).first()[0] or 1

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [
                    _normalize_rows(_to_scaled_matrix(batch["embedding"])),
                    np.ones(len(batch)),
                ]
            )
            moments += augmented.T @ augmented
        indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            [indices, moments.ravel()[indices]], names=["place", "value"]
        )

    embeddings_df = points_df.where(col("width") == dim).select("embedding")
    moments_df = (
        embeddings_df.mapInArrow(
            compute_partition_moments, "place bigint, value double"
        )
        .groupBy("place")
        .sum("value")
    )
    moments = np.zeros((dim + 1, dim + 1))
    np.put(moments, *(column.to_numpy() for column in moments_df.toArrow().columns))
    sums = moments[-1, :-1]
    count = max(moments[-1, -1], 1)
    _, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(sums, sums) / count)
    return np.pad(axes[:, ::-1], [(0, 0), (0, n_axes)])[:, :n_axes]


def _assign_grid_blocks(
    points_df: DataFrame, axes: np.ndarray, epsilon: float, size: int
) -> DataFrame:
    """Add each point's projection (``place``), grid-order ``rank`` and ``block`` of `size` rows."""

    def project(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        projections = np.zeros((len(dims), axes.shape[1]))
        for dim in np.unique(dims):
            unit_vectors = _normalize_rows(
                _to_scaled_matrix(embeddings.filter(dims == dim))
            )
            projections[dims == dim] = unit_vectors[:, : len(axes)] @ axes[:dim]
        return pa.array(list(projections), pa.list_(pa.float64()))

    projected_df = (
        points_df.drop("key", "first_id")
        .withColumn("place", arrow_udf(project, "array<double>")("embedding"))
        .withColumn("cell", transform("place", lambda x: floor(x / epsilon)))
        .withColumn("one", lit(1))
    )
    return (
        aggregate_before(
            projected_df, [], ["width", "cell", "place", "point"], F.sum, "one", "rank"
        )
        .withColumn("rank", zeroifnull("rank"))
        .withColumn("block", floor_divide(col("rank"), size))
        .drop("cell", "one")
    )


def _close_blocks(
    sequence: DataFrame, n_axes: int, epsilon: float, n_blocks: int
) -> DataFrame:
    """Return the block pairs ``a`` <= ``b`` that remain after top-down bounding-box pruning."""

    def aggregate_bounds(low_col: str, high_col: str) -> list[Column]:
        return [
            array(*(F.min(col(low_col)[i]) for i in range(n_axes))).alias("low"),
            array(*(F.max(col(high_col)[i]) for i in range(n_axes))).alias("high"),
        ]

    def axis_distance(axis: int) -> Column:
        gaps = (col(f"low_{x}")[axis] - col(f"high_{y}")[axis] for x, y in ("ab", "ba"))
        return greatest(*gaps, lit(0.0))

    block_bounds_df = materialize(
        sequence.groupBy("block").agg(*aggregate_bounds("place", "place"))
    )
    pairs_df = create_literal_df(sequence.sparkSession, [(0, 0)], "a bigint, b bigint")
    span = 1
    while span < n_blocks:
        span *= _FAN_OUT
    while span := span // _FAN_OUT:
        ranges = block_bounds_df.groupBy(floor_divide(col("block"), span).alias("part"))
        ranges = ranges.agg(*aggregate_bounds("low", "high")).select(
            "*", floor_divide(col("part"), _FAN_OUT)
        )
        for side in "ab":
            side_df = ranges.toDF(f"part_{side}", f"low_{side}", f"high_{side}", side)
            pairs_df = pairs_df.join(side_df, side)
        is_close = sum(axis_distance(i) ** 2 for i in range(n_axes)) <= epsilon**2
        pairs_df = (
            pairs_df.where("part_a <= part_b")
            .where(is_close)
            .select("part_a", "part_b")
        )
        pairs_df = materialize(pairs_df.toDF("a", "b"))
    return pairs_df


class _BlockPairJoin:
    """In-memory similarity join of two blocks, or self-join of a single block.

    Rows must be sorted in grid order and have the same embedding dimension.
    """

    def __init__(self, rows: pa.Table, threshold: float, epsilon: float):
        self._threshold = threshold
        self._epsilon = epsilon
        self._points = rows["point"].to_numpy()
        self._weights = rows["n_copies"].to_numpy()
        self._vectors = _to_scaled_matrix(rows["embedding"])
        self._squares = np.vecdot(self._vectors, self._vectors)
        self._coarse = _normalize_rows(self._vectors).astype(np.float32)
        self._scratch = np.empty((_LEAF_SIZE, _LEAF_SIZE), np.float32)
        self._places = flatten_to_numpy(rows["place"]).reshape(len(rows), -1)
        self._n_links = np.zeros(len(rows), np.int64)
        self._root = np.arange(len(rows))
        block_ids = rows["block"].to_numpy()
        self._sides = [
            range(*block_ids.searchsorted(rows[side][0].as_py() + np.arange(2)))
            for side in "ab"
        ]

    def links(self) -> pa.Table:
        """Return each linked ``point`` with its ``n_links`` and ``root`` within this block pair."""
        if all(self._sides):
            self._join(*self._sides)
        columns = [self._points, self._points[self._root], self._n_links]
        return pa.table(columns, names=["point", "root", "n_links"]).filter(
            self._n_links > 0
        )

    def _join(self, first: range, second: range) -> None:
        if len(first) < len(second):
            first, second = second, first
        a = slice(first.start, first.stop)
        b = slice(second.start, second.stop)
        if self._are_distant(self._places[a], self._places[b]):
            return
        if len(first) <= _LEAF_SIZE:
            self._screen(a, b)
            return
        left = first[: len(first) // 2]
        right = first[len(first) // 2 :]
        self_join_pairs = [(left, left), (left, right), (right, right)]
        for pair in (
            self_join_pairs if first == second else [(left, second), (right, second)]
        ):
            self._join(*pair)

    def _are_distant(self, a: np.ndarray, b: np.ndarray) -> bool:
        gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
        return np.linalg.norm(gaps.clip(0)) > self._epsilon

    def _screen(self, a: slice, b: slice) -> None:
        """Prefilter in float32, then compare the few remaining vectors in double precision.

        The prefilter lowers the threshold by the worst-case rounding error, so no match is lost.
        """
        buffer = self._scratch[: a.stop - a.start, : b.stop - b.start]
        cosines = np.matmul(self._coarse[a], self._coarse[b].T, out=buffer)
        min_cosine = (
            self._threshold - (self._coarse.shape[1] + 2) * np.finfo(np.float32).eps
        )
        if len(row_indices := np.flatnonzero(cosines.max(axis=1) >= min_cosine)):
            col_indices = np.flatnonzero(cosines[row_indices].max(axis=0) >= min_cosine)
            self._compare(a.start + row_indices, b.start + col_indices, a == b)

    def _compare(self, a: np.ndarray, b: np.ndarray, is_self_join: bool) -> None:
        dot_products = self._vectors[a] @ self._vectors[b].T
        is_linked = (
            dot_products / np.sqrt(np.outer(self._squares[a], self._squares[b]))
            >= self._threshold
        )
        if is_self_join:
            is_linked &= a[:, None] < b
        self._n_links[a] += is_linked @ self._weights[b]
        self._n_links[b] += self._weights[a] @ is_linked
        i, j = np.nonzero(is_linked & (self._root[a][:, None] != self._root[b]))
        self._root = merge_roots(self._root, np.stack([a[i], b[j]]))


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length embeddings as rows, scaled by powers of two so squares cannot overflow."""
    matrix = (
        flatten_to_numpy(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
