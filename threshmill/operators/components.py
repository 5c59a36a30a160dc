"""Connected components of a graph with integer node IDs.

Edges are directed from the higher ID to the lower. Each pass redirects every edge to its target's
smallest neighbor, as in the large-star step of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), and then contracts the edges within each partition into stars. Path lengths
shrink geometrically, and no step collects all incoming edges of a node, which avoids skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from threshmill.operators.joins import lookup
from threshmill.scratch import Measured, measure, stashed
from threshmill.session import rows_per_task

_NODE_ROOT_SCHEMA = "node bigint, root bigint"


class ConvergenceError(RuntimeError):
    """Raised when an iterative job reaches its iteration limit without converging."""


def connected_components(edges: DataFrame, max_passes: int = 60) -> Measured:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest ID in its component.

    Roots have no row of their own. Raises `ConvergenceError` after `max_passes` rather than
    returning partially merged components.
    """
    src, dst = edges.columns
    directed_edges = measure(
        edges.where(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )
    n_partitions = max(
        1, math.ceil(directed_edges.n_rows / rows_per_task(edges.sparkSession))
    )
    if n_partitions == 1:
        return _build_star_graph(directed_edges.rows.coalesce(1))
    stars = _build_star_graph(
        directed_edges.rows.repartition(n_partitions, "node", "root")
    )
    for _ in range(max_passes):
        if _has_converged(stars.rows):
            return stars
        next_roots = stars.rows.groupBy("node").agg(F.min("root")).toDF("root", "next")
        joined = lookup(stars.rows, next_roots, ["root"], "left")
        # Writing to Parquet resets Catalyst's size estimate, whose digit count doubles per join.
        with stashed(
            joined.select("node", coalesce("next", "root").alias("root"))
        ) as updated_edges:
            # Each partition emits a node at most once, so no node has over n_partitions edges here.
            stars = _build_star_graph(updated_edges.repartition(n_partitions, "node"))
    raise ConvergenceError(f"Components were still merging after {max_passes} passes.")


def merge_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return each node's smallest root after a task-local union-find on 2 x N edge `endpoints`."""
    while True:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return roots
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]


def _build_star_graph(partitioned_edges: DataFrame) -> Measured:
    return measure(partitioned_edges.mapInArrow(_contract_edges, _NODE_ROOT_SCHEMA))


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    return (
        stars.select(posexplode(array("node", "root")).alias("end", "id"))
        .groupBy("id")
        .agg(bool_or(col("end") == 0).alias("points"), count("*").alias("n_edges"))
        .where("points AND n_edges > 1")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to its smallest reachable node."""
    edge_arrays = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
    roots = merge_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        [nodes[is_non_root], nodes[roots][is_non_root]], names=["node", "root"]
    )
