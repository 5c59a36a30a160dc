"""Test that the grid-order similarity join matches a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import with_conflicting_columns
from tests.support import (
    simulate_large_data,
    assert_matches_sql,
    assert_same_rows,
    compute_component_roots,
)
from threshmill.llm import grid_join, queries, queries_sql
from threshmill.llm.grid_join import cluster_similar_vectors


def create_vectors_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_components(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = compute_component_roots(np.argwhere(adjacency).tolist())
    return [
        (i, int(adjacency[i].sum()) - 1, roots[i], roots[i] == i)
        for i in range(len(vectors))
    ]


def test_matches_sql_on_sample_data(spark, sample):
    actual = queries.similar_vector_components(spark, sample)
    assert_matches_sql(actual, sample, queries_sql.SIMILAR_VECTOR_COMPONENTS)


def test_loose_clusters_and_large_duplicate_groups(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 32))
    loose_clusters = centroids[rng.integers(60, size=700)] + rng.normal(
        0, 0.38, (700, 32)
    )
    tight_cluster = centroids[0] + rng.normal(0, 0.01, (400, 32))
    vectors = rng.permutation(
        np.vstack([loose_clusters, tight_cluster, centroids[[1] * 400]])
    ).astype(np.float32)
    with simulate_large_data(spark, rows_per_task=600):
        actual = cluster_similar_vectors(
            create_vectors_df(spark, enumerate(vectors)), block_size=600
        )
        assert_same_rows(actual, brute_force_components(vectors, 0.9))


def test_prunes_distant_blocks_for_low_rank_data(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 3)) @ rng.normal(size=(3, 24))
    vectors = (vectors + rng.normal(0, 0.01, vectors.shape)).astype(np.float32)
    original_close_blocks = grid_join._close_blocks
    block_pair_dfs = []

    def spy_close_blocks(*args):
        block_pair_dfs.append(original_close_blocks(*args))
        return block_pair_dfs[-1]

    monkeypatch.setattr(grid_join, "_close_blocks", spy_close_blocks)
    actual = cluster_similar_vectors(
        create_vectors_df(spark, enumerate(vectors)), 0.998, block_size=20
    )
    assert_same_rows(actual, brute_force_components(vectors, 0.998))
    assert block_pair_dfs[0].count() < 0.2 * 100 * 101 / 2


def test_edge_case_vectors_and_cosine_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, np.nan],
        [1, np.inf],
        [1, np.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1, 0, 0, 0]),
        (11, [9, 3, 3, 1]),
        (12, [9, -3, -3, -1.01]),
    ]
    rows += [
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [1e38, -0.0]),
        (21, [1e-40, 0]),
        (None, [0, 1]),
    ]
    expected = [(i, 0, i, True) for i in [*range(len(invalid_vectors)), 12, None]]
    expected += [
        (10, 1, 10, True),
        (11, 1, 10, False),
        (20, 3, 20, True),
        (20, 3, 20, True),
    ]
    expected += [(None, 3, 20, False), (21, 3, 20, False)]
    assert_same_rows(
        cluster_similar_vectors(create_vectors_df(spark, rows), block_size=3), expected
    )


@pytest.mark.parametrize("ids", [[], [7]])
def test_no_valid_vectors(spark, ids):
    actual = cluster_similar_vectors(create_vectors_df(spark, [(i, None) for i in ids]))
    assert_same_rows(actual, [(i, 0, i, True) for i in ids])
