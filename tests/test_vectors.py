"""Compare vector search, topic clustering and semantic deduplication with brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    write_tables,
    read_published_table,
)
from threshmill.operators import vector_graph, vector_search
from threshmill.operators.components import ConvergenceError
from threshmill.operators.topics import find_topics
from threshmill.operators.vector_graph import build_knn_graph, mark_semantic_duplicates
from threshmill.plans import vectors, vectors_sql
from threshmill.sources.catalog import read_table


@pytest.fixture(scope="module")
def clumped(tmp_path_factory):
    """Skewed vectors: a third identical, a third nearly identical, the rest in small clusters."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 64))
    embeddings = np.vstack(
        [
            np.tile(centroids[0], (3500, 1)),
            centroids[1] + rng.normal(size=(3500, 64)) * 1e-5,
            centroids[rng.integers(0, 200, 3500)] + rng.normal(size=(3500, 64)) * 0.4,
        ]
    )
    return write_tables(
        tmp_path_factory.mktemp("clumped"),
        doc_vectors=list(enumerate(rng.permutation(embeddings).tolist())),
        probe_vectors=list(enumerate(centroids[:20].tolist())),
    )


@pytest.fixture(scope="module")
def shapeless(tmp_path_factory):
    """Independent random vectors: the worst case for any index."""
    rows = list(enumerate(np.random.default_rng(1).normal(size=(8030, 64)).tolist()))
    data_dir = tmp_path_factory.mktemp("shapeless")
    return write_tables(data_dir, doc_vectors=rows[30:], probe_vectors=rows[:30])


@pytest.fixture(params=["large", "awkward", "clumped", "shapeless"])
def data(request):
    return request.getfixturevalue(request.param)


def load_unit_vectors(data_dir, table_name="doc_vectors"):
    unit_vectors = {}
    for vector_id, embedding in sorted(
        fetch_sql_rows(data_dir, f"FROM {table_name}"), key=lambda row: row[0]
    ):
        vector = np.array(embedding or [], dtype=float)
        if len(vector) == 64 and np.isfinite(vector).all() and vector.any():
            unit_vectors[vector_id] = vector / np.linalg.norm(vector)
    return unit_vectors


def compute_precision_at_k(result, queries, docs, k):
    """Validate each query's ranking and return the fraction of results in the true top k."""
    rankings = defaultdict(list)
    for query_id, rank, neighbor_id, cosine in sorted(collect_rows(result)):
        assert rank == len(rankings[query_id]) + 1
        assert cosine == pytest.approx(queries[query_id] @ docs[neighbor_id], abs=1e-12)
        assert queries is not docs or query_id != neighbor_id
        rankings[query_id].append((-cosine, neighbor_id))
    matrix, hits = np.array(list(docs.values())), 0
    for query_id, vector in queries.items():
        ranking = rankings[query_id]
        assert ranking == sorted(set(ranking)) and len(ranking) == k
        cutoff_rank = k + (queries is docs)
        min_cosine = np.partition(matrix @ vector, -cutoff_rank)[-cutoff_rank] - 1e-6
        hits += sum(-neg_cosine >= min_cosine for neg_cosine, _ in ranking)
    return hits / (k * len(queries))


def test_index_search(spark, data, tmp_path):
    neighbors = collect_rows(
        vectors.nearest_neighbors_approx(spark, data, str(tmp_path))
    )
    assert (
        compute_precision_at_k(
            neighbors,
            load_unit_vectors(data, "probe_vectors"),
            load_unit_vectors(data),
            10,
        )
        >= 0.9
    )
    assert_same_rows(
        vectors.nearest_neighbors_approx(spark, data, str(tmp_path)), neighbors
    )
    assert len(list(tmp_path.glob("**/index/write=*"))) == 1


def test_index_scores_fewer_than_half_of_all_pairs(spark, large, tmp_path, monkeypatch):
    original_scan = vector_search._scan
    probes_per_cell = []

    def spy_scan(docs, probes, k, ranks, earlier):
        probes_per_cell.append((ranks >= 0).sum(axis=0))
        return original_scan(docs, probes, k, ranks, earlier)

    monkeypatch.setattr(vector_search, "_scan", spy_scan)
    probes = load_unit_vectors(large, "probe_vectors")
    docs = load_unit_vectors(large)
    neighbors = vectors.nearest_neighbors_approx(spark, large, str(tmp_path))
    assert compute_precision_at_k(neighbors, probes, docs, 10) >= 0.9
    cells = collect_rows(
        read_published_table(spark, tmp_path / "index")
        .where("kind = 'member'")
        .select("cell")
    )
    assert sum(probes_per_cell)[np.array(cells)].sum() < len(probes) * len(docs) / 2


def test_index_is_refreshed_when_vectors_change(spark, tmp_path):
    vector = np.ones(64).tolist()
    for doc_id in (1, 2):
        data_dir = write_tables(
            tmp_path, doc_vectors=[(doc_id, vector)], probe_vectors=[(0, vector)]
        )
        assert (
            vectors.nearest_neighbors_approx(
                spark, data_dir, f"{tmp_path}/out"
            ).first()[2]
            == doc_id
        )


@pytest.mark.parametrize("built_on", ["2025-03-16", "2000-01-01"])
def test_index_update_applies_deletes_and_ignores_replays(
    spark, sample, tmp_path, built_on
):
    deleted_query = """
        SELECT doc_id FROM doc_changes WHERE op IN ('upsert', 'delete') GROUP BY doc_id
        HAVING last(op ORDER BY changed_at, change_id) = 'delete'"""
    deleted_ids = {doc_id for (doc_id,) in fetch_sql_rows(sample, deleted_query)}
    docs = {
        doc_id: vector
        for doc_id, vector in load_unit_vectors(sample).items()
        if doc_id not in deleted_ids
    }
    neighbors = collect_rows(
        vectors.update_vector_index(spark, sample, str(tmp_path), built_on=built_on)
    )
    assert (
        compute_precision_at_k(
            neighbors, load_unit_vectors(sample, "probe_vectors"), docs, 10
        )
        >= 0.9
    )
    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(
        vectors.update_vector_index(spark, sample, str(tmp_path), n_loads=1), neighbors
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_find_topics_raises_if_not_converged(spark, shapeless):
    with pytest.raises(ConvergenceError):
        find_topics(read_table(spark, shapeless, "doc_vectors"), max_passes=1)


def test_exact_search_with_multiple_probe_blocks(spark, sample, monkeypatch):
    monkeypatch.setattr(vector_search, "_PROBES_PER_BLOCK", 16)
    result = vectors.nearest_neighbors(spark, sample)
    assert_matches_sql(result, sample, vectors_sql.NEAREST_DOCUMENTS)


def test_neighbor_graph(spark, data):
    docs = load_unit_vectors(data)
    assert (
        compute_precision_at_k(
            vectors.neighbor_graph_approx(spark, data), docs, docs, 5
        )
        >= 0.8
    )


def test_knn_graph_returns_k_neighbors_per_document_with_small_cells(spark, sample):
    valid_df = vector_search.filter_valid_vectors(
        read_table(spark, sample, "doc_vectors")
    )
    docs = load_unit_vectors(sample)
    graph = build_knn_graph(valid_df, min_recall=0.3, overlap=(1,), max_cell=24)
    assert compute_precision_at_k(graph, docs, docs, 5) > 0.3


def test_handles_fewer_documents_than_k(spark, tmp_path):
    rows = list(enumerate(np.eye(3, 64).tolist()))
    data_dir = write_tables(tmp_path, doc_vectors=rows, probe_vectors=rows[:1])
    assert vectors.neighbor_graph_approx(spark, data_dir).count() == 6
    assert vectors.nearest_neighbors_approx(spark, data_dir).count() == 3
    assert [
        row[2] for row in collect_rows(vectors.cluster_vectors(spark, data_dir))
    ] == [0, 0, 0]


def test_semantic_deduplication(spark, data):
    docs = load_unit_vectors(data)
    matrix = np.array(list(docs.values()))
    duplicate_ids = {
        key for i, key in enumerate(docs) if (matrix[:i] @ matrix[i] >= 0.95).any()
    }
    rows = collect_rows(vectors.dedup_semantic(spark, data))
    assert sorted(row[0] for row in rows) == list(docs)
    for doc_id, keep, original_id, cosine in rows:
        if keep:
            assert original_id is None and cosine is None
        else:
            assert original_id < doc_id and cosine >= 0.95
            assert cosine == pytest.approx(docs[doc_id] @ docs[original_id], abs=1e-12)
    retained_ids = {row[0] for row in rows if row[1]}
    assert len({docs[key].tobytes() for key in retained_ids}) == len(retained_ids)
    assert len(retained_ids & duplicate_ids) <= math.ceil(len(duplicate_ids) / 10)


@pytest.mark.parametrize("max_cell", [3072, 60])
def test_finds_duplicates_just_above_threshold(spark, tmp_path, max_cell):
    originals, orthogonal = np.linalg.qr(
        np.random.default_rng(2).normal(size=(12_000, 64, 2))
    ).Q.T
    duplicates = 0.951 * originals + math.sqrt(1 - 0.951**2) * orthogonal
    rows = list(enumerate(np.hstack([originals, duplicates]).T.tolist()))
    vectors_df = read_table(
        spark, write_tables(tmp_path, doc_vectors=rows), "doc_vectors"
    )
    assert (
        mark_semantic_duplicates(vectors_df, max_cell=max_cell)
        .where("NOT keep")
        .count()
        >= 0.9 * 12_000
    )


def test_repartitions_vector_space_until_recall_target_is_met(
    spark, tmp_path, monkeypatch
):
    originals, orthogonal = np.linalg.qr(
        np.random.default_rng(3).normal(size=(2000, 64, 2))
    ).Q.T
    duplicates = 0.951 * originals + math.sqrt(1 - 0.951**2) * orthogonal
    rows = list(enumerate(np.hstack([originals, duplicates]).T.tolist()))
    vectors_df = read_table(
        spark, write_tables(tmp_path, doc_vectors=rows), "doc_vectors"
    )
    assert (
        mark_semantic_duplicates(vectors_df, overlap=(1,)).where("NOT keep").count()
        >= 0.9 * 2000
    )
    monkeypatch.setattr(vector_graph, "_MAX_CARVINGS", 1)
    with pytest.raises(ConvergenceError):
        mark_semantic_duplicates(vectors_df, overlap=(1,))


def best_kmeans_cost(points, k=16, n_runs=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_runs):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            sq_distances = np.maximum(2 - 2 * (points @ centroids.T).max(axis=1), 0)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(30):
            labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
                axis=1
            )
            for cluster in set(labels):
                centroids[cluster] = points[labels == cluster].mean(axis=0)
        costs.append(((points - centroids[labels]) ** 2).sum())
    return min(costs)


def test_topic_clustering(spark, data, tmp_path):
    docs = load_unit_vectors(data)
    result = sorted(collect_rows(vectors.cluster_vectors(spark, data, str(tmp_path))))
    ids, labels, distances = map(np.array, zip(*result))
    assert list(ids) == list(docs) and set(labels) <= set(range(16))
    points = np.array(list(docs.values()))
    cluster_ids, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sq_distances = np.array(
        [
            ((points - points[labels == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in cluster_ids
        ]
    )
    assert distances == pytest.approx(
        sq_distances[cluster_indices, np.arange(len(ids))], abs=1e-9
    )
    assert np.mean(distances <= sq_distances.min(axis=0) + 1e-9) >= 0.95
    assert len(ids) < 500 or distances.sum() <= 1.3 * best_kmeans_cost(points)
    centroids = read_published_table(spark, tmp_path / "centres")
    assert_same_rows(
        centroids.drop("centre"), zip(cluster_ids.tolist(), sizes.tolist())
    )
