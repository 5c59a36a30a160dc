"""Search, cluster and deduplicate documents by embedding. Invalid vectors are filtered out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threshmill.operators import changes
from threshmill.operators.joins import adaptive_join
from threshmill.operators.topics import find_topics
from threshmill.operators.vector_graph import build_knn_graph, mark_semantic_duplicates
from threshmill.operators.vector_search import (
    VectorIndex,
    exact_search,
    filter_valid_vectors,
)
from threshmill.sources.catalog import read_spread, read_table, table_version
from threshmill.sources.outputs import Outputs
from threshmill.sources.replay import split_into_loads


def nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact top-k documents by cosine similarity for each query vector."""
    return exact_search(
        _read_doc_vectors(spark, data_dir), _read_probe_vectors(spark, data_dir), k
    )


def nearest_neighbors_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    rebuild: bool = False,
) -> DataFrame:
    """Find the approximate nearest neighbors of each query vector using a persisted index.

    Unless `rebuild` is set, an existing ``index`` is reused if the document vector files are
    unchanged or the input has no valid document vectors.
    """
    index = VectorIndex(spark, Outputs(spark, out_dir).path("index"))
    docs = _read_doc_vectors(spark, data_dir)
    version = table_version(spark, data_dir, "doc_vectors")
    if (
        rebuild
        or not index.table.exists()
        or not (index.table.has(version) or docs.isEmpty())
    ):
        index.build(docs, version)
    return index.search(_read_probe_vectors(spark, data_dir), k)


def update_vector_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 10,
    built_on: str = "2025-03-16",
    n_loads: int = 2,
) -> DataFrame:
    """Add new vectors to the persisted ``index``, remove deleted documents, then search it.

    The first run builds the index from the documents added before `built_on`. It is never rebuilt.
    """
    index = VectorIndex(spark, Outputs(spark, out_dir).path("index"))
    corpus = read_table(spark, data_dir, "corpus_docs")
    docs = _read_doc_vectors(spark, data_dir)
    if not index.table.exists():
        initial_docs = corpus.where(
            col("added_at") < lit(built_on).cast("timestamp_ntz")
        )
        index.build(
            adaptive_join(docs, initial_docs.select("doc_id"), ["doc_id"], "left_semi")
        )
    for _, load in split_into_loads(docs, "doc_id", n_loads):
        index.add(load)
    doc_versions = changes.changes_to_versions(
        read_table(spark, data_dir, "doc_changes")
    )
    index.remove(changes.newest_versions(doc_versions).where("deleted"))
    return index.search(_read_probe_vectors(spark, data_dir), k)


def neighbor_graph_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Build an approximate k-nearest-neighbor graph of the documents."""
    return build_knn_graph(_read_doc_vectors(spark, data_dir), k)


def cluster_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 16
) -> DataFrame:
    """Cluster documents into topics and write the centroids and cluster sizes to ``centres``."""
    topics = find_topics(_read_doc_vectors(spark, data_dir), k)
    Outputs(spark, out_dir).table("centres").overwrite(topics.centres)
    return topics.members


def dedup_semantic(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Flag documents whose embedding is a near-duplicate of one with a lower document id."""
    return mark_semantic_duplicates(_read_doc_vectors(spark, data_dir), threshold)


def _read_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(read_spread(spark, data_dir, "doc_vectors"))


def _read_probe_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(read_table(spark, data_dir, "probe_vectors"))
