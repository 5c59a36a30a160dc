"""Cluster documents into connected components of exact and near duplicates."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from threshmill.functions.hashing import fingerprint
from threshmill.functions.ngrams import iter_shingle_sets
from threshmill.functions.text import word_count
from threshmill.operators.components import connected_components
from threshmill.operators.exact_copies import find_exact_duplicates
from threshmill.operators.hash_filter import BloomFilter
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.operators.near_copies.linking import find_exact_edges
from threshmill.operators.near_copies.minhash import MinHashLSHSearch
from threshmill.operators.near_copies.passage_index import PassageIndex
from threshmill.operators.near_copies.similarity import (
    Similarity,
    explode_shingles,
    shingle_sets,
)
from threshmill.scratch import Measured, checkpoint, measure, materialize


def cluster_documents(
    docs: DataFrame, similarity: Similarity = Similarity(), exact: bool = True
) -> DataFrame:
    """Return each ``doc_id`` with its ``cluster_id`` (the lowest id) and ``cluster_size``.

    ``content`` is the fingerprint of the text. If `exact` is false, MinHash LSH is used, which is
    much cheaper but may occasionally miss an edge and split a cluster.
    """
    members = checkpoint(
        docs.select("doc_id", fingerprint(col("text")).alias("content"))
    )
    components = connected_components(_build_edges(docs, members, similarity, exact))
    return _assign_clusters(members.withColumn("node", col("doc_id")), components)


def clusters_by_threshold(
    docs: DataFrame, thresholds: Sequence[float]
) -> Iterator[DataFrame]:
    """Yield the exact ``cluster_id`` of each ``doc_id`` for each threshold, reusing one index.

    An edge also holds at every lower threshold, so each search starts from the clusters of the next
    higher one and compares only documents that are not yet connected.
    """
    members = checkpoint(
        docs.select("doc_id", fingerprint(col("text")).alias("content"))
    )
    duplicates = measure(find_exact_duplicates(members))
    index = _index_distinct_texts(
        docs, duplicates, Similarity(threshold=min(thresholds))
    )
    components_by_threshold = {}
    known_components = None
    for threshold in sorted(set(thresholds), reverse=True):
        edges = find_exact_edges(index.raised_to(threshold), known_components)
        components = connected_components(
            edges.union(duplicates.rows) if known_components is None else edges
        )
        # Writing to Parquet resets Catalyst's size estimate, whose number of digits would
        # otherwise multiply with every search.
        components_by_threshold[threshold] = known_components = replace(
            components, rows=materialize(components.rows)
        )
    for threshold in thresholds:
        with_roots = adaptive_join(
            members,
            components_by_threshold[threshold].renamed(node="doc_id"),
            ["doc_id"],
            "left",
        )
        yield with_roots.select(
            "doc_id", coalesce("root", "doc_id").alias("cluster_id")
        )


def update_clusters(
    clusters: DataFrame,
    docs: DataFrame,
    changes: DataFrame,
    similarity: Similarity = Similarity(),
) -> DataFrame | None:
    """Incrementally update earlier `clusters` to match what `cluster_documents` returns for `docs`.

    `changes` has the ``doc_id``, current ``text`` and ``deleted`` flag of every document that may
    have changed since. Returns None if none has. The edge search covers only the new texts, the
    clusters that lost a text, and the documents that overlap new texts enough to match one. If the
    change is too large to isolate those documents, falls back to a full recompute, which is then
    cheaper.
    """
    previous = clusters.select(
        "doc_id", "cluster_id", col("content").alias("old_content")
    )
    changed_docs = checkpoint(
        changes.select(
            "doc_id", "text", "deleted", fingerprint(col("text")).alias("content")
        )
        .join(previous, "doc_id", "left")
        .where(
            "if(cluster_id IS NULL, NOT deleted, deleted OR NOT content <=> old_content)"
        )
    )
    if changed_docs.isEmpty():
        return None
    upserts = changed_docs.where("NOT deleted")
    (n_words,) = upserts.agg(zeroifnull(F.sum(word_count(col("text"))))).first()
    shingle_filter = BloomFilter(
        explode_shingles(shingle_sets(upserts, similarity)).select("shingle"), n_words
    )
    if shingle_filter.admitted_share > similarity.threshold**2:
        return cluster_documents(docs, similarity)

    # A cluster that lost a text may split, so its members are reclustered from singletons.
    invalidated_clusters = changed_docs.select(
        "cluster_id", lit(True).alias("broken")
    ).distinct()
    old_id = when(col("broken").isNull(), col("cluster_id")).alias("old_id")
    unchanged_docs = adaptive_join(
        clusters, changed_docs.select("doc_id"), ["doc_id"], "left_anti"
    )
    members = checkpoint(
        lookup(
            unchanged_docs,
            invalidated_clusters,
            ["cluster_id"],
            "left",
            key_source=clusters,
        )
        .select("doc_id", "content", old_id)
        .unionByName(upserts.select("doc_id", "content"), allowMissingColumns=True)
    )
    exact_matches = lookup(
        members, upserts.select("content").distinct(), ["content"], "left_semi"
    )
    pending_ids = (
        members.where(col("old_id").isNull()).union(exact_matches).select("doc_id")
    )
    affected_ids = measure(
        pending_ids.union(
            _find_candidate_ids(docs, shingle_filter, similarity)
        ).distinct()
    )

    affected_members = adaptive_join(members, affected_ids, ["doc_id"], "left_semi")
    edges = _build_edges(
        adaptive_join(docs, affected_ids, ["doc_id"], "left_semi"),
        affected_members,
        similarity,
        exact=True,
    )
    components = connected_components(
        edges.union(affected_members.select("doc_id", "old_id").dropna())
    )
    return _assign_clusters(
        members.withColumn("node", coalesce("old_id", "doc_id")), components
    )


def _find_candidate_ids(
    docs: DataFrame, shingle_filter: BloomFilter, similarity: Similarity
) -> DataFrame:
    """Scan once for ids with enough shingles in `shingle_filter` to be possible near duplicates."""

    def meets_threshold(shingles: np.ndarray) -> bool:
        return (
            len(shingles) > 0
            and shingle_filter.may_hold(shingles).mean() >= similarity.threshold
        )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_shingles = iter_shingle_sets(batch["text"], similarity.shingle_words)
            yield batch.select(["doc_id"]).filter(
                np.fromiter(map(meets_threshold, doc_shingles), bool)
            )

    return docs.select("doc_id", "text").mapInArrow(filter_candidates, "doc_id bigint")


def _build_edges(
    docs: DataFrame, members: DataFrame, similarity: Similarity, exact: bool
) -> DataFrame:
    """Return edges between similar texts, and from each exact duplicate to its canonical id."""
    duplicates = measure(find_exact_duplicates(members))
    if not exact:
        return MinHashLSHSearch(docs, similarity).links().union(duplicates.rows)
    return find_exact_edges(_index_distinct_texts(docs, duplicates, similarity)).union(
        duplicates.rows
    )


def _index_distinct_texts(
    docs: DataFrame, duplicates: Measured, similarity: Similarity
) -> PassageIndex:
    distinct_texts = adaptive_join(
        docs.select("doc_id", "text"), duplicates, ["doc_id"], "left_anti"
    )
    return PassageIndex(
        checkpoint(shingle_sets(distinct_texts, similarity)), similarity.threshold
    )


def _assign_clusters(members: DataFrame, components: Measured) -> DataFrame:
    """Assign each member a cluster id and size from the connected component of its ``node``."""
    assignments = lookup(members, components, ["node"], "left").select(
        "doc_id", "content", coalesce("root", "node").alias("cluster_id")
    )
    cluster_sizes = assignments.groupBy("cluster_id").count().where("count > 1")
    return lookup(assignments, cluster_sizes, ["cluster_id"], "left").select(
        "doc_id",
        "cluster_id",
        coalesce("count", lit(1)).alias("cluster_size"),
        "content",
    )
