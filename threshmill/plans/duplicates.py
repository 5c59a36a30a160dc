"""Find and remove exact duplicates, near-duplicates and repeated spans."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from threshmill.functions.text import word_count
from threshmill.operators import changes, exact_copies, spans
from threshmill.operators.joins import adaptive_join
from threshmill.operators.near_copies import clusters
from threshmill.operators.near_copies.match_index import MatchIndex
from threshmill.operators.near_copies.minhash import MinHashLSHSearch
from threshmill.operators.near_copies.passage_index import PassageIndex
from threshmill.operators.near_copies.similarity import Similarity, shingle_sets
from threshmill.scratch import checkpoint
from threshmill.sources.catalog import read_spread, read_table, table_version
from threshmill.sources.outputs import Outputs
from threshmill.sources.replay import compute_digest

_SIMILARITY_THRESHOLDS_PCT = (90, 80, 70)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the lowest id and counting the occurrences of each text."""
    deduplicated = exact_copies.deduplicate_exact(
        read_table(spark, data_dir, "corpus_docs")
    )
    return deduplicated.select("doc_id", "lang", "source", "n_copies")


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each source's distinct texts that also appear in each other source."""
    return exact_copies.source_overlap(read_table(spark, data_dir, "corpus_docs"))


def repeated_spans(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Find spans of at least `min_words` words that also occur in a document with a lower id."""
    return spans.find_repeated_spans(
        read_spread(spark, data_dir, "corpus_docs"), min_words
    )


def near_duplicate_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Find near-duplicate pairs of distinct texts, with their exact Jaccard similarity.

    Candidate buckets are never truncated. Those too large for the approximate search fall back to
    exact search and are listed in ``crowded_buckets``.
    """
    docs = read_spread(spark, data_dir, "corpus_docs")
    search = MinHashLSHSearch(docs, Similarity.of_at_least(threshold))
    Outputs(spark, out_dir).table("crowded_buckets").overwrite(search.crowded_buckets())
    return search.similar_pairs()


def near_duplicate_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of MinHash LSH against exact search for each similarity band."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    similarity = Similarity()
    distinct_texts = exact_copies.deduplicate_exact(
        docs.select("doc_id", "text"), in_place=True
    )
    exact_index = PassageIndex(
        checkpoint(shingle_sets(distinct_texts, similarity)), similarity.threshold
    )
    exact_pairs = exact_index.similar_pairs()
    lsh_pairs = MinHashLSHSearch(docs, similarity).similar_pairs()
    # Add an uncounted placeholder row per band so that empty bands still appear in the report.
    lower_bounds = explode(lit([pct / 100 for pct in _SIMILARITY_THRESHOLDS_PCT]))
    band = coalesce(
        *(when(col("jaccard") >= pct / 100, pct) for pct in _SIMILARITY_THRESHOLDS_PCT)
    )
    return (
        exact_pairs.select("jaccard", lit(True).alias("exact"))
        .union(lsh_pairs.select("jaccard", lit(False)))
        .union(spark.range(1, numPartitions=1).select(lower_bounds, lit(None)))
        .groupBy(band.alias("band"))
        .agg(
            count_if("exact").alias("n_true"), count_if(~col("exact")).alias("n_found")
        )
        .withColumn("recall", try_divide("n_found", "n_true"))
    )


def cluster_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Cluster exact and near-duplicates into connected components, using exhaustive search."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    return clusters.cluster_documents(docs, Similarity(threshold=threshold)).drop(
        "content"
    )


def duplicate_threshold_report(
    spark: SparkSession,
    data_dir: str,
    thresholds_pct: Sequence[int] = (50, 60, 70, 80, 90),
) -> DataFrame:
    """Report retained documents and words, and the largest cluster, per similarity threshold."""
    thresholds = sorted(set(thresholds_pct))
    if not thresholds or not 0 < thresholds[0] <= thresholds[-1] <= 100:
        raise ValueError("Give at least one threshold, each from 1 to 100 percent.")
    docs = read_spread(spark, data_dir, "corpus_docs").where(col("text").isNotNull())
    word_counts = checkpoint(
        docs.select("doc_id", word_count(col("text")).alias("n_words"))
    )

    def summarize_clusters(threshold_pct: int, clustered: DataFrame) -> DataFrame:
        representatives = (
            clustered.groupBy(col("cluster_id").alias("doc_id"))
            .count()
            .join(word_counts, "doc_id")
        )
        return representatives.agg(
            lit(threshold_pct).alias("threshold_pct"),
            zeroifnull(F.sum("count")).alias("n_docs"),
            count("*").alias("n_kept"),
            zeroifnull(F.sum("n_words")).alias("words_kept"),
            zeroifnull(F.max("count")).alias("largest_cluster"),
        )

    clusterings = clusters.clusters_by_threshold(
        docs, [pct / 100 for pct in thresholds]
    )
    return reduce(DataFrame.union, map(summarize_clusters, thresholds, clusterings))


def deduplicate_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.7,
) -> DataFrame:
    """Write one document per duplicate cluster to ``kept``, and the id mapping to ``map``."""
    out = Outputs(spark, out_dir)
    docs = read_spread(spark, data_dir, "corpus_docs").where(col("text").isNotNull())
    similarity = Similarity.of_at_least(threshold)
    clustered = checkpoint(clusters.cluster_documents(docs, similarity, exact=False))
    exact_duplicates = exact_copies.find_exact_duplicates(
        clustered.where("cluster_size > 1")
    )
    outcome = (
        when(col("duplicate_of").isNotNull(), "exact_copy")
        .when(col("cluster_id") != col("doc_id"), "near_copy")
        .otherwise("kept")
    )
    id_mapping = out.table("map").overwrite(
        adaptive_join(clustered, exact_duplicates, ["doc_id"], "left").select(
            "doc_id",
            col("cluster_id").alias("kept_id"),
            col("cluster_size").alias("n_members"),
            outcome.alias("outcome"),
        )
    )
    duplicate_ids = id_mapping.where("outcome <> 'kept'").select("doc_id")
    out.table("kept").overwrite(
        adaptive_join(docs, duplicate_ids, ["doc_id"], "left_anti")
    )
    return id_mapping


def match_new_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Find the closest near-duplicate in the stored corpus for each incoming document.

    Unless `rebuild` is set, the existing ``index`` is reused when the corpus files are unchanged
    or the input corpus is empty.
    """
    index = MatchIndex(spark, Outputs(spark, out_dir).path("index"))
    corpus = read_table(spark, data_dir, "corpus_docs")
    version = table_version(spark, data_dir, "corpus_docs")
    if (
        rebuild
        or not index.table.exists()
        or not (index.table.has(version) or corpus.isEmpty())
    ):
        index.build(corpus, version)
    upserts = changes.filter_upserts(read_spread(spark, data_dir, "doc_changes"))
    distinct_upserts = upserts.select("change_id", "doc_id", "text").distinct()
    return index.best_matches(distinct_upserts, "change_id")


def update_duplicate_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored clusters from the change feed, matching a full rebuild.

    The first run stores the clusters of the base corpus as ``initial_clusters``. Each run upserts
    the feed into ``documents`` and recomputes only the affected ``clusters``. A rerun with a
    different base corpus is rejected, since all changes must come through the feed.
    """
    out = Outputs(spark, out_dir)
    corpus = read_spread(spark, data_dir, "corpus_docs")
    out.pin("corpus", compute_digest(read_table(spark, data_dir, "corpus_docs")))
    initial_table = out.table("initial_clusters")
    updated_table = out.table("clusters")
    if not initial_table.exists():
        initial_table.overwrite(clusters.cluster_documents(corpus))
    store = changes.open_document_store(spark, out.path("documents"))
    store.initialize(changes.documents_to_versions(corpus))
    change_feed = changes.changes_to_versions(
        read_table(spark, data_dir, "doc_changes")
    )
    store.upsert(change_feed, ("doc_changes", compute_digest(change_feed)))
    changed_docs = changes.newest_versions(store.versions_of(change_feed))

    current_clusters = (
        updated_table if updated_table.exists() else initial_table
    ).read()
    new_clusters = clusters.update_clusters(
        current_clusters, changes.get_current_documents(store), changed_docs
    )
    if new_clusters is not None:
        current_clusters = updated_table.overwrite(new_clusters)
    old_clusters = initial_table.read().select(
        "doc_id", col("cluster_id").alias("old_cluster_id")
    )
    comparison = current_clusters.join(old_clusters, "doc_id", "left")
    return comparison.select("doc_id", "old_cluster_id", "cluster_id", "cluster_size")
