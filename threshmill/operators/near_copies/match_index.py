"""A persisted MinHash index of a corpus, used to find near-duplicates in incoming batches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from threshmill.functions.hashing import fingerprint
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.operators.near_copies.passage_index import (
    PassageIndex,
    similarity_upper_bound,
    join_entries,
    passes_sketch_filter,
)
from threshmill.operators.near_copies.similarity import (
    Similarity,
    rename_for_side,
    verify_pairs,
    explode_bands,
    side_column_names,
    shingle_sets_with_bands,
)
from threshmill.scratch import checkpoint, measure
from threshmill.sources.table import LoadId, Table


class MatchIndex:
    """An index with one row per distinct text, holding its shingles and band keys.

    Each row stores the text's two lowest document ids, because a document must not match its own
    indexed version but may match a duplicate of it.
    """

    def __init__(
        self, spark: SparkSession, path: str, similarity: Similarity = Similarity()
    ):
        # Band keys built with different LSH parameters never match, so each combination has its
        # own table.
        lsh_params = (
            similarity.shingle_words,
            similarity.bands,
            similarity.rows_per_band,
        )
        self.table = Table(spark, "{}/words{}-bands{}x{}".format(path, *lsh_params))
        self.similarity = similarity

    def build(self, docs: DataFrame, version: LoadId | None = None) -> None:
        """Index a corpus, overwriting any existing index and recording `version` in the table."""
        # Spark also applies the rank limit before the shuffle, so a heavily duplicated text does
        # not cause skew.
        content_window = Window.partitionBy("content").orderBy("doc_id")
        distinct_texts = (
            docs.select("doc_id", "text", fingerprint(col("text")).alias("content"))
            .withColumn("rank", row_number().over(content_window))
            .where("rank <= 2")
            .groupBy("content")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.max(when(col("rank") == 2, col("doc_id"))).alias("other_id"),
                first("text").alias("text"),
            )
        )
        self.table.overwrite(
            shingle_sets_with_bands(distinct_texts.drop("content"), self.similarity),
            version,
        )

    def best_matches(self, incoming: DataFrame, key: str) -> DataFrame:
        """Return the most similar indexed near-duplicate for each row of `incoming`.

        `incoming` needs ``doc_id``, ``text`` and a unique `key` column. The result has `key`,
        ``match_doc_id`` and ``jaccard``; ties are broken by the lowest id.
        """
        probes = checkpoint(
            _to_nodes(
                shingle_sets_with_bands(incoming, self.similarity), True, key, "doc_id"
            )
        )
        stored = _to_nodes(self.table.read(), False, "doc_id", "other_id")
        probe_bands = explode_bands(probes)
        stored_bands = checkpoint(
            lookup(
                explode_bands(stored), probe_bands.select("band").distinct(), ["band"]
            )
        )
        oversized_buckets = measure(
            stored_bands.groupBy("band")
            .count()
            .where(col("count") > self.similarity.max_bucket)
        )
        # Keep only the stored texts that share a band key with the incoming batch.
        stored = measure(
            adaptive_join(stored, stored_bands.select("doc_id").distinct(), ["doc_id"])
        )

        small_bucket_bands = lookup(
            stored_bands, oversized_buckets, ["band"], "left_anti"
        ).toDF("doc_b", "band")
        candidates = (
            lookup(probe_bands.toDF("doc_a", "band"), small_bucket_bands, ["band"])
            .drop("band")
            .distinct()
        )
        pairs = candidates.join(rename_for_side(probes, "a").hint("merge"), "doc_a")
        pairs = lookup(
            pairs, stored.drop("bands").renamed(**side_column_names("b")), ["doc_b"]
        )
        matches = verify_pairs(pairs, self.similarity.threshold)
        if oversized_buckets.n_rows:
            ids = (
                lookup(probe_bands.union(stored_bands), oversized_buckets, ["band"])
                .select("doc_id")
                .distinct()
            )
            exact_search_sets = checkpoint(
                adaptive_join(probes.union(stored.rows), ids, ["doc_id"])
            )
            matches = _add_candidate_matches(
                matches, PassageIndex(exact_search_sets, self.similarity.threshold)
            )
        return _select_best_matches(matches).select(
            col("doc_a.id").alias(key), "match_doc_id", "jaccard"
        )


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """Return the best match for each incoming ``doc_a``, excluding self-matches."""
    is_self_match = col("doc_b.id") == col("doc_a.other_id")
    match_id = when(is_self_match, col("doc_b.other_id")).otherwise(col("doc_b.id"))
    return (
        pairs.where(match_id.isNotNull())
        .groupBy("doc_a")
        .agg(
            min_by(match_id, struct(-col("jaccard"), match_id)).alias("match_doc_id"),
            F.max("jaccard").alias("jaccard"),
        )
    )


def _add_candidate_matches(matches: DataFrame, index: PassageIndex) -> DataFrame:
    """Add a few similar pairs for each incoming document in `index`, including its best match.

    Each document is first compared with one stored anchor per passage. The search then continues
    only in passages where a stored document could still improve on the current best match.
    """
    # Stored documents with the same size and passages are equally similar to any other document.
    signature_window = Window.partitionBy("passage", "size", "signature").orderBy(
        "doc_id"
    )
    stored = index.entries.where("NOT doc_id.incoming")
    stored = stored.withColumn("rank", row_number().over(signature_window)).where(
        "rank <= 2"
    )
    n_rarer = (col("size") - col("rest")).alias("n_rarer")
    passage_stats = stored.groupBy("passage").agg(
        F.min(struct(n_rarer, "doc_id")).alias("anchor"),
        F.max("rest").alias("longest_rest"),
    )
    probes = lookup(index.entries.where("doc_id.incoming"), passage_stats, ["passage"])
    anchor_pairs = probes.select("doc_id", "anchor.doc_id").toDF("doc_a", "doc_b")
    initial_matches = checkpoint(matches.union(index.verify(anchor_pairs)))

    best_similarity = coalesce("jaccard", lit(index.threshold))

    def can_improve_match(upper_bound: Column, stored_id_col: str) -> Column:
        wins_tie_break = coalesce(col(stored_id_col) < col("match_doc_id"), lit(True))
        return (upper_bound > best_similarity) | (
            (upper_bound == best_similarity) & wins_tie_break
        )

    # Only a document with as few rarer shingles as the anchor can reach this bound, and among
    # those the anchor has the lowest id.
    passage_bound = least("rest", "longest_rest") / (
        col("size") + col("anchor.n_rarer")
    )
    remaining_probes = (
        adaptive_join(
            probes,
            _select_best_matches(initial_matches).withColumnRenamed("doc_a", "doc_id"),
            ["doc_id"],
            "left",
        )
        .where(can_improve_match(passage_bound, "anchor.doc_id.id"))
        .select(
            "passage", "doc_id", "size", "rest", "sketch", "jaccard", "match_doc_id"
        )
    )
    candidates = join_entries(remaining_probes, stored).where(
        can_improve_match(similarity_upper_bound(), "doc_b.id")
    )
    return initial_matches.union(
        index.verify(candidates.where(passes_sketch_filter(best_similarity)))
    )


def _to_nodes(
    sets: DataFrame, is_incoming: bool, id_col: str, other_id_col: str
) -> DataFrame:
    """Wrap ids in a common ``doc_id`` struct so that stored and incoming ids cannot collide.

    ``other_id`` is the document that an incoming text replaces, or a stored text's second copy.
    """
    node_id = struct(
        lit(is_incoming).alias("incoming"),
        col(id_col).alias("id"),
        col(other_id_col).alias("other_id"),
    )
    return sets.select(node_id.alias("doc_id"), "shingles", "bands")
