"""Approximate similarity search using MinHash LSH banding (Broder, 1997).

Each document is shuffled as a few dozen band keys instead of individual shingles, which makes this
several times cheaper than the exact search. Documents that share a key are candidates, and each
candidate pair is verified exactly. Pairs are generated only in small buckets; documents in an
oversized bucket fall back to the exact search, so no candidate is ever dropped.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, explode, first

from threshmill.functions.hashing import fingerprint
from threshmill.operators.hash_filter import BloomFilter
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.operators.near_copies.linking import find_exact_edges
from threshmill.operators.near_copies.passage_index import PassageIndex
from threshmill.operators.near_copies.similarity import (
    Similarity,
    rename_for_side,
    verify_pairs,
    explode_bands,
    shingle_sets,
    minhash_signatures,
)
from threshmill.scratch import Measured, checkpoint, measure

# About one in this many unshared keys is a Bloom filter false positive and is shuffled needlessly.
_FILTER_BITS = 32


class MinHashLSHSearch:
    """MinHash LSH buckets over the distinct texts in `docs`, each identified by its lowest id.

    The input is scanned twice, so that shingles are stored only for documents with a candidate.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity = Similarity()):
        self._threshold = similarity.threshold
        docs = docs.select("doc_id", "text")
        signatures = (
            minhash_signatures(
                docs.withColumn("content", fingerprint(col("text"))), similarity
            )
            .groupBy("content")
            .agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands"))
        )
        band_keys = explode_bands(checkpoint(signatures))
        self._buckets = measure(
            band_keys.groupBy("band")
            .agg(count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id"))
            .where("n_docs > 1")
            .withColumn("crowded", col("n_docs") > similarity.max_bucket)
        )
        shared_buckets = self._buckets.drop("n_docs", "first_doc_id")
        self._members = checkpoint(_filter_by_buckets(band_keys, shared_buckets))
        candidate_docs = adaptive_join(
            docs, self._members.select("doc_id").distinct(), ["doc_id"]
        )
        self._sets = checkpoint(shingle_sets(candidate_docs, similarity))

    def crowded_buckets(self) -> DataFrame:
        """Return the oversized buckets, whose documents fall back to the exact search."""
        return self._buckets.rows.where("crowded").drop("crowded")

    def similar_pairs(self) -> DataFrame:
        """Return nearly all pairs ``doc_a`` < ``doc_b`` whose ``jaccard`` meets the threshold."""
        pairs = self._small_bucket_pairs()
        exact_index = self._crowd()
        return (
            pairs.union(exact_index.similar_pairs()).distinct()
            if exact_index
            else pairs
        )

    def links(self) -> DataFrame:
        """Return edges that form the same connected components as `similar_pairs`.

        Large clusters need far fewer edges than they have similar pairs.
        """
        pairs = self._small_bucket_pairs().drop("jaccard")
        exact_index = self._crowd()
        return pairs.union(find_exact_edges(exact_index)) if exact_index else pairs

    def _small_bucket_pairs(self) -> DataFrame:
        candidates = (
            self._members.where("NOT crowded")
            .groupBy("band")
            .agg(collect_list("doc_id").alias("ids"))
            .select("ids", explode("ids").alias("doc_a"))
            .select("doc_a", explode("ids").alias("doc_b"))
            .where("doc_a < doc_b")
            .distinct()
        )
        # Small buckets yield few candidates per document, so neither join has a hot key.
        for side in "ab":
            candidates = candidates.join(
                rename_for_side(self._sets, side).hint("merge"), f"doc_{side}"
            )
        return verify_pairs(candidates, self._threshold)

    def _crowd(self) -> PassageIndex | None:
        if self.crowded_buckets().isEmpty():
            return None
        ids = self._members.where("crowded").select("doc_id").distinct()
        return PassageIndex(
            checkpoint(adaptive_join(self._sets, ids, ["doc_id"])), self._threshold
        )


def _filter_by_buckets(band_keys: DataFrame, buckets: Measured) -> DataFrame:
    """Keep the `band_keys` found in `buckets`. Most are not, and are dropped before any shuffle."""
    if not buckets.fits_broadcast:
        bloom_filter = BloomFilter(
            buckets.rows.select("band"), buckets.n_rows, _FILTER_BITS
        )

        def may_be_shared(bands: pa.Array) -> pa.Array:
            return pa.array(bloom_filter.may_hold(bands.to_numpy()))

        band_keys = band_keys.where(arrow_udf(may_be_shared, "boolean")("band"))
    return lookup(band_keys, buckets, ["band"])
