"""Exact search for new documents that are near duplicates of stored ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size, struct, zeroifnull

from threshmill.functions.batches import slice_batches
from threshmill.operators.hash_filter import BloomFilter
from threshmill.operators.near_copies.passage_index import PassageIndex, join_entries
from threshmill.operators.near_copies.similarity import explode_shingles
from threshmill.scratch import measure


def find_stored_near_duplicates(
    new_docs: DataFrame, stored_docs: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``doc_id`` of each new document whose ``shingles`` are similar to a stored one's.

    `stored_docs` is scanned once. A Bloom filter limits the search to stored documents that may
    have at least `threshold` of their shingles in `new_docs`.
    """
    (n_shingles,) = new_docs.agg(zeroifnull(F.sum(size("shingles")))).first()
    shingle_filter = BloomFilter(
        explode_shingles(new_docs).select("shingle"), n_shingles
    )

    def estimate_overlap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for doc_shingles in slice_batches(batches):
            is_hit = shingle_filter.may_hold(doc_shingles.flatten().to_numpy())
            hit_counts = np.bincount(
                doc_shingles.value_parent_indices(), is_hit, len(doc_shingles)
            )
            yield pa.array(hit_counts / doc_shingles.value_lengths().to_numpy())

    def tag_doc_ids(docs: DataFrame, is_new: bool) -> DataFrame:
        tagged_id = struct(lit(is_new).alias("is_new"), col("doc_id").alias("id"))
        return docs.select(tagged_id.alias("doc_id"), "shingles")

    candidates = measure(
        stored_docs.where(
            arrow_udf(estimate_overlap, "double")("shingles") >= threshold
        )
    )
    if candidates.n_rows == 0:
        return new_docs.select("doc_id").limit(0)
    index = PassageIndex(
        tag_doc_ids(new_docs, True).union(tag_doc_ids(candidates.rows, False)),
        threshold,
    )
    pairs = join_entries(
        index.entries.where("doc_id.is_new"), index.entries.where("NOT doc_id.is_new")
    )
    similar_pairs = index.verify(pairs.where(index.may_be_similar()))
    return similar_pairs.select(col("doc_a.id").alias("doc_id")).distinct()
