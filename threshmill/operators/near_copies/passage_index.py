"""Exact Jaccard similarity search over shingle sets, without comparing all pairs.

This uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With every set sorted by ascending document frequency, two similar
sets must share a shingle in their prefixes, so only the prefixes are indexed. Boilerplate and
templates sort last and generate no candidates.

Two optimizations keep the index small. Shingles unique to one document are counted but not
indexed. Shingles that occur in exactly the same documents, such as those of a copied paragraph,
are merged into one weighted *passage*.

Differently edited copies of one text do overlap in their prefixes, but mostly fall below the
threshold. A bitmap sketch of each document's passages prunes them using a few machine words, before
any pair is shuffled (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with
Bitwise Operations", 2020).
"""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_xor,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    transform,
    when,
)

from threshmill.operators.joins import adaptive_join, lookup, salted_join
from threshmill.operators.near_copies.passages import find_shared_passages
from threshmill.operators.near_copies.similarity import (
    rename_for_side,
    jaccard,
    intersection_size,
    filter_by_similarity,
    side_column_names,
)
from threshmill.scratch import measure, materialize
from threshmill.session import shuffle_partitions

# Joins of index entries fan out, so each salted partition gets far fewer rows than the default.
_ENTRIES_PER_PART = 200
# A passage's weight is encoded as counters worth this much plus counters worth 1, so that the
# weighted overlap can be computed with plain intersections of short arrays.
_BUNDLE_SIZE = 16
_SKETCH_WORDS = 16


class PassageIndex:
    """A prefix index over `sets` (``doc_id``, ``shingles``) for searches at `threshold` or above.

    ``entries`` lists each document's indexed ``passage`` values, with the document's ``size`` and
    ``rest``, the number of its shingles in or after that passage. ``leads`` is true if the passage
    can be the first one shared by a similar pair in which this is the smaller document. Documents
    with the same ``signature`` have the same passages. For ``sketch``, see `passes_sketch_filter`.
    """

    def __init__(self, sets: DataFrame, threshold: float):
        self.threshold = threshold
        size, suffix_size = col("size"), col("rest")
        prefix_entry = when(suffix_size / size >= threshold, struct("passage", "rest"))
        self._profiles = measure(
            _build_passage_entries(sets)
            .groupBy("doc_id", "size")
            .agg(
                _counters_agg(col("weight") % _BUNDLE_SIZE).alias("singles"),
                _counters_agg(floor(col("weight") / _BUNDLE_SIZE)).alias("bundles"),
                bit_xor("passage").alias("signature"),
                _sketch_agg().alias("sketch"),
                collect_list(prefix_entry).alias("prefix"),
            )
            .where(F.size("prefix") > 0)
        )

    @property
    def entries(self) -> DataFrame:
        """The index entries, with one row per document and indexed passage."""
        size, suffix_size = col("size"), col("rest")
        return (
            self._profiles.rows.select(
                "doc_id", "size", "signature", "sketch", inline("prefix")
            )
            .where(suffix_size / size >= self.threshold)
            .withColumn("leads", jaccard(suffix_size, size, size) >= self.threshold)
        )

    def raised_to(self, threshold: float) -> "PassageIndex":
        """Return a copy of the index with a higher threshold, without rebuilding it."""
        if threshold < self.threshold:
            raise ValueError(
                f"The index lacks what a threshold under {self.threshold} needs."
            )
        stricter_index = copy.copy(self)
        stricter_index.threshold = threshold
        return stricter_index

    def similar_pairs(self) -> DataFrame:
        """Return all pairs ``doc_a`` < ``doc_b`` whose ``jaccard`` meets the threshold."""
        pairs = self.verify(self.candidates(self.entries.where("leads"), self.entries))
        id_cols = ("doc_a", "doc_b")
        return pairs.select(least(*id_cols), greatest(*id_cols), "jaccard").toDF(
            *pairs.columns
        )

    def candidates(
        self, smaller: DataFrame, larger: DataFrame, keys: Sequence[str] = ("passage",)
    ) -> DataFrame:
        """Join entries on `keys` and keep the pairs that pass the positional and sketch filters."""
        is_ordered = expr("size_a < size_b OR size_a = size_b AND doc_a < doc_b")
        return join_entries(smaller, larger, keys).where(
            is_ordered & self.may_be_similar()
        )

    def may_be_similar(self) -> Column:
        """Test whether a `join_entries` row could be the first shared passage of a similar pair."""
        return (similarity_upper_bound() >= self.threshold) & passes_sketch_filter(
            self.threshold
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct (``doc_a``, ``doc_b``) whose ``jaccard`` meets the threshold."""
        pairs = pairs.select("doc_a", "doc_b").distinct()
        profiles = self._profiles.drop("prefix", "signature", "sketch")
        if not profiles.fits_broadcast:
            # The pairs are reread to detect hot keys and to shuffle only the profiles they need.
            pairs = materialize(pairs)
            paired_ids = pairs.select(
                explode(array("doc_a", "doc_b")).alias("doc_id")
            ).distinct()
            profiles = measure(
                adaptive_join(profiles.rows, paired_ids, ["doc_id"], "left_semi")
            )
        # Pairs are tiny but expensive to verify, so AQE must not coalesce their partitions by size.
        joined = pairs.repartition(
            shuffle_partitions(pairs.sparkSession), "doc_b", "doc_a"
        )
        for side in "ab":
            side_profiles = profiles.renamed(**side_column_names(side))
            joined = lookup(joined, side_profiles, [f"doc_{side}"], key_source=pairs)
        overlap = intersection_size("singles") + _BUNDLE_SIZE * intersection_size(
            "bundles"
        )
        return filter_by_similarity(
            joined, jaccard(overlap, col("size_a"), col("size_b")), self.threshold
        )


def join_entries(
    a: DataFrame, b: DataFrame, keys: Sequence[str] = ("passage",)
) -> DataFrame:
    """Join two sets of entries as sides a and b, salting hot passages across many tasks."""
    return salted_join(
        rename_for_side(a, "a"),
        rename_for_side(b, "b"),
        keys,
        rows_per_part=_ENTRIES_PER_PART,
    )


def similarity_upper_bound() -> Column:
    """Return the maximum similarity of two joined entries if theirs is the first shared passage."""
    return jaccard(least("rest_a", "rest_b"), col("size_a"), col("size_b"))


def passes_sketch_filter(min_similarity: Column | float) -> Column:
    """Return a predicate that is false only if a pair is provably below `min_similarity`.

    Each shared shingle flips at most one bit of a sketch, so the Hamming distance between two
    sketches is a lower bound on the number of such shingles in which the documents differ.
    """
    a, b = col("sketch_a"), col("sketch_b")
    hamming_distance = sum(
        bit_count(a.bits[i].bitwiseXOR(b.bits[i])) for i in range(_SKETCH_WORDS)
    )
    min_overlap = (
        (col("size_a") + col("size_b")) * min_similarity / (1 + min_similarity)
    )
    return a.n_shared + b.n_shared - hamming_distance >= 2 * min_overlap - 1e-6


def _sketch_agg() -> Column:
    """Aggregate passages into a bitmap, each flipping ``weight`` adjacent bits of one word."""
    passage = col("passage")
    weight = col("weight")
    mask = call_function("shiftrightunsigned", lit(-1).cast("long"), -weight)
    rotation = shiftright(passage, 16).bitwiseAND(63).cast("int")
    rotated_mask = call_function("shiftleft", mask, rotation).bitwiseOR(
        call_function("shiftrightunsigned", mask, -rotation)
    )
    word_index = pmod(shiftright(passage, 24), _SKETCH_WORDS)
    bits = (
        bit_xor(when(word_index == i, rotated_mask).otherwise(0))
        for i in range(_SKETCH_WORDS)
    )
    return struct(F.sum(weight).alias("n_shared"), array(*bits).alias("bits"))


def _counters_agg(count: Column) -> Column:
    """Collect `count` distinct values per passage, derived identically in every document."""
    repeated = array_repeat("passage", count.cast("int"))
    return flatten(
        collect_list(transform(repeated, lambda passage, i: passage.bitwiseXOR(i)))
    )


def _build_passage_entries(sets: DataFrame) -> DataFrame:
    """Return each document's shared passages, keyed by lowest shingle, with weight and ``rest``."""
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("n_docs"), "passage")
    return find_shared_passages(sets).withColumn(
        "rest", F.sum("weight").over(frequency_window)
    )
