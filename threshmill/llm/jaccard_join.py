"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017). Shingles are globally ordered from rare to common, and the ordering is partitioned into
*fragments* at each doubling of document frequency. This splits each text into disjoint *segments*,
so no data is replicated. The overlap of two texts is computed per fragment, and the partial
overlaps are summed per pair.

Two filters prune pairs that cannot reach the threshold. A pair must share a shingle early in the
ordering (prefix filter), and the sum over fragments of the smaller segment length must be large
enough (segment length filter). Neither filter produces false negatives.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    call_function,
    coalesce,
    col,
    count,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from threshmill.functions.hashing import uniform_hash
from threshmill.llm.corpus import DistinctTexts
from threshmill.llm.rows import content, assign_component_ids
from threshmill.llm.words import Hashes, sizes_to_offsets, hash_whitespace_words
from threshmill.operators.components import connected_components
from threshmill.operators.joins import adaptive_join, lookup, salted_join
from threshmill.scratch import Measured, materialize

# A shingle's sort key is its fragment id followed by this many bits of its hash.
_HASH_BITS = 57
_INITIAL_ANCHORS = 4
_ANCHOR_GROWTH_FACTOR = 16
# The join with anchors multiplies rows, so long posting lists are salted into parts of this size.
_MEMBERS_PER_PART = 1000


class JaccardJoin:
    """Links documents whose `n`-word shingle sets have Jaccard similarity of at least `threshold`.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `n` words forms a single shingle. Null, empty and blank texts have no shingles and are never
    linked, even to their duplicates. The threshold is inclusive. Links depend only on the text, so
    duplicate rows get the same result. A null id is used as a component id only if the component
    has no non-null id. Columns other than ``doc_id`` and ``text`` do not affect matching. Empty
    input gives empty output.
    """

    def __init__(self, docs: DataFrame, n: int = 5, threshold: float = 0.8):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1."
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._texts = DistinctTexts(docs)
        self._sets = _build_segments(self._texts, n, self._threshold)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (its minimum id) for each row."""
        components_df = self._with_words(self._labelled_texts).select(
            "content", "size", "component_id"
        )
        return self._by_row(components_df).select(
            "doc_id",
            zeroifnull("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to the full lowest-id row of each component, plus all rows without words."""
        sort_key = struct(col("first_id").isNull(), "first_id", "content")
        first_text_no = min_by("text_no", sort_key).alias("text_no")
        representatives_df = self._labelled_texts.groupBy("root").agg(first_text_no)
        has_words = col("text").rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)
        return self._docs.where(~has_words).unionByName(
            adaptive_join(
                self._texts.rows,
                representatives_df.select("text_no"),
                ["text_no"],
                "left_semi",
            )
            .where(has_words)
            .select("first_row.*", "text")
        )

    def pairs(self) -> DataFrame:
        """Return all linked pairs of distinct texts with their exact ``similarity``.

        ``doc_a`` and ``doc_b`` are the minimum ids of the two texts; use `members` to map them back
        to rows. Unlike `components`, the cost of both methods scales with the number of links.
        """
        pairs_df = self._all_links
        for side in "ab":
            ids = self._texts.rows.select("text_no", "first_id").toDF(
                side, f"id_{side}"
            )
            pairs_df = lookup(pairs_df, ids, [side])
        ids = sort_array(array("id_a", "id_b"))
        return pairs_df.select(
            ids[0].alias("doc_a"), ids[1].alias("doc_b"), "similarity"
        )

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, its text's ``first_id`` and ``n_links`` to other rows."""
        texts_df = self._with_words(self._texts.rows.drop("text", "first_row"))
        edges_df = self._all_links.select("a", "b").union(
            self._all_links.select("b", "a")
        )
        neighbors_df = lookup(
            edges_df.toDF("own", "text_no"), texts_df.drop("content"), ["text_no"]
        )
        counts_df = neighbors_df.groupBy(col("own").alias("text_no")).agg(
            F.sum("n_copies").alias("n")
        )
        n_links = (zeroifnull("n") + col("n_copies") - 1).alias("n_links")
        degrees_df = texts_df.join(counts_df, "text_no", "left").select(
            "content", "first_id", n_links
        )
        return self._by_row(degrees_df).select(
            "doc_id",
            coalesce("first_id", "doc_id").alias("first_id"),
            zeroifnull("n_links").alias("n_links"),
        )

    def _with_words(self, texts_df: DataFrame) -> DataFrame:
        return texts_df.join(
            self._sets.where("size > 0").select("text_no", "size"), "text_no"
        )

    def _by_row(self, results_df: DataFrame) -> DataFrame:
        return lookup(
            self._docs.select("doc_id", content()), results_df, ["content"], "left"
        )

    @cached_property
    def _labelled_texts(self) -> DataFrame:
        nodes_df = self._texts.rows.select("text_no", "content", "first_id")
        return assign_component_ids(nodes_df, "text_no", self._roots())

    @cached_property
    def _all_links(self) -> DataFrame:
        postings_df = materialize(self._leading_shingles()).withColumn(
            "is_anchor", lit(True)
        )
        return materialize(self._similar(materialize(self._candidates(postings_df))))

    def _roots(self) -> Measured:
        """Return the component root of each linked text.

        Texts that share a prefix shingle form a posting list. In each iteration, a few *anchors*
        per list are compared with its members from other components and then removed from the list.
        A list is finished once it contains a single component, so large clusters are connected
        without enumerating all their pairs.
        """
        postings_df = self._leading_shingles()
        links_df = None
        n_anchors = _INITIAL_ANCHORS
        while True:
            postings_df = materialize(_choose_anchors(postings_df, n_anchors))
            new_links_df = materialize(
                self._similar(materialize(self._candidates(postings_df)))
            )
            links_df = (
                new_links_df if links_df is None else links_df.union(new_links_df)
            )
            roots = connected_components(links_df.select("a", "b"))
            postings_df = postings_df.where("stays").drop("root", "is_anchor", "stays")
            if postings_df.isEmpty():
                return roots
            postings_df = adaptive_join(
                postings_df, roots.renamed(node="text_no"), ["text_no"], "left"
            )
            postings_df = postings_df.withColumn("root", coalesce("root", "text_no"))
            n_anchors *= _ANCHOR_GROWTH_FACTOR

    def _leading_shingles(self) -> DataFrame:
        """Return each text's prefix shingles: those that could be the first shared with a match.

        ``rest`` is the number of shingles from that position onward, and ``lengths`` is the number
        of shingles in each fragment.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = call_function(
            "div", col("size") * numerator + denominator - 1, lit(denominator)
        )
        shingle_sets_df = self._sets.where(size("segments") > 0).select(
            "text_no",
            "size",
            transform("segments", lambda segment: size(segment)).alias("lengths"),
            flatten("segments").alias("shared"),
        )
        prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
        return (
            shingle_sets_df.withColumn("rest", size("shared"))
            .select("text_no", "size", "lengths", "rest", posexplode(prefix))
            .withColumn("rest", col("rest") - col("pos"))
            .withColumnRenamed("col", "shingle")
            .withColumn("root", col("text_no"))
            .drop("pos")
        )

    def _candidates(self, postings_df: DataFrame) -> DataFrame:
        """Return the anchor-member pairs whose overlap upper bound meets the threshold."""
        anchor_struct = struct("text_no", "size", "lengths", "rest", "root")
        anchors_df = postings_df.where("is_anchor").select(
            "shingle", anchor_struct.alias("anchor")
        )
        min_lengths = zip_with(
            "lengths",
            "anchor.lengths",
            lambda x, y: least(zeroifnull(x), zeroifnull(y)),
        )
        max_overlap = least(
            "rest",
            "anchor.rest",
            aggregate(min_lengths, lit(0), lambda acc, x: acc + x),
        )
        total_size = col("size") + col("anchor.size")
        return (
            salted_join(
                postings_df, anchors_df, ["shingle"], rows_per_part=_MEMBERS_PER_PART
            )
            .where(col("root") != col("anchor.root"))
            .where(~col("is_anchor") | (col("text_no") < col("anchor.text_no")))
            .where(self._reaches(max_overlap, total_size))
            .select(
                least("text_no", "anchor.text_no").alias("a"),
                greatest("text_no", "anchor.text_no").alias("b"),
                total_size.alias("sizes"),
            )
            .distinct()
        )

    def _similar(self, candidates_df: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep pairs meeting the threshold."""

        def explode_segments(side: str) -> DataFrame:
            segments_df = self._sets.select(col("text_no").alias(side), "segments")
            return segments_df.select(
                side, posexplode("segments").alias("fragment", f"segment_{side}")
            ).where(size(f"segment_{side}") > 0)

        with_segment_a_df = salted_join(candidates_df, explode_segments("a"), ["a"])
        overlap = col("overlap")
        total_size = col("sizes")
        return (
            salted_join(with_segment_a_df, explode_segments("b"), ["b", "fragment"])
            .groupBy("a", "b", "sizes")
            .agg(
                F.sum(size(array_intersect("segment_a", "segment_b"))).alias("overlap")
            )
            .where(self._reaches(overlap, total_size))
            .select("a", "b", (overlap / (total_size - overlap)).alias("similarity"))
        )

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return overlap.cast("long") * denominator >= (total_size - overlap) * numerator


def _choose_anchors(postings_df: DataFrame, n_anchors: int) -> DataFrame:
    """Drop single-component posting lists and sample about `n_anchors` anchors from each other one.

    Anchors come from outside the list's largest component. The member with the smallest share of
    rarer shingles is also an anchor, since it is closest to the near-duplicates' source text.
    """
    list_stats_df = (
        postings_df.groupBy("shingle", "root")
        .agg(
            count("*").alias("n"),
            F.max(struct(col("rest") / col("size"), "size", "text_no")).alias(
                "central"
            ),
        )
        .groupBy("shingle")
        .agg(
            F.max(struct("n", "root"))["root"].alias("main"),
            F.max("central")["text_no"].alias("central"),
            (F.sum("n") - F.max("n")).alias("n_outside"),
        )
        .where("n_outside > 0")
    )
    is_last_iteration = col("n_outside") <= n_anchors
    is_sampled = uniform_hash(col("text_no"), "anchor") * col("n_outside") < n_anchors
    is_central = col("text_no") == col("central")
    is_anchor = (col("root") != col("main")) & (is_sampled | is_central)
    return lookup(postings_df, list_stats_df, ["shingle"]).select(
        *postings_df.columns,
        is_anchor.alias("is_anchor"),
        (~is_anchor & ~is_last_iteration).alias("stays"),
    )


def _build_segments(texts: DistinctTexts, n: int, threshold: Fraction) -> DataFrame:
    """Return each text's shingle set ``size`` and its shingles split by fragment (``segments``).

    Shingles that occur in only one text are omitted. A text that shares too few shingles to reach
    the threshold gets no segments.
    """

    def compute_shingle_sets(shard: pa.Table) -> Hashes:
        return (
            hash_whitespace_words(shard["text"])
            .shingles(n, short_as_one=True)
            .distinct()
        )

    def segment_shard(
        shard: pa.Table, get_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        shingle_sets = compute_shingle_sets(shard)
        doc_freqs = get_counts(shingle_sets.values)
        n_shared = shingle_sets.where(doc_freqs > 1).sizes
        can_match = (
            n_shared * threshold.denominator >= shingle_sets.sizes * threshold.numerator
        )
        keep_mask = (doc_freqs > 1) & np.repeat(can_match, shingle_sets.sizes)
        shared_shingles = shingle_sets.where(keep_mask)
        fragment_ids = np.log2(doc_freqs[keep_mask] - 1).astype(np.uint64)
        sort_keys = (
            fragment_ids << _HASH_BITS | shared_shingles.values >> 64 - _HASH_BITS
        )
        segments = _split_by_fragment(
            Hashes(sort_keys, shared_shingles.borders).distinct()
        )
        return pa.table(
            {
                "text_no": shard["text_no"],
                "size": shingle_sets.sizes,
                "segments": segments,
            }
        )

    schema = "text_no bigint, size bigint, segments array<array<bigint>>"
    return texts.map_with_counts(
        lambda shard: compute_shingle_sets(shard).values, 6, segment_shard, schema
    )


def _split_by_fragment(sort_keys: Hashes) -> pa.ListArray:
    """Split each sorted list at fragment boundaries. An empty list yields no segments."""
    fragment_ids = (sort_keys.values >> _HASH_BITS).astype(np.int64)
    outer_offsets = sizes_to_offsets(
        (sort_keys.sizes > 0) * (fragment_ids.max(initial=0) + 1)
    )
    inner_offsets = sizes_to_offsets(
        np.bincount(
            outer_offsets[sort_keys.owners] + fragment_ids, minlength=outer_offsets[-1]
        )
    )
    return pa.ListArray.from_arrays(
        outer_offsets.astype(np.int32),
        Hashes(sort_keys.values, inner_offsets).to_arrow(),
    )
