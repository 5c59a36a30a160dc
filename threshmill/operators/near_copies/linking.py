"""Find a sparse subset of the similar pairs that yields the same connected components.

A large group of near duplicates has quadratically many similar pairs but needs only linearly many
edges. So while there are too many candidates, they are compared in rounds. In each round, the
documents of a passage are compared with a few anchors, the anchors are removed from that passage,
and candidates that are already connected are pruned. Each round uses more anchors than the last, so
rare passages are resolved first, and few unconnected documents remain for the common ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from threshmill.functions.hashing import uniform_hash
from threshmill.operators.components import connected_components
from threshmill.operators.joins import lookup
from threshmill.operators.near_copies.passage_index import PassageIndex, join_entries
from threshmill.scratch import Measured, measure, materialize

# All remaining candidate pairs are verified once there are at most this many per index entry.
_MAX_PAIRS_PER_ENTRY = 16
_ENTRY_COLUMNS = ["passage", "doc_id", "size", "rest", "sketch", "group"]


def find_exact_edges(
    index: PassageIndex, known_components: Measured | None = None
) -> DataFrame:
    """Return edges (``doc_a``, ``doc_b``) with the same connected components as all similar pairs.

    `known_components` (``node``, ``root``) are preserved and not searched again for internal edges.
    """
    entries = index.entries.withColumn("group", col("doc_id"))
    edges = index.entries.select("doc_id", "doc_id").toDF("doc_a", "doc_b").limit(0)
    if known_components is not None:
        entries = _with_component_group(index, index.entries, known_components)
        edges = known_components.rows.toDF("doc_a", "doc_b")
        if not known_components.fits_broadcast:
            entries = materialize(entries)
    n_anchors = 0
    while True:
        passages = measure(_find_unresolved_passages(entries))
        if passages.n_rows == 0:
            return edges
        entries = lookup(entries, passages, ["passage"])
        n_pairs, n_entries = passages.rows.agg(
            F.sum("n_pairs"), F.sum("n_entries")
        ).first()
        if n_pairs <= max(_MAX_PAIRS_PER_ENTRY, n_anchors) * n_entries:
            return edges.union(
                index.verify(_find_cross_group_candidates(index, entries)).drop(
                    "jaccard"
                )
            )

        is_sampled = (
            uniform_hash(col("doc_id"), "anchor") * col("n_outside") < n_anchors
        )
        is_anchor = expr("doc_id = central") | (
            expr("group <> main_group") & is_sampled
        )
        anchor_pairs = join_entries(
            entries.select(_ENTRY_COLUMNS),
            entries.where(is_anchor).select(_ENTRY_COLUMNS),
        )
        new_edges = index.verify(
            anchor_pairs.where("group_a <> group_b").where(index.may_be_similar())
        )
        components = connected_components(edges.union(new_edges.drop("jaccard")))
        edges = components.rows.toDF("doc_a", "doc_b")
        entries = materialize(
            _with_component_group(index, entries.where(~is_anchor), components)
        )
        n_anchors = max(_MAX_PAIRS_PER_ENTRY, 4 * n_anchors)


def _with_component_group(
    index: PassageIndex, entries: DataFrame, components: Measured
) -> DataFrame:
    """Set each entry's ``group`` to the root of its document's connected component."""
    with_roots = lookup(entries, components.renamed(node="doc_id"), ["doc_id"], "left")
    return with_roots.select(
        *index.entries.columns, coalesce("root", "doc_id").alias("group")
    )


def _find_unresolved_passages(entries: DataFrame) -> DataFrame:
    """Return passages with cross-group candidate pairs, with their pair count and largest group.

    The ``central`` document has the fewest shingles rarer than the passage, as is typical of the
    original among edited copies.
    """
    n_rarer_shingles = col("size") - col("rest")
    group_stats = entries.groupBy("passage", "group").agg(
        count("*").cast("double").alias("n"),
        count_if("leads").alias("n_leading"),
        F.min(struct(n_rarer_shingles, "doc_id")).alias("central"),
    )
    n_pairs = F.sum("n_leading") * F.sum("n") - F.sum(col("n_leading") * col("n"))
    return (
        group_stats.groupBy("passage")
        .agg(
            n_pairs.alias("n_pairs"),
            F.sum("n").alias("n_entries"),
            (F.sum("n") - F.max("n")).alias("n_outside"),
            F.min("central")["doc_id"].alias("central"),
            F.max(struct("n", "group"))["group"].alias("main_group"),
        )
        .where("n_pairs > 0")
    )


def _find_cross_group_candidates(index: PassageIndex, entries: DataFrame) -> DataFrame:
    """Return candidate pairs whose documents are in different groups.

    The join key includes ``main`` to avoid a self-join of each passage's largest group.
    """
    in_main_group = col("group") == col("main_group")
    join_flags = when(in_main_group, lit([False])).otherwise(lit([False, True]))
    smaller_side = entries.where("leads").withColumn("main", explode(join_flags))
    larger_side = entries.withColumn("main", in_main_group)
    columns = [*_ENTRY_COLUMNS, "main"]
    pairs = index.candidates(
        smaller_side.select(columns), larger_side.select(columns), ["passage", "main"]
    )
    return pairs.where("group_a <> group_b")
