"""Exact deduplication. Among rows with identical content, the lowest id is canonical.

Duplicates are grouped by fingerprint and partially aggregated before the shuffle, so a text with
a billion duplicates shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    sort_array,
    when,
)

from threshmill.functions.hashing import fingerprint
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.scratch import checkpoint, measure


def deduplicate_exact(
    docs: DataFrame, id_col: str = "doc_id", in_place: bool = False
) -> DataFrame:
    """Return the row with the lowest id for each non-null ``text``, with its ``n_copies``.

    Set `in_place` if the texts themselves are used downstream. `docs` is then read three times, and
    only duplicated texts are sorted and shuffled, as long as their fingerprints can be broadcast.
    """

    def keep_lowest_id(rows: DataFrame) -> DataFrame:
        canonical_columns = (min_by(name, id_col).alias(name) for name in docs.columns)
        return rows.groupBy("_content").agg(
            *canonical_columns, count("*").alias("n_copies")
        )

    hashed = docs.where(col("text").isNotNull()).withColumn(
        "_content", fingerprint(col("text"))
    )
    if in_place:
        duplicate_hashes = measure(
            hashed.groupBy("_content").count().where("count > 1").drop("count")
        )
        if duplicate_hashes.fits_broadcast:
            deduplicated = keep_lowest_id(
                adaptive_join(hashed, duplicate_hashes, ["_content"], "left_semi")
            )
            unique_docs = adaptive_join(
                hashed, duplicate_hashes, ["_content"], "left_anti"
            )
            return deduplicated.unionByName(
                unique_docs.withColumn("n_copies", lit(1))
            ).drop("_content")
    return keep_lowest_id(hashed).drop("_content")


def find_exact_duplicates(hashed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return each id that shares ``content`` with a lower id, with the lowest as ``duplicate_of``.

    ``content`` is a fingerprint, and nulls never match. `hashed` is read more than once.
    """
    hashed = hashed.select(id_col, "content").where(col("content").isNotNull())
    duplicate_groups = (
        hashed.groupBy("content")
        .agg(F.min(id_col).alias("duplicate_of"), count("*").alias("n_rows"))
        .where("n_rows > 1")
        .drop("n_rows")
    )
    matched = lookup(hashed, duplicate_groups, ["content"])
    return matched.where(col(id_col) != col("duplicate_of")).select(
        id_col, "duplicate_of"
    )


def mark_duplicates(rows: DataFrame, id_col: str, text: str = "text") -> DataFrame:
    """Set ``outcome`` to ``duplicate`` or ``kept`` for rows where it is still null.

    Only those rows are compared. Duplicates also get ``duplicate_of``.
    """
    pending = rows.where(col("outcome").isNull())
    hashed = checkpoint(pending.select(id_col, fingerprint(col(text)).alias("content")))
    duplicates = find_exact_duplicates(hashed, id_col)
    dedup_outcome = when(col("duplicate_of").isNull(), "kept").otherwise("duplicate")
    return adaptive_join(rows, duplicates, [id_col], "left").withColumn(
        "outcome", coalesce("outcome", dedup_outcome)
    )


def source_overlap(docs: DataFrame) -> DataFrame:
    """Count the distinct non-empty texts shared by each ordered pair of sources."""
    # Count texts per combination of sources first, so that pairs are generated once per
    # combination rather than once per text.
    combinations = checkpoint(
        docs.where(col("source").isNotNull() & (col("text") != ""))
        .groupBy(fingerprint(col("text")))
        .agg(sort_array(collect_set("source")).alias("sources"))
        .groupBy("sources")
        .agg(count("*").alias("n_texts"))
    )
    by_source = combinations.select("*", explode("sources").alias("source_a"))
    totals = by_source.groupBy("source_a").agg(F.sum("n_texts").alias("n_texts"))
    overlap_counts = (
        by_source.select("source_a", explode("sources").alias("source_b"), "n_texts")
        .where("source_a <> source_b")
        .groupBy("source_a", "source_b")
        .agg(F.sum("n_texts").alias("n_shared"))
    )
    overlap_ratio = col("n_shared") / col("n_texts")
    return lookup(overlap_counts, totals, ["source_a"]).select(
        "source_a", "source_b", "n_shared", overlap_ratio.alias("share_of_a")
    )
