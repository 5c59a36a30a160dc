"""Similarity settings, shingling and Jaccard scoring for near-duplicate detection."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    explode_outer,
    size,
)

from threshmill.functions.ngrams import band_keys, shingle_set, shingle_set_with_bands


@dataclass(frozen=True)
class Similarity:
    """The near-duplicate criteria and the MinHash LSH parameters of the approximate search.

    With these defaults the false negative rate is 1 in 6,500 pairs at the threshold, and lower
    above it. Buckets with more than `max_bucket` documents fall back to the exact search.
    """

    shingle_words: int = 5
    threshold: float = 0.7
    bands: int = 32
    rows_per_band: int = 4
    max_bucket: int = 48

    @classmethod
    def of_at_least(cls, threshold: float) -> "Similarity":
        """Create settings for `threshold`, with enough bands to keep the false negative rate."""
        if not 0 < threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1.")
        default_log_miss, target_log_miss = (
            math.log1p(-(s**cls.rows_per_band)) for s in (cls.threshold, threshold)
        )
        return cls(
            threshold=threshold,
            bands=math.ceil(cls.bands * default_log_miss / target_log_miss),
        )


def jaccard(overlap: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard similarity of two sets from their sizes and intersection size."""
    return overlap / (size_a + size_b - overlap)


def shingle_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace ``text`` with its ``shingles``, dropping texts too short to form a shingle."""
    n = similarity.shingle_words
    return (
        _filter_min_words(docs, n)
        .withColumn("shingles", shingle_set(col("text"), n))
        .drop("text")
    )


def shingle_sets_with_bands(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Like `shingle_sets`, but also add the MinHash band keys as ``bands``."""
    n = similarity.shingle_words
    shingles_and_bands = shingle_set_with_bands(
        col("text"), n, similarity.bands, similarity.rows_per_band
    )
    other_cols = [name for name in docs.columns if name != "text"]
    return (
        _filter_min_words(docs, n)
        .withColumn("_signed", shingles_and_bands)
        .select(*other_cols, "_signed.*")
    )


def minhash_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Like `shingle_sets_with_bands`, but without the ``shingles`` column."""
    n = similarity.shingle_words
    keys = band_keys(col("text"), n, similarity.bands, similarity.rows_per_band)
    return _filter_min_words(docs, n).withColumn("bands", keys).drop("text")


def explode_shingles(sets: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and ``shingle``, with the ``size`` of its set."""
    sized_sets = sets.withColumn("size", size("shingles"))
    # Sets are never empty. With a plain explode, Spark would add a non-empty filter and shingle
    # each text twice.
    return sized_sets.select(
        "doc_id", "size", explode_outer("shingles").alias("shingle")
    )


def explode_bands(sets: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` and ``band`` key."""
    return sets.select("doc_id", explode("bands").alias("band"))


def side_column_names(side: str) -> dict[str, str]:
    """Map a document's column names to their names on side ``a`` or ``b`` of a pair."""
    doc_cols = ("shingles", "singles", "bundles", "size", "rest", "sketch", "group")
    return {"doc_id": f"doc_{side}", **{name: f"{name}_{side}" for name in doc_cols}}


def rename_for_side(df: DataFrame, side: str) -> DataFrame:
    """Rename document columns for one side of a pair, using `side_column_names`."""
    return df.withColumnsRenamed(side_column_names(side))


def intersection_size(col_name: str) -> Column:
    """Count the values common to the `col_name` arrays on both sides of a pair."""
    return size(array_intersect(f"{col_name}_a", f"{col_name}_b"))


def filter_by_similarity(
    pairs: DataFrame, similarity: Column, threshold: float
) -> DataFrame:
    """Keep the pairs whose `similarity` is at least `threshold`, returning it as ``jaccard``."""
    # Explode blocks predicate pushdown, which would inline the expression and evaluate it twice.
    scored = pairs.select("doc_a", "doc_b", explode(array(similarity)).alias("jaccard"))
    return scored.where(col("jaccard") >= threshold)


def verify_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Apply `filter_by_similarity` using the exact Jaccard similarity of both sides' shingles."""
    similarity = jaccard(
        intersection_size("shingles"), size("shingles_a"), size("shingles_b")
    )
    return filter_by_similarity(pairs, similarity, threshold)


def _filter_min_words(docs: DataFrame, n_words: int) -> DataFrame:
    return docs.where(col("text").rlike(rf"\A\s*+(?:\S++\s*+){{{n_words}}}"))
