"""Perplexity scoring with a per-language word bigram model and add-one (Laplace) smoothing.

The negative log probability of b given a is ln V + ln(1 + C(a) / V) - ln(1 + C(a, b)). A model is
therefore one table that maps each ``term`` (a unigram or bigram) to a ``weight``, and a text is
scored by looking up and summing its terms' weights.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    inline_outer,
    lit,
    log1p,
    lower,
    percentile_approx,
    shiftright,
    size,
    stack,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from threshmill.functions.batches import slice_batches
from threshmill.functions.common import bind
from threshmill.functions.text import words
from threshmill.operators.hash_filter import BloomFilter
from threshmill.operators.joins import adaptive_join, lookup
from threshmill.operators.ordered import aggregate_before
from threshmill.scratch import Measured, checkpoint, measure, materialize

# Floating-point summation order is nondeterministic, so identical texts can score slightly apart.
_TIE_TOLERANCE = 1.000000001
# Maximum number of frequent terms to broadcast from a large model, at 16 bytes per term.
_HEAD_TERMS = 1 << 20
# About one in this many unseen terms is a Bloom filter false positive and is looked up needlessly.
_FILTER_BITS = 16


def filter_well_rated(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Keep the documents with at least one good rating and no bad ratings."""
    approved = (
        ratings.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
        .where("worst = 1")
    )
    return adaptive_join(docs, approved.select("doc_id"), ["doc_id"], "left_semi")


def train_bigram_model(docs: DataFrame) -> DataFrame:
    """Train a model for each non-null ``lang`` and return them as one table that can be saved.

    In ``term`` rows, ``n`` is the term's count. In ``lang`` rows, it is the vocabulary size V.
    """
    hashes = _word_hashes()
    bigrams = bind(
        hashes, lambda items: arrays_zip(items, F.slice(items, 2, size(items)))
    )
    has_next = col("next").isNotNull()
    # Unigrams and bigrams are each keyed by a single hash. Only unigrams need ``lang``, for V.
    unigram_cols = col("lang"), col("word"), has_next.cast("int")
    bigram_cols = lit(None), when(has_next, xxhash64("word", "next")), lit(1)
    counts = checkpoint(
        docs.where(col("lang").isNotNull())
        .select("lang", inline_outer(bigrams).alias("word", "next"))
        .select(stack(lit(2), *unigram_cols, *bigram_cols).alias("lang", "term", "n"))
        .where(col("term").isNotNull())
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"))
    )
    context_counts = counts.where("lang IS NOT NULL")
    bigram_counts = counts.where("lang IS NULL")
    # Add one to the vocabulary size to account for out-of-vocabulary words.
    vocab_sizes = measure(
        context_counts.groupBy("lang").agg((count("*") + 1).alias("size"))
    )
    unigram_weight = log1p(col("n") / col("size"))
    return (
        lookup(context_counts, vocab_sizes, ["lang"])
        .select("term", "n", unigram_weight.alias("weight"))
        .union(bigram_counts.select("term", "n", -log1p("n")))
        .unionByName(vocab_sizes.rows.toDF("lang", "n"), allowMissingColumns=True)
    )


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Compute each document's ``n_bigrams`` and ``perplexity``.

    The perplexity is null if the document has no bigrams or its language has no model.
    """

    def extract_terms(hashes: Column) -> Column:
        n_bigrams = greatest(size(hashes) - 1, lit(0))
        contexts = F.slice(hashes, 1, n_bigrams)
        next_words = F.slice(hashes, 2, n_bigrams)
        return concat(
            contexts, zip_with(contexts, next_words, lambda a, b: xxhash64(a, b))
        )

    doc_terms = docs.select(
        "doc_id", "lang", bind(_word_hashes(), extract_terms).alias("terms")
    )
    weight_sums = _sum_weights(
        doc_terms, measure(model.where(col("lang").isNull()).drop("lang"))
    )
    vocab_sizes = model.where(col("lang").isNotNull()).select(
        "lang", col("n").alias("size")
    )
    n_bigrams = shiftright("n_terms", 1)
    perplexity = col("size") * exp(try_divide(zeroifnull("weight"), n_bigrams))
    return lookup(checkpoint(weight_sums), vocab_sizes, ["lang"], "left").select(
        "doc_id", "lang", n_bigrams.alias("n_bigrams"), perplexity.alias("perplexity")
    )


def apply_perplexity_cutoff(
    scores: DataFrame, share: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Add each language's exact `share` quantile as ``cutoff``; flag rows up to it as ``keep``."""
    scores = checkpoint(scores)
    non_null_scores = scores.where(col("perplexity").isNotNull())
    histogram = non_null_scores.groupBy("lang", "perplexity").count()
    cumulative_counts = aggregate_before(
        histogram, ["lang"], ["perplexity"], F.sum, "count", "n_lower"
    )
    totals = non_null_scores.groupBy("lang").agg(count("*").alias("n_all"))
    cutoffs = (
        lookup(cumulative_counts, totals, ["lang"])
        .where(
            zeroifnull("n_lower") * share.denominator < col("n_all") * share.numerator
        )
        .groupBy("lang")
        .agg(F.max("perplexity").alias("cutoff"))
    )
    within_cutoff = coalesce(
        col("perplexity") <= col("cutoff") * _TIE_TOLERANCE, lit(False)
    )
    return lookup(scores, cutoffs, ["lang"], "left").withColumn("keep", within_cutoff)


def _sum_weights(rows: DataFrame, weights: Measured) -> DataFrame:
    """Return each document's term count and the sum of its term weights.

    Frequent terms are summed map-side, and unseen terms have zero weight. Only the remaining
    terms are shuffled to join with a large model.
    """
    if weights.fits_broadcast or weights.n_rows <= _HEAD_TERMS:
        partial_sums = _sum_frequent_terms(rows, weights.rows)
    else:
        tail_fraction = 1 - _HEAD_TERMS / weights.n_rows
        (count_cutoff,) = weights.rows.agg(
            percentile_approx("n", tail_fraction)
        ).first()
        head = weights.rows.where(col("n") > count_cutoff).limit(_HEAD_TERMS)
        bloom_filter = BloomFilter(
            weights.rows.select("term"), weights.n_rows, _FILTER_BITS
        )
        head_sums = materialize(_sum_frequent_terms(rows, head, bloom_filter))
        tail_terms = head_sums.select("doc_id", "lang", explode("missed").alias("term"))
        tail_weights = lookup(tail_terms, weights.drop("n"), ["term"])
        partial_sums = head_sums.unionByName(tail_weights, allowMissingColumns=True)
    return partial_sums.groupBy("doc_id", "lang").agg(
        F.sum("n_terms").alias("n_terms"), F.sum("weight").alias("weight")
    )


def _sum_frequent_terms(
    rows: DataFrame, head: DataFrame, bloom_filter: BloomFilter | None = None
) -> DataFrame:
    """Sum the weights of each row's ``terms`` that are in `head`.

    Other terms that pass `bloom_filter` are listed in ``missed``. Terms are not exploded, because
    collecting them back into arrays would require sorting them all.
    """
    head_table = head.select("term", "weight").toArrow()
    broadcast_head = rows.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in head_table.columns]
    )

    def sum_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        term_index = pd.Index(broadcast_head.value[0], copy=False)
        weights = broadcast_head.value[1]
        for term_lists in slice_batches(batches):
            terms = term_lists.flatten().to_numpy()
            row_indices = term_lists.value_parent_indices().to_numpy()
            positions = term_index.get_indexer(terms)
            is_found = positions >= 0
            sums = np.bincount(
                row_indices[is_found], weights[positions[is_found]], len(term_lists)
            ).astype(float)
            is_missed = ~is_found & (
                bloom_filter.may_hold(terms) if bloom_filter else False
            )
            offsets = (
                row_indices[is_missed]
                .searchsorted(np.arange(len(term_lists) + 1))
                .astype(np.int32)
            )
            missed_terms = pa.ListArray.from_arrays(offsets, terms[is_missed])
            yield pa.StructArray.from_arrays(
                [term_lists.value_lengths(), pa.array(sums), missed_terms],
                ["n_terms", "weight", "missed"],
            )

    sums = arrow_udf(sum_batches, "n_terms int, weight double, missed array<bigint>")(
        "terms"
    )
    return rows.withColumn("sums", sums).select("doc_id", "lang", "sums.*")


def _word_hashes() -> Column:
    """Hash each word with its language into 64 bits, which makes a much cheaper join key."""
    return transform(words(lower("text")), lambda word: xxhash64("lang", word))
