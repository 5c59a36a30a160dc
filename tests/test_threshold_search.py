"""Multi-threshold similarity searches avoid redundant work. All test text is synthetic."""

import random

from pyspark.sql.functions import col, expr, lit

from tests.support import (
    create_docs_df,
    assert_same_rows,
    generate_random_words,
    collect_rows,
    stages_run,
)
from threshmill.operators.near_copies.clusters import clusters_by_threshold
from threshmill.operators.near_copies.passage_index import PassageIndex
from threshmill.session import BROADCAST_BYTES_KEY, settings


def test_similar_pair_is_verified_at_only_one_threshold(spark, monkeypatch):
    original_verify = PassageIndex.verify
    verified_pairs = []

    def spy_verify(index, pairs):
        similar_pairs = original_verify(index, pairs)
        verified_pairs.extend(sorted(pair) for *pair, _ in collect_rows(similar_pairs))
        return similar_pairs

    monkeypatch.setattr(PassageIndex, "verify", spy_verify)
    words_a, words_b = (
        generate_random_words(random.Random(seed), 104) for seed in range(2)
    )
    docs = create_docs_df(
        spark,
        map(" ".join, [words_a, words_a[:100], words_b, words_b[:64], words_b[:64]]),
    )
    loose_clusters, strict_clusters = clusters_by_threshold(docs, [0.6, 0.9])
    assert_same_rows(loose_clusters, enumerate([0, 0, 2, 2, 2]))
    assert_same_rows(strict_clusters, enumerate([0, 0, 2, 3, 3]))
    assert sorted(verified_pairs) == [[0, 1], [2, 3]]


def test_verify_shuffles_only_documents_in_candidate_pairs(spark):
    shingles = expr("transform(sequence(1, 9), i -> xxhash64(id div 2, i))").alias(
        "shingles"
    )
    index = PassageIndex(
        spark.range(2000).select(col("id").alias("doc_id"), shingles), 0.7
    )
    pairs = spark.range(1, 3).select(lit(0).cast("long"), "id").toDF("doc_a", "doc_b")
    with settings(spark, {BROADCAST_BYTES_KEY: 10_000}), stages_run(spark) as stages:
        assert collect_rows(index.verify(pairs)) == [(0, 1, 1.0)]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100
