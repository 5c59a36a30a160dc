"""Tests for the shuffle cost of finding MinHash bucket members, using synthetic text."""

import random

from tests.support import (
    create_docs_df,
    assert_same_rows,
    generate_random_words,
    stages_run,
)
from threshmill.operators.near_copies.minhash import MinHashLSHSearch
from threshmill.operators.near_copies.similarity import Similarity
from threshmill.session import BROADCAST_BYTES_KEY, settings


def test_shuffles_band_keys_once_when_buckets_exceed_broadcast_threshold(spark):
    texts = [" ".join(generate_random_words(random.Random(i), 8)) for i in range(1000)]
    docs_df = create_docs_df(spark, [*texts, *map(str.upper, texts[:10])])
    with settings(spark, {BROADCAST_BYTES_KEY: 2000}), stages_run(spark) as stages:
        pairs = MinHashLSHSearch(docs_df).similar_pairs().collect()
    assert_same_rows(pairs, [(i, 1000 + i, 1.0) for i in range(10)])
    assert (
        0
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.5 * 1000 * Similarity.bands
    )
