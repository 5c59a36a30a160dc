"""Tests for the shuffle size of bigram model training, using synthetic text."""

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import lit

from tests.support import create_docs_df, generate_random_words, stages_run
from threshmill.operators.perplexity import train_bigram_model


def test_shuffles_each_bigram_as_single_hash(spark):
    rng = random.Random(0)
    words = rng.choices(generate_random_words(rng, 5000), k=60_000)
    docs_df = (
        create_docs_df(spark, [" ".join(words)])
        .withColumn("lang", lit("en"))
        .localCheckpoint()
    )
    with stages_run(spark) as stages:
        model = train_bigram_model(docs_df).toArrow()
    bigram_counts = Counter(pairwise(words))
    context_counts = Counter(words[:-1])
    expected_counts = [
        *bigram_counts.values(),
        *(context_counts[word] for word in set(words)),
        len(set(words)) + 1,
    ]
    assert sorted(model["n"].to_pylist()) == sorted(expected_counts)
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 16 * len(model)
