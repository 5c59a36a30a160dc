"""Tests for the correctness and shuffle cost of shared passage detection."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, struct

from tests.support import simulate_large_data, assert_same_rows, stages_run
from threshmill.operators.near_copies import passages
from threshmill.operators.near_copies.passage_index import PassageIndex


def brute_force_shared_shingles(shingle_sets):
    doc_ids_by_shingle = defaultdict(list)
    shingles_by_doc_ids = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            doc_ids_by_shingle[shingle].append(doc_id)
    for shingle, doc_ids in doc_ids_by_shingle.items():
        shingles_by_doc_ids[tuple(doc_ids)].append(shingle)
    return [
        (doc_id, len(shingle_sets[doc_id]), len(doc_ids), min(shingles), len(shingles))
        for doc_ids, shingles in shingles_by_doc_ids.items()
        for doc_id in doc_ids
        if len(doc_ids) > 1
    ]


@pytest.mark.parametrize("part_size", [200, 1 << 19])
def test_shared_passages_are_independent_of_partitioning(spark, monkeypatch, part_size):
    rng = random.Random(0)
    fragments = [
        [rng.getrandbits(64) - 2**63 for _ in range(rng.randint(1, 9))]
        for _ in range(600)
    ]
    shingle_sets = [
        [0, *sum(rng.sample(fragments, rng.randint(0, 4)), [])] for _ in range(400)
    ]
    shingle_sets += [[], [1, 2], [1, 2], list(range(3, 900))]
    monkeypatch.setattr(passages, "_SHINGLES_PER_PART", part_size)
    shingles_df = spark.createDataFrame(
        list(enumerate(shingle_sets)), "doc_id long, shingles array<long>"
    )
    assert_same_rows(
        passages.find_shared_passages(shingles_df),
        brute_force_shared_shingles(shingle_sets),
    )


def test_index_shuffles_far_fewer_rows_than_shingles(spark):
    shingles = expr("transform(sequence(1, 500), i -> xxhash64(id div 2, i))").alias(
        "shingles"
    )
    shingles_df = spark.range(200).select(struct("id").alias("doc_id"), shingles)
    with simulate_large_data(spark, rows_per_task=10_000), stages_run(spark) as stages:
        assert PassageIndex(shingles_df, 0.7).entries.count() == 200
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 200 * 500 / 20
