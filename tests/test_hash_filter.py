"""Tests for Bloom filter bitmap correctness and the shuffle cost of building it."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tests.support import stages_run
from threshmill.operators.hash_filter import BloomFilter


def test_build_shuffles_under_three_bytes_per_hash(spark):
    n_hashes = 600_000
    hashes_df = spark.range(n_hashes, numPartitions=2).select(xxhash64("id"))
    with stages_run(spark) as stages:
        bloom_filter = BloomFilter(hashes_df, n_hashes, bits_per_hash=32)
    assert bloom_filter.may_hold(hashes_df.toArrow().column(0).to_numpy()).all()
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 3 * n_hashes


@pytest.mark.parametrize("n_hashes", [0, 1, 512, 3001])
def test_bitmap_matches_member_bit_positions(spark, n_hashes):
    probes = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    n_words = max(1, 2 * n_hashes)
    bit_positions = [
        ((value >> 16) % n_words, value >> 58 & 63) for value in probes.tolist()
    ]
    members_df = spark.createDataFrame(
        pa.table({"member": np.tile(probes[:n_hashes], 2)})
    )
    bloom_filter = BloomFilter(members_df, n_hashes)
    expected = set(bit_positions[:n_hashes])
    assert bloom_filter.may_hold(probes).tolist() == [
        bit in expected for bit in bit_positions
    ]
    assert bloom_filter.admitted_share == pytest.approx(len(expected) / (64 * n_words))
