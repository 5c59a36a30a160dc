"""Tests for skew-handling operators that spread hot keys and large groups across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from tests.support import (
    simulate_large_data,
    assert_same_rows,
    compute_component_roots,
    collect_rows,
)
from threshmill.operators.components import ConvergenceError, connected_components
from threshmill.operators.conversations import validate
from threshmill.operators.hash_filter import BloomFilter
from threshmill.operators.joins import lookup
from threshmill.operators.ordered import aggregate_before
from threshmill.session import BROADCAST_BYTES_KEY, settings

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 8,
}


def create_skewed_df(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(9000).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how):
    skewed_df = create_skewed_df(spark)
    lookup_df = spark.range(200).selectExpr("id div 2 AS key", "id AS value")
    expected = collect_rows(skewed_df.join(lookup_df, "key", how))
    assert_same_rows(lookup(skewed_df, lookup_df, ["key"], how), expected)
    with simulate_large_data(spark, rows_per_task=100):
        assert_same_rows(lookup(skewed_df, lookup_df, ["key"], how), expected)


def test_lookup_spreads_hot_and_null_keys(spark):
    with simulate_large_data(spark, rows_per_task=100), settings(
        spark, FIXED_PARTITIONS_CONF
    ):
        joined = lookup(
            create_skewed_df(spark), spark.range(9000).toDF("key"), ["key"], "left"
        )
        partition_sizes = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(size for _, size in collect_rows(partition_sizes)) < 9000 / 4


def test_lookup_spreads_identical_rows(spark):
    with simulate_large_data(spark, rows_per_task=100), settings(
        spark, FIXED_PARTITIONS_CONF
    ):
        df = spark.range(3000, numPartitions=24).selectExpr("id div 3000 AS key")
        joined = lookup(df, spark.range(50).toDF("key"), ["key"])
        partition_sizes = (
            joined.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(size for _, size in collect_rows(partition_sizes)) < 3000 / 2


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select(xxhash64("id"))
    members = hashes.toArrow().column(0).to_numpy()
    bloom_filter = BloomFilter(hashes, 20_000)
    assert (
        bloom_filter.may_hold(members).all()
        and bloom_filter.may_hold(~members).mean() < 0.02
    )
    with settings(spark, {BROADCAST_BYTES_KEY: 4096}):
        assert BloomFilter(hashes, 20_000).may_hold(members).all()


def test_running_sums_span_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3 div 2, 0) AS key", "id", "id % 7 AS n"
    )
    expected = []
    for key, ids in (
        (None, [i for i in range(3000) if i % 3 < 2]),
        (1, range(2, 3000, 3)),
    ):
        prefix_sums = [None, *accumulate(i % 7 for i in ids)]
        expected += [
            (key, i, i % 7, prefix_sum) for i, prefix_sum in zip(ids, prefix_sums)
        ]
    with settings(spark, FIXED_PARTITIONS_CONF):
        assert_same_rows(
            aggregate_before(df, ["key"], ["id"], F.sum, "n", "before"), expected
        )


def generate_mixed_graph_edges():
    rng = random.Random(0)
    chain = rng.sample(range(-2000, 2000), 4000)
    star = [(9999, leaf) for leaf in range(3000, 6000)]
    sparse = [
        (rng.randrange(10_000, 13_000), rng.randrange(10_000, 13_000))
        for _ in range(1600)
    ]
    return [*zip(chain, chain[1:]), *star, *sparse, (7000, 7000)]


def test_connected_components_on_chain_star_and_sparse_graph(spark):
    edges = generate_mixed_graph_edges()
    expected = [
        (node, root)
        for node, root in compute_component_roots(edges).items()
        if node != root
    ]
    with simulate_large_data(spark, rows_per_task=1000):
        components = connected_components(
            spark.createDataFrame(edges, "a long, b long"), max_passes=16
        )
        assert_same_rows(components.rows, expected)


def test_connected_components_raises_if_not_converged(spark):
    with simulate_large_data(spark, rows_per_task=1000), pytest.raises(
        ConvergenceError
    ):
        connected_components(
            spark.createDataFrame(generate_mixed_graph_edges(), "a long, b long"),
            max_passes=1,
        )


def test_roles_are_validated_across_chunks_of_long_conversation(spark):
    turns = spark.range(140_000).selectExpr(
        "id AS turn", "explode(array(0, 1, 2)) AS conv_id"
    )
    offset_expr = "CASE conv_id WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE int(turn >= 65536) END"
    speaker_expr = f"if((turn + {offset_expr}) % 2 = 0, 'user', 'assistant')"
    role_expr = f"if(conv_id = 1 AND turn = 0, 'system', {speaker_expr})"
    assert_same_rows(
        validate(turns.withColumn("role", expr(role_expr))),
        [
            (0, 140_000, False, False, False, True),
            (1, 140_000, False, False, True, False),
            (2, 140_000, False, True, True, False),
        ],
    )
