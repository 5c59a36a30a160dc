"""Tests that intermediate results are deleted from shared scratch storage once no longer needed."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import SimulatedCrash, simulate_large_data, assert_same_rows
from threshmill.operators.components import connected_components
from threshmill.scratch import get_scratch_root, materialize, run_stages


def list_stash_dirs(spark) -> set[Path]:
    root = Path(get_scratch_root(spark).removeprefix("file:"))
    return {*root.glob("stash-*"), *root.glob("stage-*/stash-*")}


def test_run_stages_retains_only_final_result(spark):
    input_df = materialize(spark.range(3))
    initial_dirs = list_stash_dirs(spark)
    new_dir_counts = []

    def double_ids(df):
        new_dir_counts.append(len(list_stash_dirs(spark) - initial_dirs))
        return materialize(df).withColumn("id", col("id") * 2)

    result_df = run_stages(input_df, [double_ids] * 3)
    assert (
        new_dir_counts == [0, 1, 1] and len(list_stash_dirs(spark) - initial_dirs) == 1
    )
    assert_same_rows(result_df, [(0,), (8,), (16,)])
    assert input_df.count() == 3


def test_failed_stage_cleans_up_scratch_files(spark):
    def failing_stage(df):
        materialize(df)
        raise SimulatedCrash

    initial_dirs = list_stash_dirs(spark)
    with pytest.raises(SimulatedCrash):
        run_stages(spark.range(3), [failing_stage])
    assert list_stash_dirs(spark) == initial_dirs
    materialize(spark.range(3))
    [new_dir] = list_stash_dirs(spark) - initial_dirs
    assert not new_dir.parent.name.startswith("stage-")


def test_connected_components_cleans_up_scratch_files(spark):
    initial_dirs = list_stash_dirs(spark)
    with simulate_large_data(spark):
        roots = connected_components(spark.range(12).selectExpr("id", "id + 1 AS next"))
    assert_same_rows(roots.rows, [(node, 0) for node in range(1, 13)])
    assert list_stash_dirs(spark) == initial_dirs
