"""Skew-resistant running aggregates and as-of joins that split a key's rows across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from threshmill.scratch import checkpoint


def aggregate_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    value_col: str,
    result_col: str,
) -> DataFrame:
    """Add `result_col`, the `agg_func` of `value_col` over the preceding rows of each group.

    The result is null for a group's first row. `agg_func` must be ``F.sum``, ``F.min`` or
    ``F.max``. Ties in `order_cols` are ordered arbitrarily. Rows are range-partitioned evenly, and
    each partition is seeded with the aggregate of the partitions before it.
    """

    def aggregate_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_seeds = (
        partitioned.groupBy("_range", *group_cols)
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, aggregate_preceding(list(group_cols), ["_range"]))
    )
    return (
        partitioned.withColumn("_is_row", lit(True))
        .unionByName(
            partition_seeds.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumn(
            result_col,
            aggregate_preceding(["_range", *group_cols], ["_is_row", *order_cols]),
        )
        .where("_is_row")
        .drop("_range", "_is_row")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tie_break: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Ties on time are resolved by the highest `tie_break`. A right row with a null time is treated
    as effective from the start. A left row with a null key, a null time or no match gets nulls.

    Both sides are unioned into one timeline and matched by a running maximum, so there is no
    join fan-out.
    """
    right_cols = [name for name in right.columns if name != key]
    payload_cols = [name for name in right_cols if name not in (right_time, tie_break)]
    left_events = left.select(
        when(col(left_time).isNotNull(), col(key)).alias("key"),
        col(left_time).alias("time"),
        struct(*left.columns).alias("left"),
    )
    right_events = right.where(col(key).isNotNull()).select(
        col(key).alias("key"),
        col(right_time).alias("time"),
        struct(right_time, tie_break, *payload_cols).alias("right"),
    )
    # The hash acts as a salt, so range partitioning can split rows with the same key and time.
    timeline = left_events.unionByName(
        right_events, allowMissingColumns=True
    ).withColumns(
        {"is_left": col("left").isNotNull(), "spread": F.hash("left", "right")}
    )
    return (
        aggregate_before(
            timeline, ["key"], ["time", "is_left", "spread"], F.max, "right", "match"
        )
        .where("is_left")
        .select("left.*", *(col("match")[name].alias(name) for name in right_cols))
    )
