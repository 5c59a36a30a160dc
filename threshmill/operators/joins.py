"""Join helpers that choose a strategy by table size and handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from threshmill.scratch import Measured, measure
from threshmill.session import broadcast_bytes, rows_per_task, shuffle_partitions

# Caps the broadcast list of hot keys. Any key left out has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000
# Expected number of sampled rows for a key that exactly fills one salt bucket.
_SAMPLES_PER_SALT = 50


def adaptive_join(
    rows: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, whose keys are not skewed, to a `table` with few rows per key.

    The table's size is measured first. A small table is broadcast so that `rows` is not shuffled;
    otherwise both sides are shuffled. The columns of `rows` come first, in their original order.
    """
    table, strategy = _choose_join_strategy(table)
    return _restore_column_order(rows, rows.join(table.hint(strategy), list(keys), how))


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join like `adaptive_join`, but shuffle with `salted_join` to handle skewed keys in `rows`."""
    table, strategy = _choose_join_strategy(table)
    if strategy == "broadcast":
        return _restore_column_order(rows, rows.join(broadcast(table), list(keys), how))
    joined = salted_join(
        rows, table, keys, how, key_source=key_source, strategy=strategy
    )
    return _restore_column_order(rows, joined)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_part: int | None = None,
    key_source: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join (inner, left, semi or anti) that salts the hot keys of `rows`.

    The rows of `table` are replicated for each salt bucket of their key, and other keys are joined
    as usual. Sampling only determines the number of buckets and never changes the result. It costs
    an extra scan of `rows`, or of `key_source` if given: a cheaper DataFrame with the same keys.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*keys).alias("_key")
    rows_per_part = rows_per_part or rows_per_task(spark)
    sample_fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_part)
    required_salts = ceil(count("*") / (sample_fraction * rows_per_part))
    hot_keys = measure(
        (rows if key_source is None else key_source)
        .select(key_hash)
        .sample(sample_fraction, seed=0)
        .groupBy("_key")
        .agg(least(required_salts, lit(4 * shuffle_partitions(spark))).alias("_parts"))
        .where("_parts > 1")
        .orderBy(desc("_parts"))
        .limit(_MAX_HOT_KEYS)
    )
    if hot_keys.n_rows == 0:
        return rows.join(table.hint(strategy), list(keys), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.select("*", key_hash).join(broadcast(hot_keys.rows), "_key", "left")

    n_salts = coalesce("_parts", lit(1))
    # A hash, unlike a random number, assigns a row the same salt when its task is retried.
    # Including the partition id spreads out rows that are identical in every column.
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = xxhash64(*hashable_columns, spark_partition_id())
    left = with_salt_count(rows).withColumn("_part", pmod(salt, n_salts))
    right = with_salt_count(table).withColumn(
        "_part", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        left.drop("_key", "_parts")
        .join(right.drop("_key", "_parts").hint(strategy), [*keys, "_part"], how)
        .drop("_part")
    )


def _choose_join_strategy(table: DataFrame | Measured) -> tuple[DataFrame, str]:
    """Return the materialized table and the cheapest join strategy that its size allows."""
    measured = table if isinstance(table, Measured) else measure(table)
    spark = measured.rows.sparkSession
    if measured.fits_broadcast:
        return measured.rows, "broadcast"
    # A hash join avoids sorting the other side, but each partition of the table must fit in memory.
    if measured.n_bytes <= broadcast_bytes(spark) * shuffle_partitions(spark):
        return measured.rows, "shuffle_hash"
    return measured.rows, "merge"


def _restore_column_order(rows: DataFrame, joined: DataFrame) -> DataFrame:
    return joined.select(list(dict.fromkeys(rows.columns + joined.columns)))
