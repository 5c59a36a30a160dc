"""Dataset splits and source resampling, based on a hash of each row's key for reproducibility."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, floor, lit, sequence, when

from threshmill.functions.hashing import uniform_hash

SPLIT_WEIGHTS = {"train": 0.8, "validation": 0.1, "test": 0.1}


def with_split(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: str = "split",
) -> DataFrame:
    """Add a ``split`` column by hashing `key`, so rows with the same key get the same split."""
    if min(weights.values()) < 0 or not math.isclose(sum(weights.values()), 1):
        raise ValueError("Split weights must not be negative and must add up to 1.")
    key_hash = uniform_hash(col(key), seed)
    *names, last_name = weights
    cases = [
        when(key_hash < bound, name)
        for name, bound in zip(names, accumulate(weights.values()))
    ]
    return df.withColumn("split", coalesce(*cases, lit(last_name)))


def resample_by_rate(
    df: DataFrame, key: str, by: str, rates: Mapping[str, float], seed: str = "mix"
) -> DataFrame:
    """Upsample or downsample rows at the rate for their `by` value (1 if not in `rates`).

    Copies are numbered by ``copy_no``. A rate of 2.5 emits every row twice and about half of them
    a third time. Increasing a rate only adds rows; it never drops previously sampled ones.
    """
    if not all(0 <= rate < math.inf for rate in rates.values()):
        raise ValueError("Rates must be finite and not negative.")
    rate_cases = [when(col(by) == value, float(rate)) for value, rate in rates.items()]
    rate = coalesce(*rate_cases, lit(1.0))
    n_copies = floor(rate).cast("int") + (uniform_hash(col(key), seed) < rate % 1).cast(
        "int"
    )
    copy_numbers = when(n_copies > 0, sequence(lit(1), n_copies))
    return df.withColumn("copy_no", explode(copy_numbers))
