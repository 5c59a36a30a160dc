"""General-purpose column expressions."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    expr,
    lit,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `func`.

    Without this, an expression referenced inside an array lambda is re-evaluated per element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true; never null."""
    names = [when(conditions[name], name) for name in sorted(conditions)]
    return array_compact(array(*names)).cast("array<string>")


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_sum(number: Column) -> Column:
    """Aggregate function: sum the finite values, returning null if there are none."""
    return F.sum(when(is_finite(number), number))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    quotient = call_function("div", dividend, lit(divisor))
    return quotient - (dividend % divisor < 0).cast("int")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, regardless of the session time zone."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)
