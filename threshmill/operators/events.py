"""User event analytics: time windows, sessionization, attribution and late data.

Events have an ``event_id``, a ``user_id``, an ``event_type``, an event time ``ts`` and an ingestion
time ``received_at``. Rows that share an ``event_id`` are redeliveries, identical in every column.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    try_divide,
    when,
    window,
)

from threshmill.functions.common import (
    epoch_micros,
    finite_sum,
    floor_divide,
    to_micros,
)
from threshmill.operators.changes import changes_to_versions, documents_to_versions
from threshmill.operators.joins import lookup
from threshmill.operators.ordered import aggregate_before, asof_join
from threshmill.scratch import checkpoint

SESSION_GAP = timedelta(minutes=30)

# 2**14 HyperLogLog registers give a distinct count with a standard error under 1%.
_SKETCH_BITS = 14


def window_totals(events: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Count rows and sum their finite ``value`` per time window and ``event_type``."""
    return (
        events.groupBy(window("ts", size, slide or size), "event_type")
        .agg(
            count("*").alias("n_events"), finite_sum(col("value")).alias("total_value")
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "event_type",
            "n_events",
            "total_value",
        )
    )


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate deduplicated events into one partial session per user and `gap`-long time bucket.

    A bucket is too short to contain a session boundary. The number of rows per user is bounded by
    the time range rather than the event count, which limits skew from very active users.
    """
    return (
        events.dropna(subset=["user_id", "ts"])
        .groupBy(
            "user_id",
            floor_divide(epoch_micros(col("ts")), to_micros(gap)).alias("slot"),
        )
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("n_events"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's partial or complete sessions that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("opens", col("session_start") > max_previous_end + lit(gap))
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("session")
    )


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's events into sessions, splitting on inactivity longer than `gap`."""
    distinct_events = events.select("event_id", "user_id", "ts").distinct()
    return merge_sessions(build_partial_sessions(distinct_events, gap), gap)


def purchases_with_last_view(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Join each purchase to the id, time and document of its user's latest view at or before it."""
    event_type = col("event_type")
    purchases = events.where(event_type == "purchase").select(
        "event_id", "user_id", "ts", *carry
    )
    views = events.where((event_type == "view") & col("ts").isNotNull()).select(
        "user_id",
        *(col(name).alias(f"view_{name}") for name in ("event_id", "ts", "doc_id")),
    )
    return asof_join(
        purchases.distinct(), views, "user_id", "ts", "view_ts", "view_event_id"
    )


def revenue_by_viewed_source(
    events: DataFrame, docs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Attribute each purchase to the source of the last viewed document, as of the view time."""
    doc_history = (
        documents_to_versions(docs)
        .unionByName(changes_to_versions(changes))
        .select(col("doc_id").alias("view_doc_id"), "changed_at", "change_id", "source")
    )
    purchases = purchases_with_last_view(events, carry=["value"])
    return (
        asof_join(
            purchases, doc_history, "view_doc_id", "view_ts", "changed_at", "change_id"
        )
        .groupBy("source")
        .agg(
            count("*").alias("n_purchases"),
            count_distinct("user_id").alias("n_buyers"),
            finite_sum(col("value")).alias("revenue"),
        )
    )


def active_users(events: DataFrame, n_days: int = 7) -> DataFrame:
    """Count events and estimate daily and rolling `n_days` active users for each day with events."""
    daily_stats = (
        events.where(col("ts").isNotNull())
        .select("event_id", col("ts").cast("date").alias("day"), "user_id")
        .distinct()
        .groupBy("day")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )

    def same_day_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    return (
        daily_stats.withColumn("age", explode(lit(list(range(n_days)))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            same_day_value(col("n")).alias("n_events"),
            same_day_value(hll_sketch_estimate("users")).alias("users_1d"),
            hll_sketch_estimate(hll_union_agg("users", True)).alias(f"users_{n_days}d"),
        )
        .where(col("n_events").isNotNull())
    )


def lateness_report(events: DataFrame, delays_seconds: Sequence[int]) -> DataFrame:
    """Count late events for each watermark delay.

    An event is late if it is more than the delay behind the maximum ``ts`` received before it.
    """
    event_times = checkpoint(
        events.where(col("ts").isNotNull())
        .select("event_id", "received_at", epoch_micros(col("ts")).alias("time"))
        .distinct()
    )
    arrivals = event_times.groupBy("received_at").agg(
        F.min("time").alias("oldest"), F.max("time").alias("newest")
    )
    high_watermarks = (
        aggregate_before(arrivals, [], ["received_at"], F.max, "newest", "mark")
        .where(col("mark") - col("oldest") > min(delays_seconds) * 1_000_000)
        .select("received_at", "mark")
    )
    lag = col("mark") - col("time")
    counts = [
        struct(
            lit(delay).alias("delay_seconds"),
            count("*").alias("n_events"),
            count_if(lag > delay * 1_000_000).alias("n_late"),
        )
        for delay in delays_seconds
    ]
    return (
        lookup(event_times, high_watermarks, ["received_at"], "left")
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumn("late_share", try_divide("n_late", "n_events"))
    )
