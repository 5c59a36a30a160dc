"""Streaming jobs for reader events: ingestion, windowing, sessionization and as-of joins.

Client clocks are unreliable, so no watermark is ever set on ``ts``: one clock running ahead would
make Spark drop other users' events as late. Progress is tracked on ``received_at`` instead. Every
job except `land_events` requires the stream to arrive in that order.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, timestamp_micros, when
from pyspark.sql.streaming import DataStreamWriter

from threshmill.functions.common import epoch_micros, to_micros
from threshmill.operators.events import (
    SESSION_GAP,
    merge_sessions,
    purchases_with_last_view,
    build_partial_sessions,
    window_totals,
)
from threshmill.operators.joins import adaptive_join
from threshmill.scratch import checkpoint
from threshmill.sources.outputs import Outputs
from threshmill.sources.table import LoadId, Table, rebalance_by
from threshmill.streaming.batches import append_to_parquet, foreach_batch

EVENT_TYPES = ("view", "click", "purchase", "signup", "error")
HOUR = timedelta(hours=1)


def deduplicate_events(events: DataFrame, memory: timedelta = HOUR) -> DataFrame:
    """Deduplicate events by ``event_id``, expiring state after a watermark delay of `memory`.

    A replayed table is watermarked on ``feed_position``, so events added to it late are kept.
    """
    is_replayed = "feed_position" in events.columns
    position = col("feed_position") if is_replayed else epoch_micros(col("received_at"))
    # Spark's initial watermark is the Unix epoch, which would drop rows received at or before it.
    received_micros = greatest(position, lit(1))
    return (
        events.withColumn("_received", timestamp_micros(received_micros))
        .withWatermark("_received", f"{memory.total_seconds()} seconds")
        .dropDuplicates(["event_id", "_received"])
        .drop("_received", "feed_position")
    )


def distinct_events(
    events: DataFrame, out: Outputs, memory: timedelta = HOUR
) -> DataStreamWriter:
    """Append deduplicated events to the Parquet folder ``events``."""
    return append_to_parquet(deduplicate_events(events, memory), out, "events")


def land_events(events: DataFrame, out: Outputs) -> DataStreamWriter:
    """Ingest deduplicated events into ``events``, partitioned by day.

    Invalid events go to ``quarantine`` with their ``status``. A redelivery can arrive at any time
    but falls in the same partition as its original, so IDs are looked up only for the days in a
    batch, and the stream itself is stateless.
    """
    events_table = out.table("events", ["day"])
    quarantine_table = out.table("quarantine", ["day"])
    status = (
        when(col("ts").isNull(), "no_time")
        .when(col("event_type").isin(*EVENT_TYPES), "stored")
        .otherwise("bad_type")
    )

    def ingest_batch(batch_df: DataFrame, load: LoadId) -> None:
        batch_df, days = checkpoint(batch_df.distinct()), _get_distinct_dates(batch_df)
        existing_dfs = [
            table.read(day=days)
            for table in (events_table, quarantine_table)
            if table.exists()
        ]
        if existing_dfs:
            existing_ids_df = reduce(
                DataFrame.union, (df.select("event_id") for df in existing_dfs)
            )
            duplicate_ids_df = adaptive_join(
                existing_ids_df, batch_df.select("event_id"), ["event_id"]
            )
            batch_df = adaptive_join(
                batch_df, duplicate_ids_df, ["event_id"], "left_anti"
            )
        events_table.append(
            rebalance_by(batch_df.where("status = 'stored'").drop("status"), "day"),
            load,
        )
        quarantine_table.append(
            rebalance_by(batch_df.where("status <> 'stored'"), "day"), load
        )

    labelled_df = events.withColumns({"day": col("ts").cast("date"), "status": status})
    return foreach_batch(labelled_df.drop("feed_position"), out, ingest_batch)


def tumbling_windows(
    events: DataFrame, out: Outputs, size: str = "1 day", lateness: timedelta = HOUR
) -> DataStreamWriter:
    """Maintain totals in ``windows``. Late events and null timestamps go to ``set_aside``."""

    def aggregate_batch(batch_df: DataFrame, load: LoadId) -> None:
        on_time = _is_on_time(lateness)
        out.table("set_aside").append(rebalance_by(batch_df.where(~on_time)), load)
        _merge_window_totals(out, window_totals(batch_df.where(on_time), size), load)

    return foreach_batch(deduplicate_events(events), out, aggregate_batch)


def sliding_windows(
    events: DataFrame, out: Outputs, size: str = "1 hour", slide: str = "15 minutes"
) -> DataStreamWriter:
    """Maintain totals in ``windows``, updating committed windows however late an event arrives."""

    def aggregate_batch(batch_df: DataFrame, load: LoadId) -> None:
        _merge_window_totals(out, window_totals(batch_df, size, slide), load)

    return foreach_batch(
        deduplicate_events(events).select("ts", "event_type", "value"),
        out,
        aggregate_batch,
    )


def sessions(
    events: DataFrame,
    out: Outputs,
    gap: timedelta = SESSION_GAP,
    lateness: timedelta = HOUR,
) -> DataStreamWriter:
    """Sessionize events into ``sessions``. Only the ``state=open`` partition is ever rewritten."""
    sessions_table = out.table("sessions", ["state"])

    def update_sessions(batch_df: DataFrame, load: LoadId) -> None:
        partial_sessions_df = _union_open_rows(
            build_partial_sessions(batch_df.where(_is_on_time(lateness)), gap),
            sessions_table,
        )
        state = _get_window_state(col("session_end") + lit(gap), batch_df, lateness)
        sessions_table.append(
            merge_sessions(partial_sessions_df, gap).withColumn("state", state),
            load,
            "state=open",
        )

    return foreach_batch(
        deduplicate_events(events).select("user_id", "ts", "received_at"),
        out,
        update_sessions,
    )


def match_purchases(
    events: DataFrame, out: Outputs, reach: timedelta = HOUR, lateness: timedelta = HOUR
) -> DataStreamWriter:
    """As-of join each purchase to its user's latest view up to `reach` before it.

    Results are written to ``purchases``, with ``state`` open while a better match can still
    arrive. Events that may still be part of a match are buffered in ``waiting``.
    """
    purchases_table = out.table("purchases", ["state"])
    buffer_table = out.table("waiting", ["state"])
    is_view = col("event_type") == "view"

    def match_batch(batch_df: DataFrame, load: LoadId) -> None:
        is_eligible = (
            col("event_type").isin("view", "purchase") & col("user_id").isNotNull()
        )
        expiry_ts = when(is_view, col("ts") + lit(reach)).otherwise(col("ts"))
        candidates_df = _union_open_rows(
            batch_df.where(is_eligible & _is_on_time(lateness)), buffer_table
        )
        candidates_df = candidates_df.withColumn(
            "state", _get_window_state(expiry_ts, batch_df, lateness)
        )
        within_lookback = col("view_ts") + lit(reach) >= col("ts")
        view_columns = {
            column: when(within_lookback, col(column))
            for column in ("view_event_id", "view_doc_id")
        }
        matched_df = purchases_with_last_view(candidates_df, carry=["state"])
        # Write the matches first: a replay needs the buffered events they were computed from.
        purchases_table.append(
            matched_df.withColumns(view_columns).drop("view_ts"),
            load,
            replacing="state=open",
        )
        buffer_table.overwrite(
            rebalance_by(candidates_df.where("state = 'open'")), load
        )

    columns = ["event_id", "user_id", "event_type", "doc_id", "ts", "received_at"]
    return foreach_batch(deduplicate_events(events).select(columns), out, match_batch)


def _is_on_time(lateness: timedelta) -> Column:
    return coalesce(col("received_at") <= col("ts") + lit(lateness), lit(False))


def _get_window_state(
    window_end: Column, batch_df: DataFrame, lateness: timedelta
) -> Column:
    """Return ``closed`` once no on-time event with ``ts`` up to `window_end` can still arrive."""
    (max_received_micros,) = batch_df.agg(
        F.max(epoch_micros(col("received_at")))
    ).first()
    is_closed = epoch_micros(window_end) + to_micros(lateness) < lit(
        max_received_micros
    )
    return when(is_closed, "closed").otherwise("open")


def _union_open_rows(df: DataFrame, table: Table) -> DataFrame:
    if not table.exists():
        return df
    return df.unionByName(table.read(state=["open"]).drop("state"))


def _get_distinct_dates(df: DataFrame) -> list[date | None]:
    """Return the distinct ``day`` values in `df`."""
    return [row.day for row in df.select("day").distinct().collect()]


def _merge_window_totals(out: Outputs, totals_df: DataFrame, load: LoadId) -> None:
    """Add a batch's totals to the stored windows, rewriting only the affected day partitions."""
    windows_table = out.table("windows", ["day"])
    totals_df = checkpoint(
        totals_df.withColumn("day", col("window_start").cast("date"))
    )
    if windows_table.exists():
        totals_df = (
            totals_df.unionByName(
                windows_table.read(day=_get_distinct_dates(totals_df))
            )
            .groupBy("window_start", "window_end", "event_type", "day")
            .agg(
                F.sum("n_events").alias("n_events"),
                F.sum("total_value").alias("total_value"),
            )
        )
    windows_table.replace_partitions(rebalance_by(totals_df, "day"), load)
