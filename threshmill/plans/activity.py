"""Batch jobs that analyse reader activity."""

from pyspark.sql import DataFrame, SparkSession

from threshmill.operators import events
from threshmill.sources.catalog import read_table

# Candidate watermark delays: 1 minute, 10 minutes, 1 hour, 6 hours and 1 day.
DELAYS_SECONDS = (60, 600, 3600, 21600, 86400)


def window_events(
    spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count and sum events by type in sliding windows."""
    return events.window_totals(read_table(spark, data_dir, "events"), size, slide)


def window_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active readers."""
    return events.active_users(read_table(spark, data_dir, "reader_events"))


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each reader's events into sessions separated by more than 30 minutes of inactivity."""
    return events.sessionize(read_table(spark, data_dir, "reader_events"))


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the same reader's latest view at or before the purchase time."""
    return events.purchases_with_last_view(read_table(spark, data_dir, "reader_events"))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the last viewed document's source, as of the time of the view."""
    return events.revenue_by_viewed_source(
        read_table(spark, data_dir, "reader_events"),
        read_table(spark, data_dir, "corpus_docs"),
        read_table(spark, data_dir, "doc_changes"),
    )


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late events each candidate watermark delay could drop, to help choose one."""
    return events.lateness_report(
        read_table(spark, data_dir, "reader_events"), DELAYS_SECONDS
    )
