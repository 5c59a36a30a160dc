"""Backfill the streaming jobs from stored tables and return their final output.

Each job replays its table through ``feed`` in `n_batches` micro-batches, which by default is based
on the table size. When rerun with the same output directory, a job resumes where it stopped and
processes newly added rows. For live input, use `threshmill.streaming` directly.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, size
from pyspark.sql.streaming import DataStreamWriter

from threshmill.files import Folder
from threshmill.functions.common import epoch_micros, finite_sum
from threshmill.operators import classifier
from threshmill.session import settings, shuffle_partitions
from threshmill.sources.catalog import (
    SCHEMAS,
    is_small,
    read_spread,
    read_table,
    table_path,
)
from threshmill.sources.models import ModelStore
from threshmill.sources.outputs import Outputs
from threshmill.sources.replay import ReplaySource
from threshmill.streaming import documents, events
from threshmill.streaming.batches import run_available_now

_MIN_BATCHES = 3
# On-disk bytes per core in each micro-batch. This bounds how many ids a state store holds at once.
_BATCH_BYTES_PER_CORE = 64 << 20

_ARRIVAL_ORDER_COLUMNS = {
    "reader_events": "received_at",
    "doc_changes": "change_id",
    "corpus_docs": "doc_id",
}


def dedup_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Deduplicate redelivered events in a stream, keeping each id in state for only one hour."""
    out = Outputs(spark, out_dir)
    _replay_table(data_dir, "reader_events", out, n_batches, events.distinct_events)
    return spark.read.schema(SCHEMAS["reader_events"]).parquet(out.path("events"))


def stream_events_to_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Write each event once to a day-partitioned table, quarantine invalid ones, and count both."""
    out = Outputs(spark, out_dir)
    _replay_table(data_dir, "reader_events", out, n_batches, events.land_events)
    stored_events = out.table("events").read().withColumn("status", lit("stored"))
    return (
        stored_events.unionByName(out.table("quarantine").read())
        .groupBy("day", "status")
        .agg(
            count("*").alias("n_events"), finite_sum(col("value")).alias("total_value")
        )
    )


def stream_tumbling_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Maintain daily totals by event type, excluding events that arrive over an hour late."""
    out = Outputs(spark, out_dir)
    _replay_table(data_dir, "reader_events", out, n_batches, events.tumbling_windows)
    return out.table("windows").read().drop("window_end", "day")


def stream_sliding_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Maintain one-hour sliding window totals by event type, updating them for late events."""
    out = Outputs(spark, out_dir)
    _replay_table(
        data_dir,
        "reader_events",
        out,
        n_batches,
        events.sliding_windows,
        unused=["props"],
    )
    return out.table("windows").read().drop("day")


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Sessionize reader events that arrive out of order."""
    out = Outputs(spark, out_dir)
    unused = ["event_type", "doc_id", "value", "props"]
    _replay_table(
        data_dir,
        "reader_events",
        out,
        n_batches,
        events.sessions,
        unused,
        in_order=True,
    )
    return out.table("sessions").read().drop("state")


def stream_asof_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Join each purchase to the user's latest view in the prior hour, including late arrivals."""
    out = Outputs(spark, out_dir)
    job = events.match_purchases
    unused = ["value", "props"]
    _replay_table(data_dir, "reader_events", out, n_batches, job, unused, in_order=True)
    return out.table("purchases").read().drop("state")


def stream_doc_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Apply a stream of upserts and deletes to the corpus and maintain its per-source totals."""
    out = Outputs(spark, out_dir)
    job = partial(
        documents.source_totals, corpus=read_spread(spark, data_dir, "corpus_docs")
    )
    _replay_table(data_dir, "doc_changes", out, n_batches, job)
    return out.table("totals").read()


def stream_dedup_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Deduplicate a document stream by text, keeping the first occurrence."""
    out = Outputs(spark, out_dir)
    _replay_table(
        data_dir, "corpus_docs", out, n_batches, documents.first_seen_documents
    )
    return out.table("documents").read().drop("added_at")


def stream_quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Clean, validate and mask incoming documents, and route each to accepted or rejected."""
    out = Outputs(spark, out_dir)
    _replay_table(data_dir, "doc_changes", out, n_batches, documents.quality_gate)
    accepted = out.table("accepted").read().withColumn("failed_rules", array())
    return (
        accepted.unionByName(out.table("rejected").read(), allowMissingColumns=True)
        .withColumn("keep", size("failed_rules") == 0)
        .select("change_id", "doc_id", "keep", "failed_rules", "text")
    )


def stream_score_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Score incoming documents with the saved quality ``model``, training it first if missing."""
    out = Outputs(spark, out_dir)
    model_store = ModelStore(spark, out.path("model"))
    if not model_store.exists():
        labels = classifier.majority_labels(
            read_table(spark, data_dir, "doc_ratings"), "quality"
        )
        labelled = classifier.with_train_test_split(
            read_spread(spark, data_dir, "corpus_docs"), labels
        )
        model_store.save(classifier.fit_on_training_subset(labelled))
    job = partial(documents.score_documents, model=model_store.load())
    _replay_table(data_dir, "doc_changes", out, n_batches, job)
    scores_reader = spark.read.schema(
        "change_id bigint, doc_id bigint, probability double"
    )
    return scores_reader.parquet(out.path("scores"))


def _replay_table(
    data_dir: str,
    name: str,
    out: Outputs,
    n_batches: int | None,
    job: Callable[[DataFrame, Outputs], DataStreamWriter],
    unused: Sequence[str] = (),
    in_order: bool = False,
) -> None:
    spark = out.spark
    if n_batches is None:
        bytes_per_batch = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        n_bytes = Folder(spark, table_path(data_dir, name)).n_bytes()
        n_batches = max(_MIN_BATCHES, math.ceil(n_bytes / bytes_per_batch))
    n_partitions = shuffle_partitions(spark)
    if is_small(spark, data_dir, name):
        # Spark cannot coalesce state store partitions, and each one writes files on every batch.
        n_partitions = min(n_partitions, spark.sparkContext.defaultParallelism)
    spark_conf = {
        "spark.sql.shuffle.partitions": n_partitions,
        # No output waits for the watermark, so a final no-data micro-batch would emit nothing.
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
    }
    order_col = col(_ARRIVAL_ORDER_COLUMNS[name])
    position = epoch_micros(order_col) if name == "reader_events" else order_col
    source = ReplaySource(
        read_table(spark, data_dir, name).drop(*unused), position, out.path("feed")
    )
    with settings(spark, spark_conf), closing(
        source.deliveries(n_batches, in_order)
    ) as batches:
        for _ in batches:
            run_available_now(job(source.stream(), out))
