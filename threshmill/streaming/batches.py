"""Shared helpers for streaming jobs: sinks and an available-now query runner."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from threshmill.scratch import new_scratch_dir
from threshmill.sources.outputs import Outputs
from threshmill.sources.replay import OutOfOrder
from threshmill.sources.table import LoadId


def foreach_batch(
    stream_df: DataFrame,
    out: Outputs,
    process_batch: Callable[[DataFrame, LoadId], None],
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch and a load ID that is stable across replays.

    Passing that ID to every table write makes replays idempotent. The batch is first staged in
    the shared scratch directory, so stateful operators run only once however often
    `process_batch` reads it, and its joins are planned with accurate size statistics.
    """
    spark = stream_df.sparkSession

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        staging_dir = new_scratch_dir(spark, "batch")
        try:
            batch_df.write.parquet(staging_dir.path)
            staged_df = spark.read.schema(batch_df.schema).parquet(staging_dir.path)
            # Process the first batch even if it is empty, so the output tables are created.
            if batch_id == 0 or not staged_df.isEmpty():
                process_batch(staged_df, (query_id, batch_id))
        finally:
            staging_dir.remove()

    return stream_df.writeStream.foreachBatch(stage_and_process).option(
        "checkpointLocation", _checkpoint_path(out)
    )


def append_to_parquet(
    stream_df: DataFrame, out: Outputs, name: str
) -> DataStreamWriter:
    """Append a stream to a Parquet folder using Spark's built-in exactly-once file sink."""
    writer = stream_df.writeStream.format("parquet").option("path", out.path(name))
    return writer.option("checkpointLocation", _checkpoint_path(out))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop. A later call resumes from the checkpoint.

    Raises `OutOfOrder` if a watermark dropped late rows, which Spark only reports as a metric.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    if n_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
        raise OutOfOrder(
            f"{n_dropped} rows arrived behind the watermark and were not processed."
        )


def _checkpoint_path(out: Outputs) -> str:
    return out.path("checkpoint")
