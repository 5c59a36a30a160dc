"""Replay a stored table into an incremental job, backfill-style, as batch loads or a stream."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    lit,
    percentile_approx,
    size,
    struct,
    zeroifnull,
)

from threshmill.files import Folder, ScratchFolder
from threshmill.functions.hashing import row_hash, rows_digest
from threshmill.scratch import materialize
from threshmill.sources.table import LoadId, rebalance_by


class OutOfOrder(RuntimeError):
    """Raised when late rows arrive for a stream that requires ordered input."""


def compute_digest(rows: DataFrame) -> str:
    """Return a short content digest that changes if any row changes."""
    return rows.agg(rows_digest(rows.columns)).first()[0]


def split_into_loads(
    rows: DataFrame, position_col: str, n_loads: int
) -> Iterator[tuple[LoadId, DataFrame]]:
    """Split `rows` into equal-width ranges of the non-null integer column `position_col`.

    Each load id includes a content digest, so only identical rows count as a replayed load.
    """
    min_pos, max_pos = rows.agg(
        zeroifnull(F.min(position_col)), zeroifnull(F.max(position_col))
    ).first()
    width = (max_pos - min_pos) // n_loads + 1
    for load_index, start in enumerate(range(min_pos, max_pos + 1, width)):
        load = rows.where(
            col(position_col).between(start, min(start + width - 1, max_pos))
        )
        yield (f"range {load_index} of {position_col}", compute_digest(load)), load


class ReplaySource:
    """A file stream source at `path` that replays `rows` in ranges of the integer `position`.

    Delivered files are retained, so a later run delivers only the remaining rows, whether the
    previous run was interrupted or the table has grown. Each row gets a ``feed_position`` column:
    its `position`, raised to at least the high-water mark of earlier runs.
    """

    def __init__(self, rows: DataFrame, position: Column, path: str):
        self._spark = rows.sparkSession
        self._columns = rows.columns
        self._rows = rows.withColumn("feed_position", position)
        self._root = Folder(self._spark, path)
        self._delivered = f"{self._root.path}/delivery-*"

    def stream(self) -> DataFrame:
        """Return all delivered rows as a streaming DataFrame, regardless of file age."""
        reader = self._spark.readStream.schema(self._rows.schema).option(
            "maxFileAge", "36500d"
        )
        return reader.parquet(self._delivered)

    def deliveries(self, n_ranges: int, in_order: bool = False) -> Iterator[None]:
        """Publish one range per iteration, for the caller to process before requesting the next.

        Ordering thus never depends on file modification times, which some stores cannot set. Always
        yields at least once. With `in_order`, rows below the high-water mark raise `OutOfOrder`.
        """
        rows = self._undelivered(in_order)
        quantiles = [i / n_ranges for i in range(1, n_ranges + 1)]
        (upper_bounds,) = rows.agg(
            percentile_approx("feed_position", quantiles)
        ).first()
        staging = ScratchFolder(self._spark, self._root.path, "_staging")
        try:
            if upper_bounds:
                exceeded_bounds = F.filter(
                    lit(upper_bounds), lambda bound: bound < col("feed_position")
                )
                bucketed = rows.withColumn(
                    "range", format_string("%09d", size(exceeded_bounds))
                )
                rebalance_by(bucketed).write.partitionBy("range").parquet(staging.path)
            elif not self._root.find("delivery-*"):
                # A stream creates its tables in its first micro-batch, so publish an empty one.
                rows.write.parquet(f"{staging.path}/range=none")
            else:
                yield
            for partition_dir in staging.find("range=*"):
                staging.move(
                    partition_dir, f"{self._root.path}/delivery-{uuid.uuid4().hex}"
                )
                yield
        finally:
            staging.remove()

    def _undelivered(self, in_order: bool) -> DataFrame:
        if not self._root.find("delivery-*"):
            return self._rows
        delivered = self._spark.read.schema(self._rows.schema).parquet(self._delivered)
        (high_water_mark,) = delivered.agg(F.max("feed_position")).first()
        row_key = struct(self._columns[0], row_hash(self._columns)).alias("_row")
        delivered_keys = delivered.select(row_key).distinct()
        rows = materialize(
            self._rows.select("*", row_key)
            .join(delivered_keys, "_row", "left_anti")
            .drop("_row")
        )
        if (
            in_order
            and not rows.where(col("feed_position") < high_water_mark).isEmpty()
        ):
            raise OutOfOrder(
                f"New rows precede those in {self._root.path}; use a new folder."
            )
        return rows.withColumn(
            "feed_position", greatest("feed_position", lit(high_water_mark))
        )
