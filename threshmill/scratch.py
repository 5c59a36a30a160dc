"""Persist intermediate results to shared scratch storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    map_entries,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from threshmill.files import ScratchFolder
from threshmill.session import broadcast_bytes, settings

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_PARENT_KEY = "threshmill.stashParent"
_SLOT_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="threshmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a new, unique directory under the scratch root."""
    return ScratchFolder(spark, get_scratch_root(spark), label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to truncate their lineage. Best when all columns are read back."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Best for wide rows that allow column pruning."""
    return _materialize_to(_new_materialization_dir(rows.sparkSession), rows)


@contextmanager
def stashed(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a ``with`` block, then delete the files."""
    scratch_dir = _new_materialization_dir(rows.sparkSession)
    try:
        yield _materialize_to(scratch_dir, rows)
    finally:
        scratch_dir.remove()


def run_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `stages` in order, materializing each output. Only the final output is retained.

    Once a stage's output is written, the previous output and any intermediates the stage
    materialized are deleted. Peak scratch usage thus depends on the largest stage, not the total.
    """
    spark, previous_dir = rows.sparkSession, None
    for stage in stages:
        output_dir = _new_materialization_dir(spark)
        with _temporary_scratch_scope(spark):
            rows = _materialize_to(output_dir, stage(rows))
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return rows


@contextmanager
def _temporary_scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's materializations to a temporary directory that is deleted on exit."""
    context = spark.sparkContext
    scope_dir = new_scratch_dir(spark, "stage")
    previous_parent = context.getLocalProperty(_SCRATCH_PARENT_KEY)
    context.setLocalProperty(_SCRATCH_PARENT_KEY, scope_dir.path)
    try:
        yield
    finally:
        context.setLocalProperty(_SCRATCH_PARENT_KEY, previous_parent)
        scope_dir.remove()


def _new_materialization_dir(spark: SparkSession) -> ScratchFolder:
    parent = spark.sparkContext.getLocalProperty(
        _SCRATCH_PARENT_KEY
    ) or get_scratch_root(spark)
    return ScratchFolder(spark, parent, "stash")


def _materialize_to(scratch_dir: ScratchFolder, rows: DataFrame) -> DataFrame:
    # Once the rows are on shared storage, the upstream shuffle files only waste local disk space.
    with settings(rows.sparkSession, {_SHUFFLE_CLEANUP_KEY: True}):
        rows.write.parquet(scratch_dir.path)
    scratch_dir.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its row count and uncompressed size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.n_bytes <= broadcast_bytes(self.rows.sparkSession)

    def drop(self, *columns: str) -> "Measured":
        """Return a copy without `columns`. The recorded size remains a valid upper bound."""
        return replace(self, rows=self.rows.drop(*columns))

    def renamed(self, **new_names: str) -> "Measured":
        """Return a copy with the given columns renamed."""
        return replace(self, rows=self.rows.withColumnsRenamed(new_names))


def measure(rows: DataFrame) -> Measured:
    """Checkpoint `rows` and collect their count and size in the same pass.

    Catalyst's estimates ignore explodes and compression, so they are unsafe for broadcast decisions.
    """
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    observed = rows.observe(
        "size", count("*"), zeroifnull(F.sum(row_bytes + _SLOT_BYTES))
    )
    checkpointed = checkpoint(observed)
    # An Observation object would wait for a listener event, which a busy cluster may drop.
    metrics = observed._jdf.queryExecution().observedMetrics().apply("size")
    return Measured(checkpointed, metrics.getLong(0), metrics.getLong(1))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: one fixed-width slot plus any variable-length data."""
    slot_bytes = lit(_SLOT_BYTES)
    if isinstance(data_type, (StringType, BinaryType)):
        variable_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        variable_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_bytes(map_entries(value), ArrayType(entry_type))
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _VARIABLE_WIDTH_TYPES
    ):
        variable_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, ArrayType):
        variable_bytes = array_size(value) * slot_bytes
    else:
        return slot_bytes
    return slot_bytes + coalesce(variable_bytes, lit(0))
