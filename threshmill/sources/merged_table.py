"""A merge-on-read table whose upsert cost scales with the load size, not the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threshmill.operators.joins import adaptive_join
from threshmill.scratch import measure
from threshmill.sources.table import LoadId, Table

_MAX_PENDING_LOADS = 24


class MergeOnReadTable:
    """A table with one row per `key`, stored as a large base layer plus incremental loads.

    `combine` reduces rows with the table's schema to one per key. It must be commutative,
    associative and idempotent, so that late, duplicate and out-of-order loads are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.table = Table(spark, path, partition_by=["layer"])
        self.key = key
        self.combine = combine

    def initialize(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist. Keys in `rows` must be unique."""
        if not self.table.exists():
            self._write_base(rows)

    def upsert(self, rows: DataFrame, load: LoadId | None = None) -> None:
        """Upsert a load, compacting the pending loads into one when too many accumulate."""
        if self.table.has(load):
            return
        partition_to_replace = None
        if len(self.table.folders()) > _MAX_PENDING_LOADS:
            rows = rows.unionByName(self._layer("loads"))
            partition_to_replace = "layer=loads"
        self.table.append(
            self.combine(rows).withColumn("layer", lit("loads")),
            load,
            partition_to_replace,
        )

    def read(self) -> DataFrame:
        """Return the current snapshot. Only keys present in pending loads are merged."""
        base = self._layer("base")
        loads = self._layer("loads")
        if not self._has_loads():
            return base
        updated_keys = measure(loads.select(self.key).distinct())
        merged = self.combine(
            adaptive_join(base, updated_keys, [self.key], "left_semi").unionByName(
                loads
            )
        )
        return adaptive_join(base, updated_keys, [self.key], "left_anti").unionByName(
            merged
        )

    def versions_of(self, rows: DataFrame) -> DataFrame:
        """Return all stored versions of the keys in `rows`, unmerged to allow column pruning."""
        keys = rows.select(self.key).distinct()
        return adaptive_join(
            self.table.read().drop("layer"), keys, [self.key], "left_semi"
        )

    def compact(self) -> None:
        """Merge pending loads into the base layer so that reads become a plain scan."""
        if self._has_loads():
            self._write_base(self.read())

    def _write_base(self, rows: DataFrame) -> None:
        self.table.overwrite(rows.withColumn("layer", lit("base")))

    def _has_loads(self) -> bool:
        return any(folder.endswith("layer=loads") for folder in self.table.folders())

    def _layer(self, name: str) -> DataFrame:
        return self.table.read(layer=[name]).drop("layer")
