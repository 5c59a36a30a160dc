"""Job output locations and shared writers that validate data before committing it."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threshmill.files import Folder
from threshmill.functions.hashing import assign_shard
from threshmill.scratch import new_scratch_dir
from threshmill.sources.table import Table, rebalance_by


class OutputValidationError(RuntimeError):
    """Raised when written files fail validation and are therefore not committed."""


class Outputs:
    """A job's output directory: `out_dir` if given, otherwise a new scratch directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = str(out_dir) if out_dir else new_scratch_dir(spark, "output").path

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return the named output table, which may not exist yet."""
        return Table(self.spark, self.path(name), partition_by)

    def pin(self, name: str, provenance: object) -> None:
        """Record the provenance of the job's state, and raise if a later run's differs."""
        root = Folder(self.spark, self.root)
        requested = json.dumps(provenance, sort_keys=True)
        if not root.exists(f"{name}.json"):
            root.create_text(f"{name}.json", requested)
        elif (stored := root.read_text(f"{name}.json")) != requested:
            raise ValueError(
                f"{root.path} was started with the {name} {stored}; choose a new output folder."
            )


def write_shards(df: DataFrame, path: str, key: str, n_shards: int) -> DataFrame:
    """Overwrite the table at `path`, partitioned by the ``shard`` of `key`, and read it back."""
    expected_count = df.count()

    def validate_row_count(written_df: DataFrame) -> None:
        if (actual_count := written_df.count()) != expected_count:
            raise OutputValidationError(
                f"{path} would hold {actual_count} rows instead of {expected_count}."
            )

    sharded_df = rebalance_by(
        df.withColumn("shard", assign_shard(col(key), n_shards)), "shard"
    )
    return Table(df.sparkSession, path, ["shard"]).overwrite(
        sharded_df, check=validate_row_count
    )
