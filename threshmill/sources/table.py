"""Output tables on plain Parquet with atomic writes.

Spark's ``overwrite`` deletes before it writes, and its ``append`` duplicates rows when a job is
retried. Here Spark writes to a new subfolder instead, and a small versioned manifest then commits
the folders that make up the table, so an interrupted job leaves the previous version readable.
Nothing is deleted: an overwrite moves the old data to ``_retired`` next to the table, so any
Parquet reader can read the table folder directly. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threshmill.files import Folder

# Idempotency key for a write: (source, batch ID or digest), or a name for a single-load source.
LoadId = tuple[str, int | str] | str

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int | str] = field(default_factory=dict)


class Table:
    """A Parquet table at `path`, partitioned by the `partition_by` columns.

    Each write accepts an optional `load` ID. The table records the latest ID per source and skips
    a write that repeats it, so replaying a load or micro-batch after a restart is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.partition_by = list(partition_by)
        self._root = Folder(spark, path)
        self.path = self._root.path

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def has(self, load: LoadId | None) -> bool:
        """Return whether `load` is the latest committed load for its source."""
        return (
            load is not None
            and _load_to_manifest_entry(load).items() <= self._manifest().loads.items()
        )

    def folders(self) -> list[str]:
        """Return the Parquet folders of the current version, for external readers."""
        return [f"{self.path}/{folder}" for folder in self._manifest().folders]

    def unused_folders(self) -> list[str]:
        """Return folders left by old versions and interrupted writes, which can be cleaned up."""
        unused = set(self._folders_of("write=*")) - set(self._manifest().folders)
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def read(self, **partition_filters: Iterable[object]) -> DataFrame:
        """Return a snapshot of the table that stays readable until the next overwrite.

        Partition filters, as in ``read(state=["open"])``, prune the other partitions before
        their files are listed.
        """
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        folders = manifest.folders
        for column, values in partition_filters.items():
            if column not in self.partition_by:
                raise ValueError(f"{self.path} is not partitioned by {column}.")
            partitions = {
                f"{column}={_NULL_PARTITION if value is None else value}"
                for value in values
            }
            folders = [
                folder
                for folder in folders
                if partitions & set(map(unquote, folder.split("/")))
            ]
        return self._scan(folders, StructType.fromJson(manifest.schema))

    def overwrite(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace all rows and return the new contents, read back from storage.

        `check` validates the written data before the commit; if it raises, nothing is committed.
        """
        self._write(df, load, lambda partition, written_partitions: False, check)
        active_write_dirs = {
            folder.partition("/")[0] for folder in self._manifest().folders
        }
        self._retire(set(self._root.find("write=*")) - active_write_dirs)
        return self.read()

    def append(
        self, df: DataFrame, load: LoadId | None = None, replacing: str | None = None
    ) -> None:
        """Append rows, dropping existing rows in the `replacing` partition, e.g. ``state=open``."""
        self._write(
            df, load, lambda partition, written_partitions: partition != replacing
        )

    def replace_partitions(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(
            df,
            load,
            lambda partition, written_partitions: partition not in written_partitions,
        )

    def _write(
        self,
        df: DataFrame,
        load: LoadId | None,
        should_retain: Callable[[str, set[str]], bool],
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        if self.has(load):
            return
        old_manifest = self._manifest()
        version = old_manifest.version + 1
        schema = df.schema
        write_dir = f"write={version:010d}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{write_dir}")
        new_folders = self._folders_of(write_dir)
        if check:
            check(self._scan(new_folders, schema))
        written_partitions = {_get_partition_path(folder) for folder in new_folders}
        retained_folders = [
            folder
            for folder in old_manifest.folders
            if should_retain(_get_partition_path(folder), written_partitions)
        ]
        if retained_folders and _column_types(schema) != _column_types(
            StructType.fromJson(old_manifest.schema)
        ):
            raise ValueError(
                f"{schema.simpleString()} does not fit the rows at {self.path}."
            )
        new_manifest = _Manifest(
            version,
            schema.jsonValue(),
            retained_folders + new_folders,
            old_manifest.loads | _load_to_manifest_entry(load),
        )
        self._root.create_text(
            f"_manifest-{version:010d}.json", json.dumps(asdict(new_manifest))
        )
        self._retire(self._root.find("_manifest-*.json")[:-2])

    def _retire(self, names: Iterable[str]) -> None:
        parent_dir, _, table_name = self.path.rpartition("/")
        for name in names:
            self._root.move(
                name,
                f"{parent_dir}/_retired/{table_name}/{name}-{uuid.uuid4().hex[:8]}",
            )

    def _manifest(self) -> _Manifest:
        manifest_files = self._root.find("_manifest-*.json")
        fields = (
            json.loads(self._root.read_text(manifest_files[-1]))
            if manifest_files
            else {}
        )
        # Backward compatibility: version 0.1 stored loads as a list of names.
        if isinstance(fields.get("loads"), list):
            fields["loads"] = dict.fromkeys(fields["loads"], 0)
        return _Manifest(**fields)

    def _folders_of(self, write_pattern: str) -> list[str]:
        return self._root.find(
            "/".join([write_pattern, *(f"{column}=*" for column in self.partition_by)])
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance partitions by `columns` before a write to avoid small files.

    Unlike a repartition, this splits a skewed key across as many tasks as needed.
    """
    return df.hint("rebalance", *columns)


def _load_to_manifest_entry(load: LoadId | None) -> dict[str, int | str]:
    return dict([(load, 0) if isinstance(load, str) else load]) if load else {}


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
