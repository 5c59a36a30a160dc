"""Hadoop FileSystem helpers for file operations that the DataFrame API does not cover."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self.path = self._root.toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = (
            self._files.globStatus(self._path_class(f"{escaped_root}/{pattern}")) or []
        )
        paths = (status.getPath().toString() for status in statuses)
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def is_smaller_than(self, n_bytes: int) -> bool:
        """Return whether the total file size is below `n_bytes`. Listing stops at that limit."""
        statuses = self._files.listStatusIterator(self._root)
        while n_bytes > 0 and statuses.hasNext():
            n_bytes -= self._files.getContentSummary(
                statuses.next().getPath()
            ).getLength()
        return n_bytes > 0

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer.")

    def n_bytes(self) -> int:
        """Return the total size of all files in bytes."""
        return self._files.getContentSummary(self._root).getLength()

    def move(self, name: str, target: str) -> None:
        """Move a file or directory to a `target` path that does not exist yet."""
        destination = self._path_class(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._child(name), destination):
            raise OSError(f"{self.path}/{name} could not be moved to {target}.")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary directory under `parent`; the only deletable `Folder` type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. It must already exist."""
        self._files.deleteOnExit(self._root)
