"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_file_versions(
    spark: SparkSession, location: str
) -> tuple[tuple[str, int, int], ...]:
    """Return the path, size and modification time of a file, or of each direct child of a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    statuses = file_system.listStatus(path)
    return tuple(
        sorted(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in statuses
        )
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries in a directory. This is much cheaper than fetching their names."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return len(file_system.listStatus(path)) if file_system.exists(path) else 0


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it exists. An empty file cannot be partially written."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


class TemporaryFolder:
    """A new temporary directory, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
