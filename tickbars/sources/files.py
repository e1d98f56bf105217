"""File system operations not provided by Spark's readers and writers."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession

# Metadata log where a streaming file sink records its committed files.
_SINK_METADATA_DIR = "_spark_metadata"


class FileSystemPath:
    """A file or directory on any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._spark = spark
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> FileSystemPath:
        return FileSystemPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def contents(self) -> list[str]:
        """Return ``names`` without the hidden entries that Spark's readers ignore."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def contains(self, other: FileSystemPath) -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.create(self._path).close()

    def date_files_by_name(self) -> None:
        """Set modification times in this directory to increase by file name, ending at now."""
        now_ms = time.time_ns() // 1_000_000
        for age_ms, name in enumerate(reversed(self.contents())):
            self._system.setTimes((self / name)._path, now_ms - age_ms, -1)

    def move_to(self, target: FileSystemPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on temporary directories created by the running job."""
        self._system.delete(self._path, True)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the paths are equal or one contains the other."""
    source_path = FileSystemPath(spark, source)
    target_path = FileSystemPath(spark, target)
    if source_path.contains(target_path) or target_path.contains(source_path):
        raise ValueError(f"{target} must lie apart from {source}")


def require_not_streaming_sink(spark: SparkSession, path: str) -> None:
    """Reject batch writes to a streaming sink, since readers only see files in its metadata log."""
    if (FileSystemPath(spark, path) / _SINK_METADATA_DIR).exists():
        raise ValueError(
            f"{path} belongs to a stream; write batches to a folder of their own"
        )


def require_partitioned_by(table_path: FileSystemPath, partition_col: str) -> None:
    """Raise ``ValueError`` if the table has data that is not partitioned by ``partition_col``."""
    if not all(name.startswith(f"{partition_col}=") for name in table_path.contents()):
        raise ValueError(f"{table_path} is not partitioned by {partition_col}")
