"""Directory operations on local, HDFS or object store paths via the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Join `root` and `parts` into a single path."""
    return "/".join([root.rstrip("/"), *parts])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as Spark reports it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


class OwnedFolder:
    """A new directory owned by this process. Pre-existing directories must never be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._target = _resolve(spark, path)
        if self._file_system.exists(self._target):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._target, True)
