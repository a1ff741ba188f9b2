"""Intermediate tables in shared storage accessible to all executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import paths


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return paths.join(get_checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``,
    it also gives Spark accurate size statistics for deciding whether to use a broadcast join.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "table"))


def _write_and_read(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    # A row may hold a whole file, so Parquet must not buffer 100 rows before checking page size.
    writer = rows.write.option("parquet.page.size.row.check.min", 1).options(**options)
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Context manager that holds an iterative job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = paths.OwnedFolder(spark, new_scratch_path(spark, prefix))

    def keep(self, rows: DataFrame, *partition_by: str, **options: str) -> DataFrame:
        """Materialize `rows` using Parquet `options`, for use only inside the ``with`` block."""
        path = paths.join(self._folder.path, uuid.uuid4().hex)
        return _write_and_read(rows, path, *partition_by, **options)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()
