"""Upserts on plain Parquet.

Parquet files are immutable, and overwriting a table while reading it loses data if the job
fails. Each write therefore goes to a new version directory and is committed once Spark writes its
``_SUCCESS`` marker. A version holds either a full snapshot (``full``) or only the changed rows
(``delta``), so the cost of an upsert scales with the changes rather than the table size.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.storage import paths
from tillbook.storage.columns import Columns, conform_to_schema, to_ddl, create_empty_df

# After this many deltas the next upsert writes a full snapshot, which keeps reads cheap.
MAX_DELTAS = 16

_VERSION = re.compile(r"(?P<number>\d{10})-(?P<kind>full|delta)-\w+")
_INPUT_FILES_PATH = "_inputs/files"


class KeyedTable:
    """A table with one row per non-null key. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns, key: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.key = list(key)
        self._written: list[paths.OwnedFolder] = []

    def read(self) -> DataFrame:
        """Return the latest row for each key, as a snapshot unaffected by later upserts."""
        return self._merge(self._live_versions())

    def upsert(self, updates_df: DataFrame, inputs: DataFrame | None = None) -> None:
        """Atomically upsert `updates_df`, which must have at most one row per key.

        `inputs` tracks the inputs merged so far, for merges that must not double-count an
        input. It is committed together with the rows and returned by `inputs()`.
        """
        versions = self._live_versions()
        if versions and len(versions) <= MAX_DELTAS:
            self._commit(updates_df, "delta", versions, inputs)
        else:
            self._commit(
                self._overlay(self._merge(versions), updates_df),
                "full",
                versions,
                inputs,
            )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`."""
        self._commit(df, "full", self._live_versions(), None)

    def inputs(self, columns: Columns) -> DataFrame:
        """Return the `inputs` of the latest upsert, or an empty DataFrame before the first."""
        versions = self._live_versions()
        if not versions:
            return create_empty_df(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            paths.join(versions[-1], _INPUT_FILES_PATH)
        )

    def _live_versions(self) -> list[str]:
        """Return the paths of the latest committed full snapshot and the deltas after it."""
        versions = []
        for name in reversed(paths.list_folder(self.spark, self.path)):
            match = _VERSION.fullmatch(name)
            if match and paths.exists(
                self.spark, paths.join(self.path, name, "_SUCCESS")
            ):
                versions.insert(0, paths.join(self.path, name))
                if match["kind"] == "full":
                    break
        return versions

    def _merge(self, versions: list[str]) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, self.columns)
        snapshot_path, *delta_paths = versions
        base_df = self.spark.read.schema(to_ddl(self.columns)).parquet(snapshot_path)
        if not delta_paths:
            return base_df
        version_window = Window.partitionBy(*self.key).orderBy(F.desc("version_path"))
        updates_df = (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(*delta_paths)
            .withColumn("version_path", F.col("_metadata.file_path"))
            .withColumn("version_rank", F.row_number().over(version_window))
        )
        return self._overlay(base_df, updates_df.filter("version_rank = 1"))

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        updates_df = conform_to_schema(updates_df, self.columns)
        return updates_df.unionByName(base_df.join(updates_df, self.key, "left_anti"))

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        live_versions: list[str],
        inputs: DataFrame | None,
    ) -> None:
        version = (
            int(_VERSION.fullmatch(live_versions[-1].rpartition("/")[2])["number"]) + 1
            if live_versions
            else 1
        )
        name = f"{version:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        folder = paths.OwnedFolder(self.spark, paths.join(self.path, name))
        if inputs is not None:
            inputs.write.parquet(paths.join(folder.path, _INPUT_FILES_PATH))
        writer = conform_to_schema(df, self.columns).write.mode("append")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder.path
        )

        # A long-running writer deletes its own stale versions, but retains those that were live
        # before this commit because readers may still be using them.
        for stale in [
            owned for owned in self._written if owned.path not in live_versions
        ]:
            stale.remove()
            self._written.remove(stale)
        self._written.append(folder)
