"""The warehouse directory where jobs store their tables, models and streaming checkpoints."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillbook.runtime import stage
from tillbook.storage import paths
from tillbook.storage.columns import Columns
from tillbook.storage.keyed import KeyedTable
from tillbook.storage.partitioned import PartitionedTable
from tillbook.storage.scratch import new_scratch_path
from tillbook.storage.status_log import VERSION, StatusLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """A factory for tables under one root, each stored in a directory named after the table."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at `root`, or a new scratch warehouse for a trial run if omitted."""
        if root is None:
            root = new_scratch_path(spark, "warehouse")
            log.info("[warehouse] [OK] - no root given, writing to %s", root)
        return cls(spark, root)

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return paths.join(self.root, *parts)

    def partitioned(
        self, name: str, columns: Columns, partition_by: Sequence[str]
    ) -> PartitionedTable:
        """Return the partitioned table called `name`."""
        return PartitionedTable(self.spark, self.path(name), columns, partition_by)

    def keyed(self, name: str, columns: Columns, key: Sequence[str]) -> KeyedTable:
        """Return the keyed table called `name`, which supports upserts."""
        return KeyedTable(self.spark, self.path(name), columns, key)

    def status_log(
        self,
        name: str,
        columns: Columns,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> StatusLog:
        """Return the status log called `name`."""
        entries = self.partitioned(name, {**columns, VERSION: "bigint"}, partition_by)
        return StatusLog(entries, key)

    def publish(self, name: str, df: DataFrame, **partition: object) -> DataFrame:
        """Write a fully recomputed result and read it back.

        Overwrites the whole table, or only `partition` if one is given.
        """
        parts = (
            f"{column}={quote(str(value), safe='')}"
            for column, value in partition.items()
        )
        output_path = self.path(name, *parts)
        with stage(f"publish {name}", df):
            df.write.mode("overwrite").parquet(output_path)
        return self.spark.read.schema(df.schema).parquet(output_path)
