"""Status flags stored in an append-only log with last-write-wins semantics per key."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.storage import paths
from tillbook.storage.partitioned import PartitionedTable

# Each write gets a sequential version number, so entry order doesn't depend on wall-clock time.
VERSION = "version"


@dataclass(frozen=True)
class StatusLog:
    """A status log for an unbounded set of rarely updated keys, such as incoming files.

    Unlike a `KeyedTable`, it is never rewritten and its partitions can be read independently,
    so the cost of a batch doesn't grow with the log's history.
    """

    entries: PartitionedTable
    key: Sequence[str]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the latest entry for each key, optionally limited to `partitions`.

        The result is a snapshot unaffected by later writes.
        """
        if partitions is None:
            return self._latest(self.entries.read())
        return self._latest(self.entries.read_partitions(partitions))

    def changed_since(self, version: int) -> DataFrame:
        """Return the latest entry for each key written after `version`."""
        return self._latest(self.entries.read().filter(F.col(VERSION) > version))

    def record(self, updates_df: DataFrame) -> None:
        """Append `updates_df` as a new version. It must have at most one row per key."""
        version = self.version() + 1
        paths.make_folder(self.entries.spark, self._mark(version))
        self.entries.append(updates_df.withColumn(VERSION, F.lit(version)))

    def version(self) -> int:
        """Return the latest version, or 0 if none, by exponential search over version markers."""

        def is_unused(version: int) -> bool:
            return not paths.exists(self.entries.spark, self._mark(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def _mark(self, version: int) -> str:
        return paths.join(self.entries.path, "_versions", str(version))

    def _latest(self, entries_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(
            *dict.fromkeys([*self.entries.partition_by, *self.key])
        )
        version_rank = F.row_number().over(key_window.orderBy(F.desc(VERSION)))
        return (
            entries_df.withColumn("age", version_rank)
            .filter("age = 1")
            .drop("age", VERSION)
        )
