"""Landing sources for files sent by branches: a directory tree or the ``incoming_files`` table.

Each source is first listed without reading file contents. Files that need processing are then read
in size-limited batches. Their contents are never cached or shuffled for a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.frames import spread, union_all
from tillbook.sources import folders
from tillbook.sources.tables import INCOMING_FILES, MAX_BATCH_BYTES, read, read_stream
from tillbook.storage import paths
from tillbook.storage.columns import to_ddl
from tillbook.storage.scratch import ScratchSpace

# Minimum file age. A more recently modified file may be only partially copied.
SETTLE_SECONDS = 1.0

# A batch's file paths are broadcast, which takes about 100 MB at this limit.
MAX_FILES_PER_BATCH = 500_000

_BYTES_PER_TASK = 64 * 2**20
_FILES_PER_TASK = 2000
_BUCKETS_PER_DAY = 256


class LandingSource(Protocol):
    """A source of files to ingest."""

    def listing(self, scratch: ScratchSpace) -> DataFrame:
        """List each complete file's ``file_path``, ``modified_at`` and ``origin`` (for `lots`)."""

    def lots(
        self, pending_df: DataFrame, may_shuffle: bool = False
    ) -> Iterator[DataFrame]:
        """Yield batches of ``file_path``, ``modified_at`` and ``content`` for the pending files.

        `pending_df` is a subset of the listing. If `may_shuffle` is set, a batch with fewer input
        splits than cores is repartitioned across all cores.
        """


@dataclass(frozen=True)
class LandingTable:
    """A landing source backed by the ``incoming_files`` table."""

    spark: SparkSession
    data_dir: str
    lot_bytes: int = MAX_BATCH_BYTES
    lot_files: int = MAX_FILES_PER_BATCH

    def listing(self, scratch: ScratchSpace) -> DataFrame:
        """List each file, with ``origin`` identifying the Parquet file that contains it."""
        return self._without_content(read(self.spark, self.data_dir, INCOMING_FILES))

    def arrivals(self) -> DataFrame:
        """Stream the listing. Rows are unordered, so each micro-batch reads all available data."""
        files = read_stream(
            self.spark, self.data_dir, INCOMING_FILES, max_batch_bytes=None
        )
        return self._without_content(files)

    def lots(
        self, pending_df: DataFrame, may_shuffle: bool = False
    ) -> Iterator[DataFrame]:
        """Yield pending files batched by source Parquet file, opening only the sources needed."""
        source_stats = (
            pending_df.groupBy("origin.path")
            .agg(F.max("origin.bytes"), F.count("*"))
            .collect()
        )
        for source_paths, _, file_count in _batch_by_limits(
            sorted(source_stats), self.lot_bytes, self.lot_files
        ):
            reader = self.spark.read.schema(to_ddl(INCOMING_FILES.columns))
            df = reader.parquet(*map(unquote, source_paths))
            df = spread(df, "file_path") if may_shuffle else df
            pending_paths_df = pending_df.filter(
                F.col("origin.path").isin(source_paths)
            ).select("file_path")
            num_buckets = -(-file_count // self.lot_files)
            for bucket in range(num_buckets):
                bucket_paths_df = pending_paths_df.filter(
                    F.pmod(F.xxhash64("file_path"), F.lit(num_buckets)) == bucket
                )
                yield df.join(F.broadcast(bucket_paths_df), "file_path", "left_semi")

    @staticmethod
    def _without_content(files: DataFrame) -> DataFrame:
        origin_expr = "struct(_metadata.file_path AS path, _metadata.file_size AS bytes) AS origin"
        return files.selectExpr("file_path", "modified_at", origin_expr)


@dataclass(frozen=True)
class LandingFolder:
    """A landing source that recursively reads files under `root`, with paths relative to it.

    A file is ready once it has been unmodified for `settle_seconds` as of `clock` (default: now).
    Files that are not ready, or that change while being read, are deferred to a later run.
    """

    spark: SparkSession
    root: str
    settle_seconds: float = SETTLE_SECONDS
    clock: datetime | None = None
    lot_bytes: int = MAX_BATCH_BYTES
    lot_files: int = MAX_FILES_PER_BATCH

    def listing(self, scratch: ScratchSpace) -> DataFrame:
        """List ready files in parallel on the executors, with the file size as ``origin``."""
        if not paths.exists(self.spark, self.root):
            raise FileNotFoundError(self.root)
        mtime_cutoff = (self.clock or datetime.now(UTC)) - timedelta(
            seconds=self.settle_seconds
        )
        list_entries = partial(
            folders.list_folders, paths.qualify_path(self.spark, self.root)
        )
        unvisited_df = self.spark.range(0, 1, numPartitions=1).select(
            F.lit("").alias("file_path")
        )
        listings, num_tasks = [], 1
        while num_tasks:
            entries = unvisited_df.repartition(num_tasks).mapInArrow(
                list_entries, folders.ENTRY_SCHEMA
            )
            listings.append(scratch.keep(entries))
            unvisited_df = listings[-1].filter("size IS NULL")
            num_tasks = min(
                unvisited_df.count(), self.spark.sparkContext.defaultParallelism
            )
        ready_df = union_all(listings).filter(F.col("modified_at") <= mtime_cutoff)
        return ready_df.withColumnRenamed("size", "origin")

    def lots(
        self, pending_df: DataFrame, may_shuffle: bool = False
    ) -> Iterator[DataFrame]:
        """Yield pending files in date order, so each batch writes to few warehouse partitions."""
        day = F.expr("split_part(file_path, '/', -3)")
        bucket_key = F.concat_ws(
            "/", day, F.pmod(F.xxhash64("file_path"), F.lit(_BUCKETS_PER_DAY))
        )
        bucket_stats = (
            pending_df.groupBy(bucket_key).agg(F.sum("origin"), F.count("*")).collect()
        )
        for buckets, total_bytes, file_count in _batch_by_limits(
            sorted(bucket_stats), self.lot_bytes, self.lot_files
        ):
            yield self.contents(
                pending_df.filter(bucket_key.between(buckets[0], buckets[-1])),
                total_bytes,
                file_count,
            )

    def contents(self, listing_df: DataFrame, size: int, files: int) -> DataFrame:
        """Read the listed files. Total bytes (`size`) and file count (`files`) set parallelism."""
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            size // _BYTES_PER_TASK, files // _FILES_PER_TASK, min(files, num_cores), 1
        )
        entries = listing_df.selectExpr("file_path", "modified_at", "origin AS size")
        read_contents = partial(
            folders.read_files, paths.qualify_path(self.spark, self.root)
        )
        return entries.repartition(num_tasks, "file_path").mapInArrow(
            read_contents, folders.FILE_SCHEMA
        )


def _batch_by_limits(
    groups: Iterable[Row], lot_bytes: int, lot_files: int
) -> Iterator[tuple[list[str], int, int]]:
    """Batch consecutive ``(name, bytes, files)`` groups, yielding each batch's names and totals.

    A group that exceeds either limit on its own gets its own batch.
    """
    names, total_bytes, total_files = [], 0, 0
    for name, size, file_count in groups:
        if names and (
            total_bytes + size > lot_bytes or total_files + file_count > lot_files
        ):
            yield names, total_bytes, total_files
            names, total_bytes, total_files = [], 0, 0
        names.append(name)
        total_bytes = total_bytes + size
        total_files = total_files + file_count
    if names:
        yield names, total_bytes, total_files
