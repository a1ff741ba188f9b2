"""Compact small files in a table's completed partitions without changing the data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.storage.partitioned import PartitionedTable, partition_name

# Minimum average file size in a compacted partition, allowing for one extra file.
MIN_FILE_BYTES = 64 * 2**20

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def file_counts(table: PartitionedTable, which: Column | None = None) -> DataFrame:
    """Return total ``files`` and ``bytes`` per partition, optionally filtered by `which`."""
    files_df = table.files() if which is None else table.files().filter(which)
    return files_df.groupBy(*table.partition_by).agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


def compact(
    table: PartitionedTable, predicate: Column, counts_df: DataFrame | None = None
) -> DataFrame:
    """Rewrite the partitions matching `predicate` that have too many small files.

    An interrupted run loses no data: the table's next write or compaction completes it.
    Returns the `file_counts` of the matching partitions. If precomputed counts are passed as
    `counts_df`, they are reused and returned with the compacted partitions updated.
    """
    table.finish_rewrites()
    counts_df = _materialize_counts(
        file_counts(table, predicate) if counts_df is None else counts_df
    )
    unchanged_df = counts_df.filter(~predicate.eqNullSafe(True))
    # Merged files compress better, so they may be small enough to need another pass.
    while targets := _get_target_file_counts(table, counts_df.filter(predicate)):
        with _disable_write_sort(table.spark):
            table.rewrite(
                table.read_partitions(targets),
                partial(_repartition_by_target_file, table, targets),
            )
        counts_df = unchanged_df.union(
            _materialize_counts(file_counts(table, predicate))
        )
    return counts_df


def _materialize_counts(counts_df: DataFrame) -> DataFrame:
    """Snapshot `counts_df` on the driver for cheap reuse. It has only one row per partition."""
    return counts_df.sparkSession.createDataFrame(counts_df.toArrow())


@contextmanager
def _disable_write_sort(spark: SparkSession) -> Iterator[None]:
    """Let each task write its single output file without first sorting by partition columns."""
    original_max_writers = spark.conf.get(_MAX_WRITERS_CONF)
    # Spark falls back to sorting once a task has this many files open.
    spark.conf.set(_MAX_WRITERS_CONF, max(int(original_max_writers), 2))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, original_max_writers)


def _get_target_file_counts(
    table: PartitionedTable, counts_df: DataFrame
) -> dict[str, int]:
    fragmented_df = counts_df.filter(f"files > 1 + bytes / {MIN_FILE_BYTES}")
    target_count = F.ceil(F.col("bytes") / (2 * MIN_FILE_BYTES))
    return dict(
        fragmented_df.select(
            partition_name(*table.partition_by), target_count
        ).collect()
    )


def _repartition_by_target_file(
    table: PartitionedTable, targets: Mapping[str, int], rows: DataFrame
) -> DataFrame:
    """Repartition `rows` so that there is one task per target output file."""

    def lookup_by_partition(values: list[int]) -> Column:
        partition_map = F.map_from_arrays(F.lit(list(targets)), F.lit(values))
        return partition_map[partition_name(*table.partition_by)]

    target_counts = list(targets.values())
    *offsets, num_tasks = accumulate(target_counts, initial=0)
    task_id = lookup_by_partition(offsets) + F.pmod(
        F.xxhash64(*rows.columns), lookup_by_partition(target_counts)
    )
    repartitioned_df = rows.repartitionById(num_tasks, task_id.cast("int"))
    sort_cols = [*table.partition_by, *table.sort_by]
    return (
        repartitioned_df.sortWithinPartitions(sort_cols)
        if table.sort_by
        else repartitioned_df
    )
