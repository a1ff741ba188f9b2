"""A plain Parquet table with Hive-style partitioning and support for idempotent loads."""

from __future__ import annotations

import operator
import secrets
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.storage import paths
from tillbook.storage.columns import Columns, conform_to_schema, to_ddl, create_empty_df
from tillbook.storage.scratch import ScratchSpace

_REWRITES_DIR = "_rewrites"
_STAGED_MARKER = "_staged"
_APPLIED_MARKER = "_applied"

_BINARY_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
# An empty Parquet file holds only its schema, which takes far less than this per column.
_SCHEMA_BYTES = 2048


def partition_name(*columns: str) -> Column:
    """Concatenate a row's partition values into a name such as ``2025-06-24/05``."""
    return F.concat_ws("/", *(F.col(column).cast("string") for column in columns))


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by time, which keeps the partition count low regardless of data volume.

    Concurrent writers are not supported. A rebalance before each write coalesces a small partition
    into one file and splits a skewed one across tasks. Each file is sorted by `sort_by`.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return paths.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._scan([self.path])

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions. Unlike a filter, this doesn't list other days' directories."""
        top_level_values = {name.partition("/")[0] for name in partitions}
        df = self._scan(map(self._folder, sorted(top_level_values)))
        if all(name in top_level_values for name in partitions):
            return df
        return df.filter(partition_name(*self.partition_by).isin(*partitions))

    def files(self) -> DataFrame:
        """Return the partition columns and size in ``bytes`` of each non-empty data file.

        Values come from the directory listing. Only files small enough to be empty are opened.
        """
        partition_cols = {name: self.columns[name] for name in self.partition_by}
        empty_df = create_empty_df(self.spark, {**partition_cols, "bytes": "bigint"})
        if not self.exists():
            return empty_df
        listing_df = self.spark.read.load(
            self.path, "binaryFile", to_ddl(partition_cols | _BINARY_FILE_COLUMNS)
        )
        # Spark moves the partition columns to the end, unless no partition contains a file.
        if listing_df.columns[0] in partition_cols:
            return empty_df
        size = F.col("_metadata.file_size")
        max_empty_size = _SCHEMA_BYTES * len(self.columns)
        large_files_df = listing_df.filter(size > max_empty_size)
        small_files_df = (
            self.read().filter(size <= max_empty_size).filter("_metadata.row_index = 0")
        )
        output_cols = (*partition_cols, size.alias("bytes"))
        return large_files_df.select(*output_cols).union(
            small_files_df.select(*output_cols)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition names in `df`."""
        partitions = df.select(partition_name(*self.partition_by)).distinct().collect()
        return sorted(name for (name,) in partitions)

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Build a predicate that matches rows in the given partitions, regardless of their source.

        It compares the columns directly, so predicate pushdown can skip other Parquet row groups.
        """
        partition_values = [name.split("/") for name in partitions]
        if not all(
            len(values) == len(self.partition_by) and all(values)
            for values in partition_values
        ):
            # Partition names omit nulls, so the remaining values can't be mapped to columns.
            return partition_name(*self.partition_by).isin(*partitions)

        def is_in(column: str, *values: str) -> Column:
            return F.col(column).isin(
                [F.lit(value).cast(self.columns[column]) for value in values]
            )

        # One term per hour keeps the predicate short, regardless of the number of days.
        values_by_subpartition = defaultdict(list)
        for top_level_value, *subpartition in partition_values:
            values_by_subpartition[tuple(subpartition)].append(top_level_value)
        top_col, *sub_cols = self.partition_by
        predicate = F.lit(False)
        for subpartition, values in values_by_subpartition.items():
            predicate |= reduce(
                operator.and_,
                map(is_in, sub_cols, subpartition),
                is_in(top_col, *values),
            )
        return predicate

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.finish_rewrites()
        # The output committer commits every completed task under its attempt ID, including
        # those of a killed job, so each write gets a unique ID.
        attempt_id = secrets.randbelow(2**31)
        writer = self._arranged(df).write.partitionBy(*self.partition_by).mode("append")
        writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
            self.path
        )

    def append_once(
        self, df: DataFrame, files_df: DataFrame, row_key: Sequence[str] = ()
    ) -> None:
        """Idempotently load `df` as the complete contents of its source files.

        `files_df` has one row per source file, with its identifying columns and the partition
        columns. `row_key` uniquely identifies a row within a file. Only these files' partitions
        are scanned. Missing rows of a partially loaded file are appended; a partition is rewritten
        only if it holds rows that are no longer in their source file. Checksums identify fully
        loaded files, so a retry reprocesses only the partitions of the remaining files.
        """
        self.finish_rewrites()
        existing_df = self._stored_rows_of(files_df)
        if existing_df is None:
            self.append(df)
            return
        df = conform_to_schema(df, self.columns)
        file_key = files_df.columns
        partition_col = partition_name(*self.partition_by)
        stale_partitions = []
        with ScratchSpace(self.spark, "stored") as scratch:
            file_status_df = scratch.keep(_compare_files(existing_df, df, file_key))
            pending_partitions = self.partitions_of(
                file_status_df.filter("NOT is_whole")
            )
            if not pending_partitions:
                return
            existing_df, df = (
                side.filter(self.in_partitions(pending_partitions))
                for side in (existing_df, df)
            )
            stored_files_df = file_status_df.filter("is_stored")
            missing_df, mismatched_df = df.join(
                stored_files_df, file_key, "left_anti"
            ), stored_files_df.filter("NOT is_whole")
            if not mismatched_df.isEmpty():
                target_df, source_df = (
                    side.join(mismatched_df, file_key, "left_semi")
                    for side in (existing_df, df)
                )
                stale_partitions = self.partitions_of(target_df.exceptAll(source_df))
                join_condition = [
                    source_df[name].eqNullSafe(target_df[name])
                    for name in (*file_key, *row_key)
                ]
                missing_df = missing_df.unionByName(
                    source_df.join(target_df, join_condition, "left_anti")
                )
            self.append(missing_df.filter(~partition_col.isin(*stale_partitions)))
        if stale_partitions:
            retained_df = self.read_partitions(stale_partitions).join(
                files_df, file_key, "left_anti"
            )
            self.rewrite(
                retained_df.unionByName(
                    df.filter(partition_col.isin(*stale_partitions))
                )
            )

    def remove(self, files_df: DataFrame) -> None:
        """Delete the rows loaded from the source files in `files_df` (see `append_once`)."""
        self.finish_rewrites()
        if (existing_df := self._stored_rows_of(files_df)) is not None:
            partitions = self.partitions_of(existing_df)
            retained_df = self.read_partitions(partitions).join(
                files_df, files_df.columns, "left_anti"
            )
            empty_partitions = set(partitions) - set(self.partitions_of(retained_df))
            self.rewrite(retained_df)
            empty_df = create_empty_df(self.spark, self.columns).drop(
                *self.partition_by
            )
            for name in empty_partitions:
                empty_df.write.mode("overwrite").parquet(self._folder(name))

    def rewrite(
        self,
        df: DataFrame,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched.

        Spark deletes a partition before moving its replacement in, so the rows are staged first.
        If the job fails, the table's next write completes the overwrite from the staged data.
        `repartition_fn` distributes rows across write tasks in place of the default rebalance.
        """
        self.finish_rewrites()
        staging = paths.OwnedFolder(
            self.spark, paths.join(self.path, _REWRITES_DIR, uuid.uuid4().hex)
        )
        conform_to_schema(df, self.columns).write.parquet(staging.path)
        paths.make_folder(self.spark, paths.join(staging.path, _STAGED_MARKER))
        self._apply(staging.path, repartition_fn or self._arranged)
        staging.remove()

    def finish_rewrites(self) -> None:
        """Complete a `rewrite` that was interrupted after its rows had been staged."""
        for name in paths.list_folder(self.spark, paths.join(self.path, _REWRITES_DIR)):
            staging_path = paths.join(self.path, _REWRITES_DIR, name)
            is_staged, is_applied = (
                paths.exists(self.spark, paths.join(staging_path, marker))
                for marker in (_STAGED_MARKER, _APPLIED_MARKER)
            )
            if is_staged and not is_applied:
                self._apply(staging_path, self._arranged)

    def _apply(
        self, staging_path: str, repartition_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        df = repartition_fn(
            self.spark.read.schema(to_ddl(self.columns)).parquet(staging_path)
        )
        writer = df.write.partitionBy(*self.partition_by).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        paths.make_folder(self.spark, paths.join(staging_path, _APPLIED_MARKER))

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.columns).hint("rebalance", *self.partition_by)
        sort_cols = [*self.partition_by, *self.sort_by]
        return df.sortWithinPartitions(sort_cols) if self.sort_by else df

    def _folder(self, name: str) -> str:
        parts = (
            f"{column}={value}"
            for column, value in zip(self.partition_by, name.split("/"))
        )
        return paths.join(self.path, *parts)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        folders = [folder for folder in folders if paths.exists(self.spark, folder)]
        if not folders:
            return create_empty_df(self.spark, self.columns)
        # An explicit schema prevents an hour such as 05 from being inferred as a number.
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*(f"`{name}`" for name in self.columns))

    def _stored_rows_of(self, files_df: DataFrame) -> DataFrame | None:
        if not self.exists():
            return None
        existing_df = self.read_partitions(self.partitions_of(files_df))
        existing_df = existing_df.join(files_df, files_df.columns, "left_semi").select(
            existing_df["*"]
        )
        return None if existing_df.isEmpty() else existing_df


def _compare_files(
    existing_df: DataFrame, incoming_df: DataFrame, file_key: list[str]
) -> DataFrame:
    """Flag each source file as ``is_stored`` (has existing rows) and ``is_whole`` (fully loaded).

    A file is fully loaded if its checksums in `existing_df` and `incoming_df` match.
    """
    checksums_df = _compute_row_checksums(existing_df, file_key, 1).unionByName(
        _compute_row_checksums(incoming_df, file_key, -1)
    )
    matches = [
        F.sum(column) == 0 for column in checksums_df.columns if column not in file_key
    ]
    return checksums_df.groupBy(file_key).agg(
        (F.max("sign") > 0).alias("is_stored"),
        reduce(operator.and_, matches).alias("is_whole"),
    )


def _compute_row_checksums(df: DataFrame, file_key: list[str], sign: int) -> DataFrame:
    """Compute each row's contribution to its file's row count and 96-bit checksum, times `sign`."""
    cols = [F.col(f"`{column}`") for column in df.columns]
    # Spark's hashes skip nulls, so add null flags to detect a value shifting to the next column.
    cols += [col.isNull() for col in cols]
    hashes_df = df.select(
        *file_key, F.hash(*cols).alias("short"), F.xxhash64(*cols).alias("long")
    )
    # Split the hashes into signed 32-bit parts so the sums don't overflow.
    parts = ("short", "shiftright(long, 32)", "shiftright(shiftleft(long, 32), 32)")
    checksum_exprs = (
        f"{sign}L * {part} AS part_{index}" for index, part in enumerate(parts)
    )
    return hashes_df.select(
        *file_key, F.lit(sign).alias("sign"), *map(F.expr, checksum_exprs)
    )
