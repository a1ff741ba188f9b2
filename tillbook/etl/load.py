"""Load core system deliveries: validate, reject whole files, enrich, write and record status.

A file's status flags are written last and the preceding writes are idempotent, so a load killed at
any point can be rerun. Failed writes are retried. A file that still can't be written triggers an
alert, does not block other drops, and is retried in the next load.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import DROP_COLUMNS
from tillbook.etl import tables
from tillbook.etl.retry import RetryPolicy, write_whole
from tillbook.etl.storing import (
    SAVED,
    WRITE_FAILED,
    WriteOutcomes,
    RetryingWriter,
    drop_partition_name,
)
from tillbook.operators.enrichment import enrich, mask_sensitive
from tillbook.operators.frames import union_all
from tillbook.operators.validation import row_errors
from tillbook.runtime import run_concurrently, stage
from tillbook.schema import Dataset
from tillbook.storage.scratch import ScratchSpace
from tillbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Additional file statuses. A displaced file was superseded by a redelivery of its drop.
REJECTED = "rejected"
CLEARED = "cleared"
DISPLACED = "displaced"

Deliveries = Mapping[Dataset, DataFrame]

_FILE_KEY = ["dataset", "file_id"]
_FILE_STATUSES_PER_TASK = 100_000


def load(
    deliveries: Deliveries,
    warehouse: Warehouse,
    cipher_key: int | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Load every file in `deliveries` that is new, was cleared or previously failed to write.

    An accepted file replaces any rows stored under its file ID. If `cipher_key` is set,
    sensitive fields are encrypted before anything is written.
    """
    with _LoadRun.of(deliveries, RetryingWriter(warehouse, retry), cipher_key) as run:
        run.skip_finished_files()
        if partitions := run.validate():
            writes = [
                partial(run.add_files, dataset, partitions[dataset])
                for dataset in partitions
            ]
            _, *outcomes = run_concurrently(
                warehouse.spark, [run.store_errors, *writes]
            )
            run.record(run.settle(ChainMap(*outcomes)))


def replace_drops(
    deliveries: Deliveries,
    warehouse: Warehouse,
    cipher_key: int | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Load redelivered drops, overwriting the core system's existing rows in those partitions.

    Partitions with no accepted file in `deliveries` are not overwritten.
    """
    with _LoadRun.of(deliveries, RetryingWriter(warehouse, retry), cipher_key) as run:
        if partitions := run.validate():
            writes = [
                partial(run.replace_drops, dataset, partitions[dataset])
                for dataset in partitions
            ]
            run_concurrently(warehouse.spark, [run.store_errors, *writes])
            run.record(run.with_displaced(run.settle({}), partitions))


def clear_rejections(warehouse: Warehouse, condition: Column) -> None:
    """Reset rejected files whose status row matches `condition`; the next load revalidates them."""
    status_table = tables.file_status(warehouse)
    cleared_flags = {"status": F.lit(CLEARED), "valid": F.lit(None)}
    status_table.record(
        status_table.read()
        .filter("NOT valid")
        .filter(condition)
        .withColumns(cleared_flags)
    )


def load_report(warehouse: Warehouse, datasets: Sequence[Dataset]) -> DataFrame:
    """Return each file's status with row, error and alert counts taken directly from the tables."""
    rows_df = tables.read_datasets(warehouse, datasets, "file_id")
    count_sources = {
        "rows_saved": rows_df.filter("file_id IS NOT NULL"),
        "errors_stored": tables.rejected_values(warehouse).read(),
        "alerts": tables.write_alerts(warehouse).read(),
    }
    report_df = tables.file_status(warehouse).read(
        [dataset.name for dataset in datasets]
    )
    report_df = report_df.select(
        *_FILE_KEY, *DROP_COLUMNS, "status", "row_count", "invalid_rows"
    )
    for name, df in count_sources.items():
        report_df = report_df.join(
            df.groupBy(*_FILE_KEY).agg(F.count("*").alias(name)), _FILE_KEY, "left"
        )
    return report_df.fillna(0, list(count_sources))


class _LoadRun:
    """The steps of a single load and the intermediate DataFrames they share."""

    def __init__(
        self,
        deliveries: Deliveries,
        writer: RetryingWriter,
        cipher_key: int | None,
        scratch: ScratchSpace,
    ):
        self._deliveries = deliveries
        self._writer = writer
        self._scratch = scratch
        self._warehouse = writer.warehouse
        self._cipher_key = cipher_key
        self._status = tables.file_status(writer.warehouse)
        self._has_history = self._status.entries.exists()
        previous_status_df = self._status.read([dataset.name for dataset in deliveries])
        self._before = (
            scratch.keep(previous_status_df)
            if self._has_history
            else previous_status_df
        )

    @classmethod
    @contextmanager
    def of(
        cls, deliveries: Deliveries, writer: RetryingWriter, cipher_key: int | None
    ) -> Iterator[_LoadRun]:
        with writer.alerting("load"), ScratchSpace(
            writer.warehouse.spark, "load"
        ) as scratch:
            tables.bind_cipher_key(writer.warehouse, deliveries, cipher_key)
            yield cls(deliveries, writer, cipher_key, scratch)

    def skip_finished_files(self) -> None:
        if self._has_history:
            finished_df = self._before.filter(
                F.col("status").isin(SAVED, REJECTED, DISPLACED)
            )
            self._deliveries = {
                dataset: _exclude_files(df, _files_for_dataset(finished_df, dataset))
                for dataset, df in self._deliveries.items()
            }

    def validate(self) -> dict[Dataset, list[str]]:
        """Validate the files and map each non-empty dataset to the partitions of its valid files."""
        # Materialize the errors so the rules run once for both file results and rejection records.
        errors_df = union_all(
            row_errors(df, dataset) for dataset, df in self._deliveries.items()
        )
        with stage("validate", errors_df):
            self._errors = self._scratch.keep(errors_df)
            self._verdicts = self._scratch.keep(
                _verdicts(self._deliveries, self._errors)
            )
        partitions_expr = F.collect_set(F.when(F.col("valid"), drop_partition_name()))
        count_exprs = (F.count("*").alias("files"), F.count_if("valid"))
        dataset_stats = (
            self._verdicts.groupBy("dataset")
            .agg(*count_exprs, partitions_expr)
            .collect()
        )
        # Every write attempt looks up its files' drops, which needs no shuffle within a single task.
        num_tasks = (
            1 + sum(row.files for row in dataset_stats) // _FILE_STATUSES_PER_TASK
        )
        self._verdicts = self._verdicts.coalesce(num_tasks)
        datasets_by_name = {dataset.name: dataset for dataset in self._deliveries}
        accepted_partitions = {}
        for name, file_count, accepted_count, partitions in dataset_stats:
            log.info(
                "[load %s] [OK] - %d new files, %d accepted",
                name,
                file_count,
                accepted_count,
            )
            accepted_partitions[datasets_by_name[name]] = partitions
        return accepted_partitions

    def store_errors(self) -> None:
        rejected_files_df = self._verdicts.filter("NOT valid").select(
            *_FILE_KEY, "drop_date"
        )
        with stage("store errors", self._errors):
            table = tables.rejected_values(self._warehouse)
            self._writer.store_records(
                table, self._errors, rejected_files_df, "row_no", "field"
            )

    def add_files(self, dataset: Dataset, partitions: Sequence[str]) -> WriteOutcomes:
        files_df = _files_for_dataset(self._verdicts.filter("valid"), dataset)
        outcomes = self._writer.store_files(
            dataset, self._accepted_rows(dataset), files_df, partitions
        )
        if self._has_history:
            failed_partitions = [
                partition
                for (_, partition), outcome in outcomes.items()
                if outcome.error
            ]
            self._remove_from_earlier_drops(
                dataset,
                files_df.filter(~drop_partition_name().isin(*failed_partitions)),
            )
        return outcomes

    def replace_drops(self, dataset: Dataset, partitions: Sequence[str]) -> None:
        table = tables.dataset_table(self._warehouse, dataset)
        enriched_df = enrich(self._accepted_rows(dataset), dataset)

        def overwrite_partitions() -> None:
            table.finish_rewrites()
            # Preserve branch file rows: they share the partition but are not part of the delivery.
            branch_df = table.read_partitions(partitions).filter(
                "file_path IS NOT NULL"
            )
            with stage(f"replace {dataset.name}", enriched_df):
                table.rewrite(
                    enriched_df.unionByName(branch_df, allowMissingColumns=True)
                )

        if partitions:
            write_whole(overwrite_partitions, table.path, self._writer.retry)
            accepted_files_df = _files_for_dataset(
                self._verdicts.filter("valid"), dataset
            )
            self._remove_from_earlier_drops(dataset, accepted_files_df)

    def settle(self, outcomes: WriteOutcomes) -> DataFrame:
        """Return each file's new status, based on its validation result and write outcome."""
        status = (
            F.when(~F.col("valid"), REJECTED)
            .when(F.isnotnull("error"), WRITE_FAILED)
            .otherwise(SAVED)
        )
        # Until a redelivery is saved, the status entry keeps the previous partition and row count.
        saved_state = F.when(
            status == SAVED,
            F.struct(*DROP_COLUMNS, F.col("row_count").alias("rows_saved")),
        )
        empty_state = F.struct(
            *DROP_COLUMNS, F.lit(0).cast("bigint").alias("rows_saved")
        )
        previous_state = F.struct(*DROP_COLUMNS, "rows_saved").alias("earlier")
        return (
            self._writer.settle(self._verdicts, F.col("valid"), outcomes, *_FILE_KEY)
            .join(
                self._before.filter("saved").select(*_FILE_KEY, previous_state),
                _FILE_KEY,
                "left",
            )
            .withColumns(
                {
                    "status": status,
                    "held": F.coalesce(saved_state, "earlier", empty_state),
                }
            )
            .select(
                *_FILE_KEY, "status", "row_count", "invalid_rows", "valid", "held.*"
            )
        )

    def with_displaced(
        self, status_df: DataFrame, partitions: Mapping[Dataset, list[str]]
    ) -> DataFrame:
        """Return `status_df` plus updated entries for files displaced by overwriting `partitions`."""
        qualified_names = [
            f"{dataset.name}/{partition}"
            for dataset in partitions
            for partition in partitions[dataset]
        ]
        was_replaced = F.concat_ws("/", "dataset", drop_partition_name()).isin(
            *qualified_names
        )
        displaced_df = (
            self._before.filter(was_replaced & (F.col("saved") | F.col("valid")))
            .join(status_df, _FILE_KEY, "left_anti")
            .withColumn(
                "status", F.when(F.col("valid"), DISPLACED).otherwise(F.col("status"))
            )
        )
        was_removed = was_replaced & (F.col("status") != SAVED)
        return status_df.union(displaced_df.select(status_df.columns)).withColumn(
            "rows_saved", F.when(was_removed, 0).otherwise(F.col("rows_saved"))
        )

    def record(self, status_df: DataFrame) -> None:
        self._writer.store_flags(
            self._status, status_df.withColumn("saved", F.col("rows_saved") > 0)
        )

    def _accepted_rows(self, dataset: Dataset) -> DataFrame:
        masked_df = mask_sensitive(self._deliveries[dataset], dataset, self._cipher_key)
        rejected_files_df = _files_for_dataset(
            self._verdicts.filter("NOT valid"), dataset
        )
        return masked_df.join(rejected_files_df, "file_id", "left_anti")

    def _remove_from_earlier_drops(
        self, dataset: Dataset, saved_files_df: DataFrame
    ) -> None:
        """Delete the stale rows of files in `saved_files_df` that moved to another partition."""
        moved_files_df = (
            _files_for_dataset(self._before.filter("saved"), dataset)
            .join(saved_files_df, "file_id", "left_semi")
            .exceptAll(saved_files_df)
        )
        table = tables.dataset_table(self._warehouse, dataset)
        write_whole(
            partial(table.remove, moved_files_df), table.path, self._writer.retry
        )


def _exclude_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Exclude rows of the given files, adding a date filter so later scans prune finished days."""
    remaining_df = df.join(files_df, "file_id", "left_anti")
    (min_drop_date,) = remaining_df.selectExpr("min(drop_date)").first()
    return remaining_df.filter(F.col("drop_date") >= F.lit(min_drop_date))


def _verdicts(deliveries: Deliveries, errors_df: DataFrame) -> DataFrame:
    all_rows_df = union_all(
        df.selectExpr(
            f"'{dataset.name}' AS dataset",
            "file_id",
            *DROP_COLUMNS,
            "false AS is_error",
        )
        for dataset, df in deliveries.items()
    )
    invalid_df = (
        errors_df.select("dataset", "file_id", *DROP_COLUMNS, "row_no")
        .distinct()
        .drop("row_no")
    )
    return (
        all_rows_df.unionByName(invalid_df.withColumn("is_error", F.lit(True)))
        .groupBy("dataset", "file_id", *DROP_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_error) row_count"),
            F.expr("count_if(is_error) invalid_rows"),
        )
        .withColumn("valid", F.col("invalid_rows") == 0)
    )


def _files_for_dataset(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    return files_df.filter(F.col("dataset") == dataset.name).select(
        "file_id", *DROP_COLUMNS
    )
