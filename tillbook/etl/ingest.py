"""Read, validate and enrich branch files, and write them to the warehouse.

Each slot (a folder and dataset pair) accepts only its earliest file and has two status flags:
``valid``, null until the file is validated, and ``saved``. Rejected and saved files are not
revalidated, and empty files are revalidated only if modified. The flags are written last and the
preceding writes are idempotent, so an ingest killed at any point can be rerun without data loss or
duplicates.

The earliest file is determined from the full listing before any file is read. Files are then
processed in bounded batches that each write their own flags, so batch size does not affect the
result and a failure only requires reprocessing one batch.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import BANK, DROP_COLUMNS
from tillbook.etl import tables
from tillbook.etl.retry import RetryPolicy
from tillbook.etl.storing import (
    SAVED,
    WRITE_FAILED,
    WriteOutcomes,
    RetryingWriter,
    drop_partition_name,
)
from tillbook.operators import conformance, extraction
from tillbook.operators.conformance import CONFORMS, EMPTY, REJECTED_STATUSES
from tillbook.operators.discovery import (
    SLOT_KEY,
    filter_data_files,
    folder_date,
    flag_earliest_files,
    with_path_metadata,
)
from tillbook.runtime import run_concurrently, stage
from tillbook.schema import Schema
from tillbook.sources.landing import LandingSource
from tillbook.storage.scratch import ScratchSpace
from tillbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Status of a file that is not the earliest in its slot.
DUPLICATE = "duplicate"


class Ingest:
    """Ingestion pipeline for one warehouse, shared by backfills and streaming micro-batches.

    If `cipher_key` is set, sensitive fields are encrypted in the task that reads them, so their
    plaintext is never written anywhere. For `strict_types`, see `conformance.check_schema`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        schema: Schema = BANK,
        cipher_key: int | None = None,
        retry: RetryPolicy = RetryPolicy(),
        strict_types: bool = True,
    ):
        if cipher_key is not None and not any(
            dataset.sensitive_fields for dataset in schema
        ):
            raise ValueError(
                "a cipher key was given, but the schema has no sensitive field"
            )
        self.warehouse = warehouse
        self.schema = schema
        self.cipher_key = cipher_key
        self.strict_types = strict_types
        self.status = tables.folder_status(warehouse)
        self._writer = RetryingWriter(warehouse, retry)
        self._may_have_unsaved = self.status.entries.exists()

    def adopt_flags(self, legacy_flags_df: DataFrame) -> None:
        """Import status flags from a legacy system for slots that have none in this warehouse."""
        new_flags_df = legacy_flags_df.join(self.status.read(), SLOT_KEY, "left_anti")
        self._writer.store_flags(
            self.status, new_flags_df.withColumn("drop_date", folder_date())
        )

    def clear_rejections(self, condition: Column) -> None:
        """Reset the unsaved slots matching `condition` so that the next run revalidates them."""
        reset_df = self.status.read().filter("NOT saved").filter(condition)
        self._writer.store_flags(
            self.status, reset_df.select(*SLOT_KEY, *DROP_COLUMNS, "saved")
        )

    def run(
        self, landing: LandingSource, new_files_df: DataFrame | None = None
    ) -> list[str]:
        """Ingest pending files from `landing`, limited to the listing `new_files_df` if given.

        Returns the names of the drop partitions that the listed files belong to.
        """
        with self._writer.alerting("ingest"), ScratchSpace(
            self.warehouse.spark, "ingest"
        ) as scratch:
            tables.bind_cipher_key(self.warehouse, self.schema, self.cipher_key)
            listing_df = (
                landing.listing(scratch) if new_files_df is None else new_files_df
            )
            classified_df = scratch.keep(self._assign(listing_df))
            agg_exprs = (
                F.count_if("due"),
                F.count_if("duplicate"),
                F.collect_set(drop_partition_name()),
            )
            pending_count, duplicate_count, partitions = classified_df.agg(
                *agg_exprs
            ).first()
            log.info(
                "[discover] [OK] - %d files to ingest, %d duplicates",
                pending_count,
                duplicate_count,
            )
            actions = []
            if pending_count:
                actions.append(
                    partial(self._take_in_lots, landing, classified_df.filter("due"))
                )
            if duplicate_count:
                actions.append(
                    partial(self._store_duplicates, classified_df.filter("duplicate"))
                )
            run_concurrently(self.warehouse.spark, actions)
        return partitions

    def finish_unsaved(self, landing: LandingSource) -> None:
        """Retry the files whose write failed in this or an earlier process."""
        if not self._may_have_unsaved:
            return
        failed_df = self.status.read().filter(F.col("status") == WRITE_FAILED)
        self._may_have_unsaved = not failed_df.isEmpty()
        if self._may_have_unsaved:
            with ScratchSpace(self.warehouse.spark, "unsaved") as scratch:
                self.run(
                    landing,
                    landing.listing(scratch).join(failed_df, "file_path", "left_semi"),
                )

    def outcomes(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return each data file's status and saved row count, optionally limited to `partitions`.

        Rows are counted directly in the dataset tables, reading only the requested drop partitions.
        """
        duplicates_table = tables.duplicate_files(self.warehouse)
        if partitions is None:
            status_df = self.status.read()
            duplicates_df = duplicates_table.read()
            partition_filter = F.lit(True)
        else:
            dates = {name.partition("/")[0] for name in partitions}
            status_df = self.status.read(dates)
            duplicates_df = duplicates_table.read_partitions(dates)
            partition_filter = drop_partition_name().isin(*partitions)
        processed_df = status_df.filter("file_path IS NOT NULL")
        skipped_df = duplicates_df.join(processed_df, "file_path", "left_anti")
        row_counts_df = (
            tables.read_datasets(
                self.warehouse, self.schema, "file_path", drops=partitions
            )
            .filter("file_path IS NOT NULL")
            .groupBy("file_path")
            .agg(F.count("*").alias("rows_saved"))
        )
        return (
            processed_df.unionByName(
                skipped_df.withColumn("status", F.lit(DUPLICATE)),
                allowMissingColumns=True,
            )
            .filter(partition_filter)
            .join(row_counts_df, "file_path", "left")
            .fillna({"rows_saved": 0, "write_attempts": 0})
        )

    def _assign(self, listing_df: DataFrame) -> DataFrame:
        """Flag files as ``due`` or ``duplicate`` using only the listing and the status flags."""
        files_df = filter_data_files(listing_df, self.schema)
        log_entries = self.status.entries
        dates = log_entries.partitions_of(files_df) if log_entries.exists() else []
        empty_since = f"if(status = '{EMPTY}', modified_at, NULL) AS empty_since"
        status_df = self.status.read(dates)
        status_df = status_df.selectExpr(
            *SLOT_KEY, "valid", "saved", "file_path AS taken_path", empty_since
        )
        is_pending = "valid IS NOT FALSE AND saved IS NOT TRUE AND NOT modified_at <=> empty_since"
        return (
            flag_earliest_files(files_df)
            .join(status_df, SLOT_KEY, "left")
            .withColumn(
                "duplicate", F.expr("NOT coalesce(file_path = taken_path, is_first)")
            )
            .withColumn("due", F.expr(f"NOT duplicate AND {is_pending}"))
            .select(*listing_df.columns, *SLOT_KEY, *DROP_COLUMNS, "duplicate", "due")
        )

    def _take_in_lots(self, landing: LandingSource, pending_df: DataFrame) -> None:
        # Avoid shuffling when encrypting: a shuffle would write plaintext to the executors' disks.
        for batch_df in landing.lots(pending_df, may_shuffle=self.cipher_key is None):
            with ScratchSpace(self.warehouse.spark, "lot") as scratch:
                self._take(batch_df, scratch)

    def _take(self, batch_df: DataFrame, scratch: ScratchSpace) -> None:
        parsed_df = extraction.parse_files(with_path_metadata(batch_df))
        validated_df = conformance.validate_files(
            parsed_df, self.schema, self.strict_types, self.cipher_key
        )
        with stage("extract and validate", validated_df):
            validated_df = scratch.keep(validated_df, "dataset")
            summary_df = scratch.keep(conformance.summarise_validation(validated_df))
        is_conforming = F.col("status") == CONFORMS

        def write_dataset(name: str, partitions: list[str]) -> WriteOutcomes:
            dataset_summary_df = summary_df.filter(F.col("dataset") == name)
            conforming_files_df = dataset_summary_df.filter(is_conforming).select(
                "file_path", *DROP_COLUMNS
            )
            records_df = conformance.get_conforming_records(
                validated_df, dataset_summary_df, self.schema[name]
            )
            return self._writer.store_files(
                self.schema[name], records_df, conforming_files_df, partitions
            )

        # Safe to collect: at most one partition name per dataset and hour, regardless of file count.
        targets_df = (
            summary_df.filter(is_conforming)
            .groupBy("dataset")
            .agg(F.collect_set(drop_partition_name()))
        )
        writes = [partial(write_dataset, *target) for target in targets_df.collect()]
        write_rejections = partial(self._store_rejections, summary_df)
        outcomes = ChainMap(
            *run_concurrently(self.warehouse.spark, [write_rejections, *writes])[1:]
        )
        self._may_have_unsaved |= any(outcome.error for outcome in outcomes.values())
        self._record(
            self._writer.settle(summary_df, is_conforming, outcomes, "file_path")
        )

    def _store_rejections(self, summary_df: DataFrame) -> None:
        rejected_df = summary_df.filter(F.col("status").isin(*REJECTED_STATUSES))
        files_df = rejected_df.select("file_path", "drop_date")
        self._writer.store_records(
            tables.rejected_files(self.warehouse), rejected_df, files_df
        )

    def _store_duplicates(self, duplicates_df: DataFrame) -> None:
        files_df = duplicates_df.select("file_path", "drop_date")
        self._writer.store_records(
            tables.duplicate_files(self.warehouse), duplicates_df, files_df
        )

    def _record(self, files_df: DataFrame) -> None:
        status = F.col("status")
        has_error = F.col("error").isNotNull()
        final_status = (
            F.when(has_error, WRITE_FAILED)
            .when(status == CONFORMS, SAVED)
            .otherwise(status)
        )
        flags = {
            "status": final_status,
            "valid": ~status.isin(*REJECTED_STATUSES),
            "saved": final_status == SAVED,
        }
        self._writer.store_flags(self.status, files_df.withColumns(flags))
