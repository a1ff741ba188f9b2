"""Per-partition writes of accepted files and alerting, shared by the load and ingest jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import DROP_COLUMNS
from tillbook.etl import tables
from tillbook.etl.retry import (
    WRITE_ERRORS,
    WriteOutcome,
    RetryPolicy,
    summary,
    write_parts,
    write_whole,
)
from tillbook.operators.enrichment import enrich
from tillbook.runtime import stage
from tillbook.schema import Dataset
from tillbook.storage.partitioned import PartitionedTable, partition_name
from tillbook.storage.status_log import StatusLog
from tillbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Write statuses of an accepted file.
SAVED = "saved"
WRITE_FAILED = "write_failed"

WriteOutcomes = Mapping[tuple[str, str], WriteOutcome]


def drop_partition_name() -> Column:
    """Return the name of a file's target partition. Writes succeed or fail per partition."""
    return partition_name(*DROP_COLUMNS)


@dataclass(frozen=True)
class RetryingWriter:
    """Performs idempotent warehouse writes, retrying on storage failures."""

    warehouse: Warehouse
    retry: RetryPolicy

    def store_files(
        self,
        dataset: Dataset,
        rows_df: DataFrame,
        files_df: DataFrame,
        partitions: Sequence[str],
    ) -> WriteOutcomes:
        """Enrich the files' rows and write them to `partitions`, isolating failed partitions."""
        table = tables.dataset_table(self.warehouse, dataset)
        enriched_df = enrich(rows_df, dataset)

        def write(batch: Sequence[str]) -> None:
            batch_rows_df = enriched_df
            batch_files_df = files_df
            if len(batch) < len(partitions):
                batch_rows_df = enriched_df.filter(table.in_partitions(batch))
                batch_files_df = files_df.filter(drop_partition_name().isin(*batch))
            with stage(f"store {dataset.name}", enriched_df):
                table.append_once(batch_rows_df, batch_files_df, ["row_no"])

        outcomes = write_parts(write, sorted(partitions), self.retry)
        return {
            (dataset.name, partition): outcome
            for partition, outcome in outcomes.items()
        }

    def store_records(
        self, table: PartitionedTable, df: DataFrame, files_df: DataFrame, *row_key: str
    ) -> None:
        """Write records about the files. Raises on persistent failure, as flags depend on them."""
        write_whole(
            lambda: table.append_once(df, files_df, row_key), table.path, self.retry
        )

    def store_flags(self, status_log: StatusLog, flags_df: DataFrame) -> None:
        """Record status flags. If every attempt fails, the next run reprocesses the same files."""
        write_whole(
            lambda: status_log.record(flags_df), status_log.entries.path, self.retry
        )

    def settle(
        self,
        df: DataFrame,
        is_accepted: Column,
        outcomes: WriteOutcomes,
        *file_key: str,
    ) -> DataFrame:
        """Add ``write_attempts`` and ``error`` to each file row and alert once per failed file."""
        if all(outcome == WriteOutcome(1, None) for outcome in outcomes.values()):
            return df.withColumns(
                {"write_attempts": F.when(is_accepted, 1), "error": F.lit(None)}
            )
        outcomes_df = self.warehouse.spark.createDataFrame(
            [(*target, *outcome) for target, outcome in outcomes.items()],
            "dataset string, drop string, write_attempts int, error string",
        )
        df = df.withColumn("drop", F.when(is_accepted, drop_partition_name()))
        df = df.join(outcomes_df, ["dataset", "drop"], "left").drop("drop")
        if dates := {
            drop.partition("/")[0]
            for (_, drop), outcome in outcomes.items()
            if outcome.error
        }:
            self._alert(df.filter("error IS NOT NULL"), dates, file_key)
        return df

    def _alert(
        self, failed_df: DataFrame, dates: set[str], file_key: Sequence[str]
    ) -> None:
        alerts = tables.write_alerts(self.warehouse)

        def write() -> None:
            new_df = failed_df.join(
                alerts.read_partitions(dates), list(file_key), "left_anti"
            )
            alerts.append(new_df.withColumn("raised_at", F.current_timestamp()))

        log.error(
            "[store] [FAILED] - some files could not be written, see %s", alerts.path
        )
        write_whole(write, alerts.path, self.retry)

    @contextmanager
    def alerting(self, job: str) -> Iterator[None]:
        """Write a best-effort job alert for any exception raised in the block, then re-raise."""
        try:
            yield
        except Exception as error:
            log.error("[%s] [FAILED] - %s", job, summary(error))
            alert = {
                "job": F.lit(job),
                "error": F.lit(summary(error)),
                "day": F.current_date(),
            }
            with suppress(*WRITE_ERRORS):
                single_row_df = self.warehouse.spark.range(0, 1, numPartitions=1)
                tables.job_alerts(self.warehouse).append(
                    single_row_df.withColumns(alert)
                )
            raise
