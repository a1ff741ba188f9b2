"""Warehouse table definitions: one table per dataset, plus load status and audit tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import DELIVERY_COLUMNS, DROP_COLUMNS
from tillbook.functions.cipher import ALPHABET_SIZE
from tillbook.operators.discovery import SLOT_KEY
from tillbook.operators.enrichment import enriched_columns
from tillbook.operators.frames import union_all
from tillbook.schema import Dataset
from tillbook.storage import paths
from tillbook.storage.partitioned import PartitionedTable
from tillbook.storage.status_log import StatusLog
from tillbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_DROP_SCHEMA = {"drop_date": "date", "drop_hour": "string"}
_FLAGS_SCHEMA = {"valid": "boolean", "saved": "boolean"}
_CORE_FILE_SCHEMA = {"dataset": "string", "file_id": "bigint", **_DROP_SCHEMA}
_LANDED_FILE_SCHEMA = {
    "file_path": "string",
    "folder": "string",
    "dataset": "string",
    **_DROP_SCHEMA,
}


def dataset_table(warehouse: Warehouse, dataset: Dataset) -> PartitionedTable:
    """Return the dataset's table of enriched rows from accepted files.

    The source file is identified by ``file_id`` for core system rows and ``file_path`` for branch
    rows.
    """
    schema = {**DELIVERY_COLUMNS, **enriched_columns(dataset), "file_path": "string"}
    return warehouse.partitioned(dataset.name, schema, DROP_COLUMNS)


def read_datasets(
    warehouse: Warehouse,
    datasets: Iterable[Dataset],
    *columns: str,
    drops: Collection[str] | None = None,
) -> DataFrame:
    """Union the shared `columns` of several datasets, optionally only the `drops` partitions."""

    def read_dataset(dataset: Dataset) -> DataFrame:
        table = dataset_table(warehouse, dataset)
        df = table.read() if drops is None else table.read_partitions(drops)
        return df.select(F.lit(dataset.name).alias("dataset"), *columns)

    return union_all(map(read_dataset, datasets))


def bind_cipher_key(
    warehouse: Warehouse, datasets: Iterable[Dataset], cipher_key: int | None
) -> None:
    """Bind tables with sensitive fields to `cipher_key`, or to plaintext, before a write.

    Raises ValueError if a table has rows written with a different setting, because rows don't
    record which key was used.
    """
    shift = (cipher_key or 0) % ALPHABET_SIZE
    key_id = hashlib.sha256(bytes([shift])).hexdigest()[:12] if shift else "plain"
    for dataset in (dataset for dataset in datasets if dataset.sensitive_fields):
        folder = warehouse.path("_ciphers", dataset.name)
        history = [
            name.partition("-")[2]
            for name in paths.list_folder(warehouse.spark, folder)
        ]
        if history[-1:] != [key_id]:
            if history and not dataset_table(warehouse, dataset).read().isEmpty():
                contents = (
                    "plain text"
                    if history[-1] == "plain"
                    else "text enciphered with another key"
                )
                raise ValueError(
                    f"the table {dataset.name} in {warehouse.root} holds {contents}"
                )
            paths.make_folder(
                warehouse.spark, paths.join(folder, f"{len(history):06d}-{key_id}")
            )
        if cipher_key is not None:
            log.info("[encipher %s] [OK] - key %d", dataset.name, cipher_key)


def file_status(warehouse: Warehouse) -> StatusLog:
    """Return the log of validation and write status for each core system file.

    ``status``, ``valid``, ``row_count`` and ``invalid_rows`` describe the latest delivery.
    ``saved`` and ``rows_saved`` describe the warehouse, which keeps an earlier delivery until it
    is replaced.
    """
    counts = {"row_count": "bigint", "invalid_rows": "bigint", "rows_saved": "bigint"}
    schema = {**_CORE_FILE_SCHEMA, "status": "string", **counts, **_FLAGS_SCHEMA}
    return warehouse.status_log(
        "file_status", schema, ["dataset", "file_id"], ["dataset"]
    )


def rejected_values(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of invalid values found in core system files."""
    error_schema = {
        "field": "string",
        "value": "string",
        "rule": "string",
        "message": "string",
    }
    schema = {"dataset": "string", **DELIVERY_COLUMNS, **error_schema}
    return warehouse.partitioned("rejected_values", schema, ["drop_date"])


def folder_status(warehouse: Warehouse) -> StatusLog:
    """Return the log of the selected file, its outcome and flags per landing folder and dataset."""
    outcome_schema = {"status": "string", "records": "bigint", "write_attempts": "int"}
    schema = {
        **_LANDED_FILE_SCHEMA,
        "modified_at": "timestamp",
        **outcome_schema,
        **_FLAGS_SCHEMA,
    }
    return warehouse.status_log("folder_status", schema, SLOT_KEY, ["drop_date"])


def rejected_files(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of unreadable or invalid branch files, each with a report for its sender."""
    schema = {**_LANDED_FILE_SCHEMA, "status": "string", "report": "string"}
    return warehouse.partitioned("rejected_files", schema, ["drop_date"])


def duplicate_files(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of branch files skipped as duplicates because another arrived first."""
    return warehouse.partitioned("duplicate_files", _LANDED_FILE_SCHEMA, ["drop_date"])


def write_alerts(warehouse: Warehouse) -> PartitionedTable:
    """Return the table with one alert per valid file that failed to write after all retries."""
    failure_schema = {
        "write_attempts": "int",
        "error": "string",
        "raised_at": "timestamp",
    }
    schema = {**_LANDED_FILE_SCHEMA, **_CORE_FILE_SCHEMA, **failure_schema}
    return warehouse.partitioned("write_alerts", schema, ["drop_date"])


def job_alerts(warehouse: Warehouse) -> PartitionedTable:
    """Return the table with one alert per failed load or ingest run."""
    schema = {"job": "string", "error": "string", "day": "date"}
    return warehouse.partitioned("job_alerts", schema, ["day"])
