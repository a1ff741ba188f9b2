"""Source tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.datasets import BANK, DELIVERY_COLUMNS
from tillbook.schema import Dataset
from tillbook.storage import paths
from tillbook.storage.columns import Columns, to_ddl

# Cap the micro-batch size so that a failure while processing a backlog repeats little work.
MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class SourceTable:
    """The name and schema of a source table."""

    name: str
    columns: Columns


INCOMING_FILES = SourceTable(
    "incoming_files",
    {"file_path": "string", "modified_at": "timestamp", "content": "binary"},
)
FOLDER_STATUS = SourceTable(
    "folder_status",
    {"folder": "string", "dataset": "string", "valid": "boolean", "saved": "boolean"},
)
ARCHIVED_LOANS = SourceTable(
    "archived_loans",
    {
        "file_id": "bigint",
        "row_no": "bigint",
        "customer_id": "string",
        "loan_reason": "string",
        "cipher_key": "int",
    },
)
ENGLISH_WORDS = SourceTable("english_words", {"word": "string"})


def table_of(source: SourceTable | Dataset) -> SourceTable:
    """Resolve `source` to a table. A dataset maps to ``raw_<dataset>`` (parsed, not validated)."""
    if isinstance(source, SourceTable):
        return source
    return SourceTable(f"raw_{source.name}", {**DELIVERY_COLUMNS, **source.columns})


def read(
    spark: SparkSession, data_dir: str, source: SourceTable | Dataset
) -> DataFrame:
    """Read a source table in full."""
    table = table_of(source)
    return spark.read.schema(to_ddl(table.columns)).parquet(
        paths.join(data_dir, f"{table.name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *sources: SourceTable | Dataset
) -> list[DataFrame]:
    """Read multiple source tables and return them in the order given."""
    return [read(spark, data_dir, source) for source in sources]


def read_datasets(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> dict[Dataset, DataFrame]:
    """Read the raw table for each of `datasets`, defaulting to all five."""
    return {dataset: read(spark, data_dir, dataset) for dataset in datasets or BANK}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    source: SourceTable | Dataset,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a source table as a stream of its existing Parquet files and any added later."""
    table = table_of(source)
    reader = spark.readStream.schema(to_ddl(table.columns))
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # A streaming path must be a directory or a glob; braces make it a glob so a single file works.
    return reader.parquet(paths.join(data_dir, f"{{{table.name}.parquet}}"))
