"""Batch and streaming ingestion of landed branch files.

Files are read either from the ``incoming_files`` table or directly from a directory tree.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.datasets import BANK, DROP_COLUMNS, LOAN_CIPHER_KEY, REPORTING_DAY
from tillbook.etl import tables
from tillbook.etl.ingest import Ingest
from tillbook.etl.insights import CityInsights
from tillbook.etl.notifications import build_outbox
from tillbook.operators.churn import THRESHOLD_DAYS, ChurnRule
from tillbook.operators.discovery import SLOT_KEY
from tillbook.operators.frames import union_all
from tillbook.schema import Schema
from tillbook.sources.landing import SETTLE_SECONDS, LandingFolder, LandingTable
from tillbook.sources.tables import FOLDER_STATUS, read
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.ingest import ingest_from_folder, ingest_from_table

# The derived column of each dataset whose sum serves as a control total.
CONTROL_COLUMNS = {
    "customer_profiles": "tenure",
    "support_tickets": "age",
    "credit_cards_billing": "fine",
    "transactions": "cost",
    "loans": "total_cost",
}

_OUTCOME_COLUMNS = ("file_path", "dataset", *DROP_COLUMNS, "status", "rows_saved")


def ingest_backlog(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    cipher_key: int | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Ingest all files in the landing table and return the outcome for each.

    Each file is saved in full or not at all, and a bad file does not block the others. Rejected
    files are recorded in ``rejected_files``. The job is idempotent.
    """
    ingest = Ingest(Warehouse.at(spark, warehouse_root), schema, cipher_key)
    drops = ingest.run(LandingTable(spark, data_dir))
    return ingest.outcomes(drops).select(*_OUTCOME_COLUMNS)


def ingest_folder(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str,
    schema: Schema = BANK,
    cipher_key: int | None = None,
    settle_seconds: float = SETTLE_SECONDS,
) -> DataFrame:
    """Recursively ingest all data files under `input_root` and return the outcome for each.

    Files modified within the last `settle_seconds` may be only partially copied, so they are
    deferred to the next run.
    """
    ingest = Ingest(Warehouse(spark, warehouse_root), schema, cipher_key)
    drops = ingest.run(LandingFolder(spark, input_root, settle_seconds))
    return ingest.outcomes(drops).select(*_OUTCOME_COLUMNS)


def ingest_notifications(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    cipher_key: int | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Ingest pending files and return the rejection, failure and summary notifications to send."""
    ingest = Ingest(Warehouse.at(spark, warehouse_root), schema, cipher_key)
    ingest.run(LandingTable(spark, data_dir))
    return build_outbox(ingest)


def ingest_resume_from_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    cipher_key: int | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Resume an interrupted ingestion from its status flags, reading only unfinished files.

    Returns, per folder and dataset, the action (skipped, no file or processed), the updated
    flags and the number of rows written by this run.
    """
    ingest = Ingest(Warehouse.at(spark, warehouse_root), schema, cipher_key)
    ingest.adopt_flags(read(spark, data_dir, FOLDER_STATUS))
    previous_status = ingest.status.read().selectExpr(
        *SLOT_KEY, "saved OR NOT valid AS was_finished"
    )
    ingest.run(LandingTable(spark, data_dir))

    action = (
        F.when(F.col("was_finished"), "skipped")
        .when(F.isnull("file_path"), "no_file")
        .otherwise("processed")
    )
    saved_counts = ingest.outcomes().filter("saved").select(*SLOT_KEY, "rows_saved")
    return (
        ingest.status.read()
        .join(previous_status, SLOT_KEY, "left")
        .join(saved_counts, SLOT_KEY, "left")
        .withColumn("action", action)
        .withColumn(
            "rows_saved", F.expr("if(action = 'processed' AND saved, rows_saved, 0)")
        )
        .select(*SLOT_KEY, "action", "valid", "saved", "rows_saved")
    )


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    cipher_key: int | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Ingest files as they are added to the landing table, starting with the backlog.

    Runs continuously if the trigger interval `every` is set. Otherwise it stops once caught up and
    returns the warehouse's file count, row count and control total per dataset and drop. Files
    left unsaved by a storage outage are retried in a later batch or on restart.
    """
    warehouse = Warehouse.at(spark, warehouse_root)
    ingest_from_table(
        LandingTable(spark, data_dir), Ingest(warehouse, schema, cipher_key), every
    )

    ingested_df = union_all(
        tables.dataset_table(warehouse, dataset)
        .read()
        .filter("file_path IS NOT NULL")
        .withColumn(
            "control", F.expr(f"double({CONTROL_COLUMNS.get(dataset.name, 'NULL')})")
        )
        .select(
            F.lit(dataset.name).alias("dataset"), *DROP_COLUMNS, "file_path", "control"
        )
        for dataset in schema
    )
    return ingested_df.groupBy("dataset", *DROP_COLUMNS).agg(
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("row_count"),
        F.sum("control").alias("derived_total"),
    )


def watch_folder(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str,
    every: str | None = None,
    schema: Schema = BANK,
    cipher_key: int | None = None,
    settle_seconds: float = SETTLE_SECONDS,
) -> DataFrame:
    """Ingest data files under `input_root` once they stop changing, starting with the backlog.

    Runs continuously if the trigger interval `every` is set; otherwise it stops once caught up.
    Returns the outcome for every file tracked in the warehouse.
    """
    ingest = Ingest(Warehouse(spark, warehouse_root), schema, cipher_key)
    ingest_from_folder(LandingFolder(spark, input_root, settle_seconds), ingest, every)
    return ingest.outcomes().select(*_OUTCOME_COLUMNS)


def stream_files_to_insights(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    cipher_key: int = LOAN_CIPHER_KEY,
    schema: Schema = BANK,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Run the end-to-end streaming pipeline from the landing table to churn and revenue per city.

    Files are validated, enriched, encrypted and stored as in `ingest_stream`, and the report is
    updated after each micro-batch. A customer's full history is attributed to the city in their
    latest profile. Customers without a profile are excluded until one arrives.
    """
    ingest = Ingest(Warehouse.at(spark, warehouse_root), schema, cipher_key)
    insights = CityInsights(ingest, ChurnRule(as_of, threshold_days))
    ingest_from_table(LandingTable(spark, data_dir), ingest, every, insights.update)
    return insights.report.read()


def watch_folder_for_insights(
    spark: SparkSession,
    input_root: str,
    warehouse_root: str,
    every: str | None = None,
    cipher_key: int = LOAN_CIPHER_KEY,
    schema: Schema = BANK,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
    settle_seconds: float = SETTLE_SECONDS,
) -> DataFrame:
    """Run the `stream_files_to_insights` pipeline on the files under `input_root`."""
    ingest = Ingest(Warehouse(spark, warehouse_root), schema, cipher_key)
    insights = CityInsights(ingest, ChurnRule(as_of, threshold_days))
    ingest_from_folder(
        LandingFolder(spark, input_root, settle_seconds), ingest, every, insights.update
    )
    return insights.report.read()
