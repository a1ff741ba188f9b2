"""Jobs that load the core system's delivered files into the warehouse.

A load accepts a file only if all of its rows are valid. It writes the enriched rows partitioned by
drop, records invalid values in ``rejected_values`` and status flags in ``file_status``, and returns
the stored table. Loads are idempotent. Validation rules, types and date formats come from
`schema`.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.datasets import (
    BANK,
    BILLS,
    DROP_COLUMNS,
    LOAN_CIPHER_KEY,
    LOANS,
    PROFILES,
    REPORTING_DAY,
    TICKETS,
    TRANSACTIONS,
)
from tillbook.etl import merge
from tillbook.etl.load import clear_rejections, load, load_report, replace_drops
from tillbook.etl.tables import dataset_table, file_status
from tillbook.operators.churn import (
    THRESHOLD_DAYS,
    ChurnRule,
    churn_aggregates,
    flag_churn,
)
from tillbook.operators.customers import get_current_customers, build_profile_history
from tillbook.operators.enrichment import with_standard_dates
from tillbook.operators.frames import union_all
from tillbook.operators.revenue import revenue_aggregates, with_revenue
from tillbook.schema import Dataset, Schema
from tillbook.sources.tables import read, read_datasets
from tillbook.storage import catalog, compaction
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Warehouse

# Merges commit in two batches: drops before this date, then the remaining drops.
MERGE_SPLIT_DAY = date(2025, 6, 28)


def load_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Load the profile files, adding tenure and segment as of each row's drop date."""
    return _load_dataset(spark, data_dir, warehouse_root, schema[PROFILES.name])


def load_support_tickets(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Load the ticket files, adding each ticket's age in days as of its drop date."""
    return _load_dataset(spark, data_dir, warehouse_root, schema[TICKETS.name])


def load_credit_cards_billing(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Load the billing files, adding due date, debt, days late, fine and total."""
    return _load_dataset(spark, data_dir, warehouse_root, schema[BILLS.name])


def load_transactions(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Load the transaction files, adding each transfer's cost and total."""
    return _load_dataset(spark, data_dir, warehouse_root, schema[TRANSACTIONS.name])


def load_loans(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Load the loan files, adding each loan's age in days and its total cost."""
    return _load_dataset(spark, data_dir, warehouse_root, schema[LOANS.name])


def load_loans_encrypted(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    cipher_key: int = LOAN_CIPHER_KEY,
    schema: Schema = BANK,
) -> DataFrame:
    """Load the loan files, encrypting loan reasons so they are never stored in plaintext."""
    return _load_dataset(
        spark, data_dir, warehouse_root, schema[LOANS.name], cipher_key
    )


def load_all_datasets(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    cipher_key: int | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Load every dataset in the schema and report each file's outcome and the reason for it.

    Failed writes are retried. A file that still fails triggers one alert, does not block other
    drops or datasets, and is retried on the next load.
    """
    warehouse = Warehouse.at(spark, warehouse_root)
    load(read_datasets(spark, data_dir, *schema), warehouse, cipher_key)
    return load_report(warehouse, list(schema))


def reload_rejected_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str,
    dataset: str,
    since: date,
    cipher_key: int | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Clear a dataset's rejections on or after a drop date and load the corrected files.

    Saved files and earlier rejections are unchanged. Returns the status of the dataset's files.
    """
    warehouse = Warehouse(spark, warehouse_root)
    dataset_filter = F.col("dataset") == dataset
    corrected_tables = read_datasets(spark, data_dir, schema[dataset])
    clear_rejections(warehouse, dataset_filter & (F.col("drop_date") >= since))
    load(corrected_tables, warehouse, cipher_key)
    return file_status(warehouse).read().filter(dataset_filter)


def replace_redelivered_drops(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str,
    dataset: str,
    cipher_key: int | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Overwrite a dataset's redelivered drops, leaving other partitions unchanged.

    `data_dir` must contain only the new delivery. Returns the resulting row count per drop.
    """
    warehouse = Warehouse(spark, warehouse_root)
    replace_drops(
        read_datasets(spark, data_dir, schema[dataset]), warehouse, cipher_key
    )
    stored_df = dataset_table(warehouse, schema[dataset]).read()
    return stored_df.groupBy(*DROP_COLUMNS).agg(F.count("*").alias("row_count"))


def load_and_analyze(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
    schema: Schema = BANK,
) -> DataFrame:
    """Load profiles, transactions and bills, then report churn and revenue by segment.

    The report reads from the warehouse, so it excludes rejected files.
    """
    warehouse = Warehouse.at(spark, warehouse_root)
    datasets = [schema[dataset.name] for dataset in (PROFILES, TRANSACTIONS, BILLS)]
    load(read_datasets(spark, data_dir, *datasets), warehouse)

    profiles, transactions, bills = (
        with_standard_dates(dataset_table(warehouse, ds).read(), ds) for ds in datasets
    )
    customers = get_current_customers(
        profiles, "customer_segment", dataset=schema[PROFILES.name]
    )
    churn_df = flag_churn(customers, transactions, ChurnRule(as_of, threshold_days))
    by_segment = with_revenue(churn_df, transactions, bills).groupBy("customer_segment")
    return by_segment.agg(*churn_aggregates(), *revenue_aggregates())


def warehouse_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    database: str | None = None,
    cipher_key: int | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Load all five datasets and register them as catalog tables for SQL queries.

    Returns file and row counts per partition, read from the registered tables.
    """
    warehouse = Warehouse.at(spark, warehouse_root)
    load(read_datasets(spark, data_dir, *schema), warehouse, cipher_key)

    database = catalog.create_database(warehouse, database)
    registered_df = union_all(
        spark.table(
            catalog.register(dataset_table(warehouse, ds), database, ds.name)
        ).select(F.lit(ds.name).alias("dataset"), *DROP_COLUMNS, "file_id")
        for ds in schema
    )
    return registered_df.groupBy("dataset", *DROP_COLUMNS).agg(
        F.count_distinct("file_id").alias("files"), F.count("*").alias("row_count")
    )


def compact_warehouse(
    spark: SparkSession,
    warehouse_root: str,
    dataset: str,
    first_unfinished_day: date,
    schema: Schema = BANK,
) -> DataFrame:
    """Compact the small files left by frequent loads in a dataset's completed date partitions.

    Rows and other partitions are unchanged, and an interrupted run is safe to restart.
    Returns each drop's file count before and after compaction.
    """
    table = dataset_table(Warehouse(spark, warehouse_root), schema[dataset])
    is_complete = F.col("drop_date") < first_unfinished_day
    table.finish_rewrites()
    file_counts = materialize(compaction.file_counts(table))
    before_df = file_counts.selectExpr(*DROP_COLUMNS, "files AS files_before")
    after_df = compaction.compact(table, is_complete, file_counts).toDF(
        *DROP_COLUMNS, "files_after", "bytes_after"
    )
    return before_df.withColumn("compacted", is_complete).join(
        after_df, list(DROP_COLUMNS)
    )


def merge_customer_master(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    split_day: date = MERGE_SPLIT_DAY,
) -> DataFrame:
    """Upsert the accepted profile files into a table of each customer's latest profile.

    Drops before `split_day` are committed first, so a later failure does not roll them back.
    """
    master_table = merge.customer_master(Warehouse.at(spark, warehouse_root))
    for batch_df in _split_into_batches(read(spark, data_dir, PROFILES), split_day):
        merge.merge_profiles(batch_df, master_table)
    return merge.latest_profiles(master_table)


def billing_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    split_day: date = MERGE_SPLIT_DAY,
) -> DataFrame:
    """Upsert corrected and redelivered bills into one current row per bill, with debt and fine.

    Drops before `split_day` are committed first, so a later failure does not roll them back.
    """
    bills_table = merge.current_bills(Warehouse.at(spark, warehouse_root))
    for batch_df in _split_into_batches(read(spark, data_dir, BILLS), split_day):
        merge.merge_bills(batch_df, bills_table)
    return bills_table.read().select(
        *merge.BILL_KEY,
        "amount_due",
        "amount_paid",
        "payment_date",
        "deliveries",
        "debt",
        "fine",
    )


def customer_profile_history(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's city, product and tier across drops."""
    history = build_profile_history(read(spark, data_dir, PROFILES))
    return Warehouse.at(spark, warehouse_root).publish(
        "customer_profile_history", history
    )


def _load_dataset(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None,
    dataset: Dataset,
    cipher_key: int | None = None,
) -> DataFrame:
    warehouse = Warehouse.at(spark, warehouse_root)
    load(read_datasets(spark, data_dir, dataset), warehouse, cipher_key)
    return (
        dataset_table(warehouse, dataset)
        .read()
        .filter("file_id IS NOT NULL")
        .drop("file_path")
    )


def _split_into_batches(df: DataFrame, split_day: date) -> Iterator[DataFrame]:
    yield df.filter(F.col("drop_date") < split_day)
    yield df.filter(F.col("drop_date") >= split_day)
