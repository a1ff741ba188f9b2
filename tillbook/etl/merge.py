"""Upsert repeated and corrected deliveries, keeping the latest row per customer and per bill.

Each stored row includes its arrival order columns, so an older row never overwrites a newer one.
Merges are idempotent, and deliveries can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import ARRIVAL_ORDER, BILLS, DELIVERY_COLUMNS, PROFILES
from tillbook.operators.enrichment import enrich
from tillbook.schema import Dataset
from tillbook.storage.keyed import KeyedTable
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Warehouse

# Bill IDs are random and can collide, so the key also includes the customer and billing month.
BILL_KEY = {"bill_id": "string", "customer_id": "string", "due_date": "date"}
_BILL_STATE_SCHEMA = {
    "amount_due": "double",
    "amount_paid": "double",
    "payment_date": "date",
    "debt": "double",
    "fine": "double",
}


def customer_master(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each customer's latest accepted profile and first delivery date."""
    columns = {**PROFILES.columns, "first_drop_date": "date", **DELIVERY_COLUMNS}
    return warehouse.keyed("customer_master", columns, ["customer_id"])


def latest_profiles(master_table: KeyedTable) -> DataFrame:
    """Read the profiles with their first and last drop dates, omitting other arrival metadata."""
    date_cols = ("first_drop_date", "drop_date AS last_drop_date")
    return master_table.read().selectExpr(*PROFILES.field_names, *date_cols)


def current_bills(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each bill's latest version and delivery count."""
    columns = {
        **BILL_KEY,
        **_BILL_STATE_SCHEMA,
        "deliveries": "bigint",
        **DELIVERY_COLUMNS,
    }
    return warehouse.keyed("current_bills", columns, list(BILL_KEY))


def merge_profiles(profiles_df: DataFrame, master_table: KeyedTable) -> None:
    """Upsert profiles from accepted files, keeping the latest version for each customer."""
    attribute_cols = [name for name in PROFILES.field_names if name != "customer_id"]
    version = F.struct(*ARRIVAL_ORDER, *attribute_cols)
    incoming_df = (
        _accepted_rows(profiles_df, PROFILES)
        .groupBy("customer_id")
        .agg(F.max(version).alias("incoming"), F.min("drop_date").alias("earliest"))
    )
    existing_df = master_table.read().select(
        "customer_id", version.alias("stored"), "first_drop_date"
    )
    master_table.upsert(
        incoming_df.join(existing_df, "customer_id", "left")
        .filter("stored IS NULL OR incoming > stored OR earliest < first_drop_date")
        .withColumn("latest", F.greatest("incoming", "stored"))
        .selectExpr(
            "customer_id",
            "latest.*",
            "least(earliest, first_drop_date) first_drop_date",
        )
    )


def merge_bills(bills_df: DataFrame, bills_table: KeyedTable) -> None:
    """Upsert bills from accepted files, keeping the latest version and counting deliveries.

    The list of merged files is committed atomically with the bills, so no file is counted twice.
    """
    merged_files_df = bills_table.inputs({"file_id": "bigint"})
    new_rows_df = _accepted_rows(
        bills_df.join(merged_files_df, "file_id", "left_anti"), BILLS
    )
    version = F.struct(*ARRIVAL_ORDER, *_BILL_STATE_SCHEMA)
    incoming_df = (
        enrich(new_rows_df, BILLS)
        .groupBy(*BILL_KEY)
        .agg(F.max(version).alias("incoming"), F.count("*").alias("arrivals"))
    )
    existing_df = bills_table.read().select(
        *BILL_KEY, version.alias("stored"), "deliveries"
    )
    changes_df = (
        incoming_df.join(existing_df, list(BILL_KEY), "left")
        .withColumn("latest", F.greatest("incoming", "stored"))
        .selectExpr(
            *BILL_KEY, "latest.*", "arrivals + coalesce(deliveries, 0) AS deliveries"
        )
    )
    bills_table.upsert(
        changes_df,
        inputs=merged_files_df.union(new_rows_df.select("file_id").distinct()),
    )


def _accepted_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows from files that contain no invalid rows."""
    # Materialize the file IDs so Spark sees they are small enough to broadcast, avoiding a shuffle.
    rejected_files_df = materialize(
        df.filter(dataset.is_invalid).select("file_id").distinct()
    )
    return df.join(rejected_files_df, "file_id", "left_anti")
