"""Builds current customer records and their change history from repeatedly delivered profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.datasets import ARRIVAL_ORDER, DROP_COLUMNS, PROFILES
from tillbook.operators.validation import filter_valid_rows
from tillbook.schema import Dataset

TRACKED_FIELDS = ("city", "product_type", "customer_tier")


def latest_by_arrival(*fields: str) -> Column:
    """Build an aggregate that returns a struct of `fields` from the group's last row to arrive."""
    return F.max_by(F.struct(*fields), F.struct(*ARRIVAL_ORDER))


def get_current_customers(
    profiles: DataFrame, *fields: str, dataset: Dataset = PROFILES
) -> DataFrame:
    """Return one row per valid customer ID, with `fields` from its latest delivered profile."""
    # As a plain filter, the ID check would be pushed down to every table joined to this one
    # and evaluated there on far more rows.
    checked = profiles.withColumn("customer_id", dataset["customer_id"].valid_value)
    valid_profiles = checked.dropna(subset="customer_id")
    if not fields:
        return valid_profiles.select("customer_id").distinct()
    latest = valid_profiles.groupBy("customer_id").agg(
        latest_by_arrival(*fields).alias("profile")
    )
    return latest.select("customer_id", "profile.*")


def join_customer_metrics(customers: DataFrame, *metric_tables: DataFrame) -> DataFrame:
    """Left-join tables that have one row per customer. Unmatched customers get nulls."""
    for table in metric_tables:
        customers = customers.join(table, "customer_id", "left")
    return customers


def build_profile_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's city, product and tier.

    A version runs from its first drop to the first drop of the next, and is open-ended if current.
    Profiles are deduplicated per drop first, so a window never holds more rows than drops.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(*DROP_COLUMNS)
    return (
        filter_valid_rows(profiles, PROFILES)
        .groupBy("customer_id", *DROP_COLUMNS)
        .agg(latest_by_arrival(*TRACKED_FIELDS).alias("state"))
        .withColumn(
            "changed", ~F.col("state").eqNullSafe(F.lag("state").over(customer_window))
        )
        .filter("changed")
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version"),
            "state.*",
            F.col("drop_date").alias("start_date"),
            F.col("drop_hour").alias("start_hour"),
            F.lead("drop_date").over(customer_window).alias("end_date"),
            F.lead("drop_hour").over(customer_window).alias("end_hour"),
        )
    )
