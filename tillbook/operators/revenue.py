"""Revenue metrics from transfer fees and late payment fines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.datasets import DROP_COLUMNS, PROFILES, TRANSACTIONS
from tillbook.functions.dates import month_start
from tillbook.operators.billing import get_dated_bills
from tillbook.operators.customers import latest_by_arrival, join_customer_metrics
from tillbook.operators.enrichment import enrich
from tillbook.operators.validation import filter_valid_rows

UNKNOWN_TIER = "Unknown"


def get_priced_transfers(transactions: DataFrame, *required_fields: str) -> DataFrame:
    """Return transactions with a valid amount and `required_fields`, enriched with their cost."""
    valid_df = filter_valid_rows(
        transactions, TRANSACTIONS, "transaction_amount", *required_fields
    )
    return enrich(valid_df, TRANSACTIONS)


def revenue_by_month(transactions: DataFrame, bills: DataFrame) -> DataFrame:
    """Aggregate fees by transaction month and fines by billing month."""
    # Pre-aggregate by the raw date string so each distinct value is validated and parsed once.
    date_field = TRANSACTIONS["transaction_date"]
    fees = (
        get_priced_transfers(transactions)
        .groupBy("transaction_date")
        .agg(F.when(date_field.is_valid, F.sum("cost")).alias("cost"))
        .filter("cost IS NOT NULL")
        .select(
            month_start(date_field.typed).alias("month_start"),
            "cost",
            F.lit(0.0).alias("fine"),
        )
    )
    fines = get_dated_bills(bills).selectExpr(
        "due_date AS month_start", "0D AS cost", "fine"
    )
    return (
        fees.unionByName(fines)
        .groupBy("month_start")
        .agg(
            F.sum("cost").alias("transfer_revenue"), F.sum("fine").alias("fine_revenue")
        )
        .withColumn("total_revenue", F.col("transfer_revenue") + F.col("fine_revenue"))
    )


def with_revenue(
    customers: DataFrame, transfers: DataFrame, bills: DataFrame
) -> DataFrame:
    """Add each customer's ``revenue`` from enriched transfers and bills, defaulting to 0."""
    customer_revenue = (
        transfers.selectExpr("sender AS customer_id", "cost AS revenue")
        .unionByName(bills.selectExpr("customer_id", "fine AS revenue"))
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return join_customer_metrics(customers, customer_revenue).fillna({"revenue": 0.0})


def revenue_aggregates() -> list[Column]:
    """Return the total revenue and ARPU aggregate expressions for `with_revenue` output."""
    return [F.sum("revenue").alias("revenue"), F.avg("revenue").alias("arpu")]


def arpu(customers: DataFrame, dimensions: Mapping[str, str]) -> DataFrame:
    """Compute average revenue per customer by each of `dimensions`, a name-to-column mapping."""
    dimension_cols = [F.col(column).alias(name) for name, column in dimensions.items()]
    return (
        customers.unpivot("revenue", dimension_cols, "dimension", "label")
        .filter("label IS NOT NULL")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("customers"), *revenue_aggregates())
    )


def fees_by_tier_at_delivery(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate fees by drop date and the sender's tier as of that drop.

    This is an as-of join: both sides are aggregated to one row per customer and drop, then
    unioned, and the last known tier is forward-filled over a window.
    """
    tiers = (
        filter_valid_rows(profiles, PROFILES, "customer_id", "customer_tier")
        .groupBy("customer_id", *DROP_COLUMNS)
        .agg(latest_by_arrival("customer_tier")["customer_tier"].alias("customer_tier"))
    )
    fees = (
        get_priced_transfers(transactions, "sender")
        .groupBy(F.col("sender").alias("customer_id"), *DROP_COLUMNS)
        .agg(F.count("*").alias("transfers"), F.sum("cost").alias("cost"))
    )
    profile_first = F.asc_nulls_first("transfers")
    customer_window = Window.partitionBy("customer_id").orderBy(
        *DROP_COLUMNS, profile_first
    )
    last_known_tier = F.last("customer_tier", ignorenulls=True).over(customer_window)
    return (
        tiers.unionByName(fees, allowMissingColumns=True)
        .withColumn("customer_tier", F.coalesce(last_known_tier, F.lit(UNKNOWN_TIER)))
        .filter("transfers IS NOT NULL")
        .groupBy("drop_date", "customer_tier")
        .agg(
            F.sum("transfers").alias("transaction_count"),
            F.sum("cost").alias("revenue"),
        )
    )
