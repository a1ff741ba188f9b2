"""Revenue, debt and loan reports. Each includes the rows that are valid in the fields it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.datasets import BILLS, LOANS, PROFILES, TRANSACTIONS
from tillbook.operators import billing, loans, revenue
from tillbook.operators.customers import get_current_customers
from tillbook.sources.tables import read, read_tables


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue from transfer fees and late payment fines."""
    return revenue.revenue_by_month(*read_tables(spark, data_dir, TRANSACTIONS, BILLS))


def arpu_by_tier_and_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average revenue per customer by tier and by city, including those with no revenue."""
    profiles, transactions, bills = read_tables(
        spark, data_dir, PROFILES, TRANSACTIONS, BILLS
    )
    dimensions = {"tier": "customer_tier", "city": "city"}
    customers = revenue.with_revenue(
        get_current_customers(profiles, *dimensions.values()),
        revenue.get_priced_transfers(transactions),
        billing.get_dated_bills(bills),
    )
    return revenue.arpu(customers, dimensions)


def revenue_by_tier_at_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute fees to the sender's tier at delivery, so later upgrades do not change history."""
    return revenue.fees_by_tier_at_delivery(
        *read_tables(spark, data_dir, PROFILES, TRANSACTIONS)
    )


def debt_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's bills, debt and fines by how late they were paid."""
    return billing.debt_by_lateness(read(spark, data_dir, BILLS))


def late_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's longest streak of late months to identify habitual late payers."""
    return billing.find_longest_late_streaks(read(spark, data_dir, BILLS))


def loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise loans, borrowers and costs by type and quarter, with subtotals."""
    return loans.summarise_portfolio(read(spark, data_dir, LOANS))
