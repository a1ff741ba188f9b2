"""Payment metrics for card bills: late payments, debt and fines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.datasets import BILLS
from tillbook.functions.dates import month_number
from tillbook.operators.enrichment import enrich
from tillbook.operators.validation import filter_valid_rows

# Lateness buckets, each with its inclusive upper bound in days late.
LATENESS_BUCKETS = {"on_time": 0, "1-7": 7, "8-30": 30, "31-90": 90}
MAX_LATENESS_BUCKET = "91+"


def get_dated_bills(bills: DataFrame, *required_fields: str) -> DataFrame:
    """Return enriched bills whose month, payment date and `required_fields` are valid."""
    return enrich(
        filter_valid_rows(bills, BILLS, "month", "payment_date", *required_fields),
        BILLS,
    )


def get_valid_bills(bills: DataFrame) -> DataFrame:
    """Return enriched bills that are valid in every field."""
    return enrich(filter_valid_rows(bills, BILLS), BILLS)


def late_payments(bills: DataFrame) -> DataFrame:
    """Count late payments per customer, omitting customers with none."""
    late_bills = get_dated_bills(bills).filter("late_days > 0")
    return late_bills.groupBy("customer_id").agg(F.count("*").alias("late_payments"))


def debt_by_lateness(bills: DataFrame) -> DataFrame:
    """Aggregate bill counts, debt and fines by due date and lateness bucket."""
    buckets = [
        F.when(F.col("late_days") <= max_days, name)
        for name, max_days in LATENESS_BUCKETS.items()
    ]
    return (
        get_valid_bills(bills)
        .groupBy(
            "due_date",
            F.coalesce(*buckets, F.lit(MAX_LATENESS_BUCKET)).alias("lateness"),
        )
        .agg(
            F.count("*").alias("bills"),
            F.count_if(~F.col("fully_paid")).alias("underpaid_bills"),
            F.sum("debt").alias("debt"),
            F.sum("fine").alias("fines"),
        )
    )


def find_longest_late_streaks(bills: DataFrame) -> DataFrame:
    """Find each late payer's longest streak of consecutive late months; ties go to the latest."""
    customer_window = Window.partitionBy("customer_id").orderBy("due_date")
    # Gaps and islands: month number minus row number is constant within a streak.
    streak_id = month_number("due_date") - F.row_number().over(customer_window)
    streaks = (
        get_dated_bills(bills, "customer_id")
        .filter("late_days > 0")
        .select("customer_id", "due_date")
        .distinct()
        .withColumn("run", streak_id)
        .groupBy("customer_id", "run")
        .agg(
            F.count("*").cast("int").alias("longest_streak"),
            F.min("due_date").alias("streak_start"),
        )
    )
    return (
        streaks.groupBy("customer_id")
        .agg(
            F.sum("longest_streak").cast("int").alias("late_months"),
            F.max(F.struct("longest_streak", "streak_start")).alias("best"),
        )
        .select("customer_id", "late_months", "best.*")
    )
