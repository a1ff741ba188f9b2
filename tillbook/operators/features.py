"""Customer feature tables for churn modelling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import BILLS, LOANS, PROFILES, TICKETS, TRANSACTIONS
from tillbook.functions import tariffs
from tillbook.functions.dates import (
    month_from_number,
    month_number,
    month_number_of,
    month_start,
)
from tillbook.operators.billing import get_valid_bills
from tillbook.operators.churn import ChurnRule
from tillbook.operators.customers import get_current_customers, join_customer_metrics
from tillbook.operators.validation import filter_valid_rows
from tillbook.schema import Dataset


def customer_features(
    tables: Mapping[Dataset, DataFrame], rule: ChurnRule
) -> DataFrame:
    """Build one feature row per customer from all five datasets, aggregating before the join."""
    open_date = PROFILES["account_open_date"].valid_value
    customers = get_current_customers(tables[PROFILES], "account_open_date").select(
        "customer_id", tariffs.tenure(open_date, F.lit(rule.as_of)).alias("tenure")
    )
    is_recent = F.col("transaction_date") >= rule.window_start
    transfer_stats = (
        filter_valid_rows(tables[TRANSACTIONS], TRANSACTIONS)
        .groupBy(F.col("sender").alias("customer_id"))
        .agg(
            rule.days_since(F.max("transaction_date")).alias("days_inactive"),
            F.count_if(is_recent).alias("recent_transactions"),
            F.sum(F.when(is_recent, F.col("transaction_amount"))).alias(
                "recent_amount"
            ),
        )
    )
    bill_stats = (
        get_valid_bills(tables[BILLS])
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("late_days") > 0).alias("late_bills"),
            F.sum("debt").alias("debt"),
        )
    )
    ticket_stats = (
        filter_valid_rows(tables[TICKETS], TICKETS)
        .groupBy("customer_id")
        .agg(F.count("*").alias("tickets"), F.max("severity").alias("max_severity"))
    )
    loan_stats = (
        filter_valid_rows(tables[LOANS], LOANS)
        .groupBy("customer_id")
        .agg(F.sum("amount_utilized").alias("loan_amount"))
    )
    return join_customer_metrics(
        customers, transfer_stats, bill_stats, ticket_stats, loan_stats
    ).fillna(
        0,
        [
            "recent_transactions",
            "recent_amount",
            "late_bills",
            "debt",
            "tickets",
            "loan_amount",
        ],
    )


def build_monthly_snapshots(
    transactions: DataFrame,
    tickets: DataFrame,
    first_month: date,
    last_month: date,
    window_days: int,
) -> DataFrame:
    """Build month-end feature snapshots with a churn label for each active sender.

    Features look back `window_days` from the month end, and the label looks ahead as many days.
    Rows that affect the same snapshots are pre-aggregated, so only the aggregates are exploded.
    """
    transfers = filter_valid_rows(transactions, TRANSACTIONS).selectExpr(
        "sender AS customer_id",
        "transaction_date AS day",
        "transaction_amount AS amount",
    )
    complaints = filter_valid_rows(tickets, TICKETS).selectExpr(
        "customer_id", "complaint_date AS day"
    )
    is_transfer = F.col("amount").isNotNull()
    min_date = F.date_sub(F.last_day(F.lit(first_month)), window_days)
    max_date = F.date_add(F.last_day(F.lit(last_month)), window_days)
    # A period is a range of days that enter the label window, enter the feature window and leave
    # it in the same months. It is keyed by its first day.
    offsets = (-window_days, 0, window_days + 1)
    period = F.greatest(
        *(F.date_sub(month_start(F.date_add("day", n)), n) for n in offsets)
    )
    period_stats = (
        transfers.unionByName(complaints, allowMissingColumns=True)
        .filter(F.col("day").between(min_date, max_date))
        .groupBy("customer_id", period.alias("period"))
        .agg(
            F.count_if(is_transfer).alias("transfers"),
            F.sum("amount").alias("amount"),
            F.max(F.when(is_transfer, F.col("day"))).alias("last_sent"),
            F.count_if(~is_transfer).alias("tickets"),
        )
        # Repartition by customer now to avoid a shuffle after the explode. Skew is bounded because
        # each customer has at most three aggregate rows per month.
        .repartition("customer_id")
    )

    label_entry_month, window_entry_month, window_exit_month = (
        month_number(F.date_add("period", n)) for n in offsets
    )
    start = F.greatest(label_entry_month, F.lit(month_number_of(first_month)))
    end = F.least(window_exit_month - 1, F.lit(month_number_of(last_month)))
    in_lookback = F.col("own_month") <= F.col("month")

    def when_in_lookback(column: str) -> Column:
        return F.when(in_lookback, F.col(column))

    has_future_transfer = F.bool_or(~in_lookback & (F.col("transfers") > 0))
    month_end = F.last_day(month_from_number(F.col("month")))
    return (
        period_stats.withColumn("own_month", window_entry_month)
        .withColumn("month", F.explode(F.when(start <= end, F.sequence(start, end))))
        .groupBy("customer_id", "month")
        .agg(
            month_end.alias("month_end"),
            F.sum(when_in_lookback("transfers")).alias("transaction_count"),
            F.sum(when_in_lookback("amount")).alias("amount"),
            F.datediff(month_end, F.max(when_in_lookback("last_sent"))).alias(
                "days_inactive"
            ),
            F.sum(when_in_lookback("tickets")).alias("tickets"),
            (~has_future_transfer).cast("int").alias("churned_next"),
        )
        .filter("transaction_count > 0")
        .drop("month")
    )
