"""Customer activity, retention and churn over time.

Transactions are aggregated to one row per sender and month before any window function, so window
size is bounded by the number of months, even for high-volume accounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.datasets import PROFILES, TRANSACTIONS
from tillbook.functions.dates import (
    month_from_number,
    month_number,
    month_number_of,
    month_start,
)
from tillbook.operators.churn import ChurnRule
from tillbook.operators.frames import safe_divide
from tillbook.operators.validation import filter_valid_rows


def get_dated_transfers(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return transactions with a valid sender, date and `extra_cols`, which count as activity."""
    return filter_valid_rows(
        transactions, TRANSACTIONS, "sender", "transaction_date", *extra_cols
    )


def monthly_trend(transactions: DataFrame) -> DataFrame:
    """Compute monthly transfer count, amount and active senders, with month-over-month changes."""
    monthly = (
        get_dated_transfers(transactions, "transaction_amount")
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("transaction_amount").alias("amount"),
            F.count_distinct("sender").alias("active_senders"),
        )
    )
    prev_month = Window.orderBy(month_number("month_start")).rangeBetween(-1, -1)
    metrics = {
        "count_change": "transaction_count",
        "amount_change": "amount",
        "senders_change": "active_senders",
    }
    return monthly.withColumns(
        {
            change: F.col(col) - F.max(col).over(prev_month)
            for change, col in metrics.items()
        }
    )


def churn_history(
    transactions: DataFrame, first_month: date, last_month: date, threshold_days: int
) -> DataFrame:
    """Count active, churned, newly churned and reactivated senders at each month end."""
    start = month_number_of(first_month)
    end = month_number_of(last_month)
    by_sender = Window.partitionBy("sender").orderBy("month")
    month = F.col("month")
    month_end = F.last_day(month_from_number(month))

    # Collapse activity before the first month into one row, as it only sets the initial state.
    active_months = (
        get_dated_transfers(transactions)
        .withColumn(
            "month", F.greatest(month_number("transaction_date"), F.lit(start - 1))
        )
        .filter(month <= end)
        .groupBy("sender", "month")
        .agg(F.max("transaction_date").alias("last_active"))
        .withColumn("until", F.lead("month", 1, end + 1).over(by_sender) - 1)
    )
    states = (
        active_months.withColumn("month", F.explode(F.sequence("month", "until")))
        .withColumn("is_churned", F.datediff(month_end, "last_active") > threshold_days)
        .select(
            "month",
            "is_churned",
            F.lag("is_churned").over(by_sender).alias("was_churned"),
        )
        .filter(month >= start)
    )
    calendar = transactions.sparkSession.range(start, end + 1, numPartitions=1)
    return (
        states.unionByName(
            calendar.selectExpr("int(id) AS month"), allowMissingColumns=True
        )
        .groupBy(month_end.alias("month_end"))
        .agg(
            F.expr("count_if(NOT is_churned) AS active"),
            F.expr("count_if(is_churned) AS churned"),
            F.expr("count_if(is_churned AND NOT was_churned) AS newly_churned"),
            F.expr("count_if(was_churned AND NOT is_churned) AS returned"),
        )
    )


def cohorts(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for sender cohorts, defined by first active month."""
    cohort_month = F.min("month").over(Window.partitionBy("sender"))
    months_since = month_number("month") - month_number("cohort_month")
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_month"))
    return (
        get_dated_transfers(transactions)
        .select("sender", month_start("transaction_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_senders"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_senders",
        )
        .withColumn("retention", safe_divide("active_senders", "cohort_size"))
    )


def survival_curve(
    customers: DataFrame, transactions: DataFrame, rule: ChurnRule
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for each customer tier.

    A churned customer's duration runs from their first transfer to their last. Active customers
    are right-censored at the as-of date and count as at risk up to that duration.
    """
    lifetimes = (
        filter_valid_rows(transactions, TRANSACTIONS, "transaction_date")
        .filter(F.col("transaction_date") <= rule.as_of)
        .groupBy(F.col("sender").alias("customer_id"))
        .agg(
            F.min("transaction_date").alias("began"),
            F.max("transaction_date").alias("ended"),
        )
        .withColumn("has_left", rule.churned("ended") == 1)
    )
    days_to_churn = F.when(F.col("has_left"), F.datediff("ended", "began"))
    by_tier = Window.partitionBy("customer_tier")
    return (
        filter_valid_rows(customers, PROFILES, "customer_tier")
        .join(lifetimes, "customer_id")
        .withColumn("duration_days", days_to_churn.otherwise(rule.days_since("began")))
        .groupBy("customer_tier", "duration_days")
        .agg(F.count("*").alias("at_risk"), F.count_if("has_left").alias("leavers"))
        .withColumn(
            "at_risk", F.sum("at_risk").over(by_tier.orderBy(F.desc("duration_days")))
        )
        .filter("leavers > 0")
        .withColumn(
            "survival",
            F.product(1 - safe_divide("leavers", "at_risk")).over(
                by_tier.orderBy("duration_days")
            ),
        )
    )
