"""Predict which active customers will churn in the next quarter, and explain the predictions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import BILLS, LOANS, PROFILES, TICKETS, TRANSACTIONS
from tillbook.functions import tariffs
from tillbook.models.classifier import Classifier, with_features
from tillbook.operators.billing import get_dated_bills
from tillbook.operators.churn import ChurnRule
from tillbook.operators.customers import get_current_customers, join_customer_metrics
from tillbook.operators.validation import filter_date_range, filter_valid_rows
from tillbook.schema import Dataset

MODEL_NAME = "churn"
LAST_MONTH_DAYS = 30

# Customers whose id ends in one of these digits form the holdout set for evaluation.
HOLDOUT_DIGITS = "05"

# Features as SQL expressions over customer metrics, grouped by the behaviour they describe.
FEATURE_GROUPS = {
    "silence": {
        "silent_days": "days_inactive",
        "missed_transfers": "least(days_inactive * transfers / (days_known + 30), 10)",
    },
    "activity": {
        "quarter_activity": "ln(recent_transfers)",
        "month_activity": "log1p(last_month_transfers)",
        "lifetime_activity": "ln(transfers)",
    },
    "late_payment": {"late_share": "late_bills / (bills + 1)"},
    "underpayment": {"underpaid_share": "underpaid_bills / (bills + 1)"},
    "complaints": {
        "recent_complaints": "log1p(recent_tickets)",
        "severity": "recent_severity",
    },
    "borrowing": {"loan_volume": "log1p(loan_amount)"},
    "tenure": {"newcomer": f"tenure < {tariffs.NEWCOMER_BELOW_YEARS}"},
    "age": {"under_thirty": "age < 30"},
    "product": {
        "savings": "product_type = 'Savings'",
        "credit_card": "product_type = 'CreditCard'",
    },
    "tier": {
        "silver": "customer_tier = 'Silver'",
        "platinum": "customer_tier = 'Platinum'",
    },
}
FEATURES = {
    name: sql for features in FEATURE_GROUPS.values() for name, sql in features.items()
}


def examples(tables: Mapping[Dataset, DataFrame], rule: ChurnRule) -> DataFrame:
    """Build one labelled row per customer active at the cutoff, the day before the rule's window.

    The ``churned`` label marks customers who sent no transfers in the window. Features use no data
    dated after the cutoff. Loans are included if present in `tables`.
    """
    cutoff_rule = rule.previous
    customers = get_current_customers(
        tables[PROFILES], "age", "account_open_date", "product_type", "customer_tier"
    ).withColumns(
        {
            "age": PROFILES["age"].valid_value,
            "tenure": tariffs.tenure(
                PROFILES["account_open_date"].valid_value, F.lit(cutoff_rule.as_of)
            ),
        }
    )
    metrics_df = join_customer_metrics(
        customers.join(_aggregate_transfers(tables[TRANSACTIONS], rule), "customer_id"),
        _aggregate_payments(tables[BILLS], cutoff_rule.as_of),
        _aggregate_complaints(tables[TICKETS], cutoff_rule),
    )
    if LOANS in tables:
        metrics_df = join_customer_metrics(
            metrics_df, _aggregate_loans(tables[LOANS], cutoff_rule.as_of)
        )
    else:
        metrics_df = metrics_df.withColumn("loan_amount", F.lit(0))
    is_holdout = F.col("customer_id").rlike(f"[{HOLDOUT_DIGITS}]$").alias("held_out")
    return with_features(metrics_df, FEATURES).select(
        "customer_id", is_holdout, "churned", *FEATURES
    )


def train(customers: DataFrame) -> Classifier:
    """Train the churn model on the output of `examples`, excluding the holdout set."""
    return Classifier.train(customers.filter("NOT held_out"), list(FEATURES), "churned")


def explain(model: Classifier, customers: DataFrame) -> DataFrame:
    """Return contributions to the log-odds of churn, one row per customer and feature group.

    ``contribution`` is relative to the average customer, so a customer's contributions sum exactly
    to the difference between their log-odds and the mean. ``customer_rank`` ranks them in
    descending order. ``bank_importance`` is the group's mean contribution over all customers, with
    negative values clipped to 0, and ``bank_rank`` ranks the groups by that importance.
    """
    weights = model.coefficients
    means = customers.selectExpr(
        *(f"coalesce(avg({name}), 0) {name}" for name in weights)
    ).first()
    contributions = {
        behaviour: " + ".join(
            f"{weights[name]!r}D * ({name} - {means[name]!r}D)" for name in names
        )
        for behaviour, names in FEATURE_GROUPS.items()
    }
    importance = customers.selectExpr(
        *(
            f"coalesce(avg(greatest({sql}, 0)), 0) {name}"
            for name, sql in contributions.items()
        )
    ).first()
    ranking = sorted(
        contributions, key=lambda behaviour: (-importance[behaviour], behaviour)
    )
    contribution_structs = [
        F.struct(
            F.expr(contributions[behaviour]).alias("contribution"),
            F.lit(behaviour).alias("behaviour"),
            F.lit(importance[behaviour]).alias("bank_importance"),
            F.lit(rank).alias("bank_rank"),
        )
        for rank, behaviour in enumerate(ranking, start=1)
    ]
    sorted_contributions = F.sort_array(F.array(*contribution_structs), asc=False)
    return (
        model.score(customers, "churn_probability")
        .select("customer_id", "churn_probability", F.posexplode(sorted_contributions))
        .selectExpr(
            "customer_id",
            "churn_probability",
            "col.behaviour",
            "col.contribution",
            "pos + 1 AS customer_rank",
            "col.bank_importance",
            "col.bank_rank",
        )
    )


def _aggregate_transfers(transactions_df: DataFrame, rule: ChurnRule) -> DataFrame:
    cutoff_rule = rule.previous
    days_before_cutoff = cutoff_rule.days_since("transaction_date")
    age_days = F.when(days_before_cutoff >= 0, days_before_cutoff)
    return (
        filter_valid_rows(transactions_df, TRANSACTIONS, "transaction_date")
        .filter(F.col("transaction_date") <= rule.as_of)
        .groupBy(F.col("sender").alias("customer_id"))
        .agg(
            rule.churned(F.max("transaction_date")).alias("churned"),
            F.min(age_days).alias("days_inactive"),
            F.max(age_days).alias("days_known"),
            F.count(age_days).alias("transfers"),
            F.count_if(age_days <= cutoff_rule.threshold_days).alias(
                "recent_transfers"
            ),
            F.count_if(age_days <= LAST_MONTH_DAYS).alias("last_month_transfers"),
        )
        .filter("recent_transfers > 0")
    )


def _aggregate_payments(bills_df: DataFrame, cutoff_date: date) -> DataFrame:
    is_underpaid = BILLS["amount_paid"].valid_value < BILLS["amount_due"].valid_value
    return (
        get_dated_bills(bills_df)
        .filter(F.greatest("payment_date", "due_date") <= cutoff_date)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("bills"),
            F.count_if(F.col("late_days") > 0).alias("late_bills"),
            F.count_if(is_underpaid).alias("underpaid_bills"),
        )
    )


def _aggregate_complaints(tickets_df: DataFrame, cutoff_rule: ChurnRule) -> DataFrame:
    return (
        filter_date_range(
            tickets_df,
            TICKETS["complaint_date"],
            cutoff_rule.window_start,
            cutoff_rule.as_of,
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("recent_tickets"),
            F.max(TICKETS["severity"].valid_value).alias("recent_severity"),
        )
    )


def _aggregate_loans(loans_df: DataFrame, cutoff_date: date) -> DataFrame:
    return (
        filter_valid_rows(loans_df, LOANS, "amount_utilized", "utilization_date")
        .filter(F.col("utilization_date") <= cutoff_date)
        .groupBy("customer_id")
        .agg(F.sum(F.col("amount_utilized").cast("double")).alias("loan_amount"))
    )
