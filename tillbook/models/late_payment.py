"""Predicts whether a card bill will be paid late from the customer's payment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.models.classifier import Classifier, with_features
from tillbook.operators.billing import get_valid_bills
from tillbook.operators.customers import join_customer_metrics

MODEL_NAME = "late_payment"
PROFILE_FIELDS = ("customer_tier", "product_type")

# Aggregates that summarise a customer's payment history.
_HISTORY_AGGREGATES = {
    "bills": "count(*)",
    "late_bills": "count_if(late_days > 0)",
    "underpaid_bills": "count_if(NOT fully_paid)",
    "days_overdue": "sum(greatest(late_days, 0))",
}

# The odds of lateness use a prior of one late bill in four, so a short history has little effect.
# The log-odds are relative to that prior, so a customer with no history gets 0.
_FEATURES = {
    "late_odds": "ln(3 * (late_bills + 0.5) / (bills - late_bills + 1.5))",
    "underpaid_share": "underpaid_bills / (bills + 1)",
    "usual_delay": "log1p(days_overdue / (bills + 1))",
    "silver": "customer_tier = 'Silver'",
    "credit_card": "product_type = 'CreditCard'",
}


def aggregate_monthly_payments(bills: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate the bills both due and paid before `cutoff` by customer and month."""
    return (
        get_valid_bills(bills)
        .filter(F.greatest("due_date", "payment_date") < cutoff)
        .groupBy("customer_id", "due_date")
        .agg(*(F.expr(sql).alias(name) for name, sql in _HISTORY_AGGREGATES.items()))
    )


def train(monthly_payments: DataFrame, customers: DataFrame) -> Classifier:
    """Train a classifier to predict each month's lateness from the customer's earlier months.

    A month's bills become two weighted examples, late and on time, however many there are.
    """
    history_window = (
        Window.partitionBy("customer_id")
        .orderBy("due_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Weights sum to 1 per customer and month, so an account with many bills can't dominate.
    examples = monthly_payments.select(
        "customer_id",
        (F.col("late_bills") / F.col("bills")).alias("late_share"),
        *(F.sum(name).over(history_window).alias(name) for name in _HISTORY_AGGREGATES),
    ).selectExpr(
        "*", "stack(2, 1, late_share, 0, 1 - late_share) AS (paid_late, share)"
    )
    examples = with_features(
        join_customer_metrics(examples.filter("share > 0"), customers), _FEATURES
    )
    return Classifier.train(examples, list(_FEATURES), "paid_late", weight="share")


def score_customers(
    model: Classifier, monthly_payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Predict the probability of a late next payment for customers with a history or a profile."""
    history = monthly_payments.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in _HISTORY_AGGREGATES)
    )
    features = with_features(history.join(customers, "customer_id", "full"), _FEATURES)
    return model.score(features, "late_probability").select(
        "customer_id", "late_probability"
    )


def score_bills(
    bills: DataFrame, scores: DataFrame, default: float, cutoff: date
) -> DataFrame:
    """Return valid bills due on or after `cutoff`, with their label and predicted probability."""
    upcoming = (
        get_valid_bills(bills)
        .filter(F.col("due_date") >= cutoff)
        .selectExpr(
            "file_id", "row_no", "customer_id", "int(late_days > 0) AS paid_late"
        )
    )
    scored = join_customer_metrics(upcoming, scores).fillna(
        {"late_probability": default}
    )
    return scored.select(*upcoming.columns, "late_probability")
