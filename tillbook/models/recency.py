"""A lightweight churn model for streaming that uses only transfer frequency and recency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.datasets import TRANSACTIONS
from tillbook.models.classifier import Classifier, with_features
from tillbook.operators.churn import ChurnRule
from tillbook.operators.validation import filter_date_range, filter_valid_rows

_FEATURES = {"frequency": "ln(recent_transactions)", "silence": "days_inactive"}


def _group_by_sender(
    transactions: DataFrame, start_date: date, end_date: date
) -> GroupedData:
    in_range = filter_date_range(
        transactions, TRANSACTIONS["transaction_date"], start_date, end_date
    )
    return filter_valid_rows(in_range, TRANSACTIONS, "sender").groupBy("sender")


def _feature_aggregates(rule: ChurnRule) -> list[Column]:
    day = F.col("transaction_date")
    recent_day = F.when(day.between(rule.window_start, rule.as_of), day)
    return [
        F.count(recent_day).alias("recent_transactions"),
        rule.days_since(F.max(recent_day)).alias("days_inactive"),
    ]


def get_model_name(rule: ChurnRule) -> str:
    """Return the name under which the model for `rule` is stored."""
    return f"churn_recency/{rule}"


def compute_features(transactions: DataFrame, rule: ChurnRule) -> DataFrame:
    """Compute frequency and recency per sender active on the as-of date (batch or streaming)."""
    return _group_by_sender(transactions, rule.window_start, rule.as_of).agg(
        *_feature_aggregates(rule)
    )


def train(transactions: DataFrame, rule: ChurnRule) -> Classifier:
    """Train on features as of the day before the rule's window to predict churn within it."""
    previous_rule = rule.previous
    examples = (
        _group_by_sender(transactions, previous_rule.window_start, rule.as_of)
        .agg(
            *_feature_aggregates(previous_rule),
            rule.churned(F.max("transaction_date")).alias("churned"),
        )
        .filter("recent_transactions > 0")
    )
    return Classifier.train(
        with_features(examples, _FEATURES), list(_FEATURES), "churned"
    )


def score(model: Classifier, senders: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to the output of `compute_features`."""
    return model.score(with_features(senders, _FEATURES), "churn_probability").drop(
        *_FEATURES
    )
