"""Backtest churn prediction to measure how performance changes after training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.classifier import Classifier, quality, with_features

_FEATURES = {
    "frequency": "ln(transaction_count)",
    "volume": "log1p(amount)",
    "silence": "days_inactive",
    "complaints": "log1p(tickets)",
}


def backtest_by_month(
    snapshots_df: DataFrame, training_date: date, window_days: int
) -> DataFrame:
    """Train a model as of `training_date` and evaluate it at each month end from that date on.

    To avoid leakage, training uses only the monthly snapshots whose label was known by that date.
    """
    features_df = with_features(snapshots_df, _FEATURES)
    train_df = features_df.filter(F.date_add("month_end", window_days) <= training_date)
    model = Classifier.train(train_df, list(_FEATURES), "churned_next")
    scored_df = model.score(
        features_df.filter(F.col("month_end") >= training_date), "churn_probability"
    )
    return quality(scored_df, "churned_next", "churn_probability", "month_end")
