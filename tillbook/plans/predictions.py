"""Jobs that build feature tables and train models on them."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.datasets import BILLS, PROFILES, REPORTING_DAY, TICKETS, TRANSACTIONS
from tillbook.models import backtest, churn, clusters, drift, forecast, late_payment
from tillbook.models.classifier import Classifier, quality
from tillbook.operators import features
from tillbook.operators.churn import THRESHOLD_DAYS, ChurnRule
from tillbook.operators.customers import get_current_customers
from tillbook.runtime import run_concurrently
from tillbook.sources.tables import read, read_datasets, read_tables
from tillbook.storage.columns import create_empty_df
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Warehouse

# Range of months with a full quarter of history and known outcomes for the following quarter.
FIRST_SNAPSHOT_MONTH = date(2024, 3, 1)
LAST_SNAPSHOT_MONTH = date(2025, 3, 1)
# Baseline date for tracking model decay.
TRAINING_DAY = date(2024, 9, 30)


def customer_feature_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    as_of: date = REPORTING_DAY,
    recent_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Write a feature table with one row per customer, aggregated from all five datasets."""
    features_df = features.customer_features(
        read_datasets(spark, data_dir), ChurnRule(as_of, recent_days)
    )
    return Warehouse.at(spark, warehouse_root).publish(
        "customer_features", features_df, as_of=as_of
    )


def customer_monthly_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_SNAPSHOT_MONTH,
    last_month: date = LAST_SNAPSHOT_MONTH,
    window_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Build month-end feature snapshots for each active sender, labelled with subsequent churn.

    Features are point-in-time correct, so models can be backtested on them without leakage.
    """
    transactions, tickets = read_tables(spark, data_dir, TRANSACTIONS, TICKETS)
    return features.build_monthly_snapshots(
        transactions, tickets, first_month, last_month, window_days
    )


def churn_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Train a churn model on the customers who were active a quarter ago and score them all.

    20% of customers are held out from training. Saves the model and writes its holdout metrics
    to ``churn_model_quality``.
    """
    warehouse = Warehouse.at(spark, warehouse_root)
    tables = read_datasets(spark, data_dir, PROFILES, TRANSACTIONS, BILLS, TICKETS)
    customers = materialize(churn.examples(tables, ChurnRule(as_of, threshold_days)))
    model = churn.train(customers)
    scored_df = model.score(customers, "churn_probability")

    metrics = quality(scored_df.filter("held_out"), "churned", "churn_probability")
    save_model = partial(model.save, warehouse, churn.MODEL_NAME)
    publish_metrics = partial(
        warehouse.publish, "churn_model_quality", metrics, as_of=as_of
    )
    run_concurrently(spark, [save_model, publish_metrics])
    return scored_df.select("customer_id", "held_out", "churned", "churn_probability")


def churn_drivers(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Compute feature contributions to each customer's churn score and rank features bank-wide.

    Returns one row per customer and feature, using a churn model trained on all five datasets.
    The model is saved and reused for the same date and threshold.
    """
    rule = ChurnRule(as_of, threshold_days)
    customers = materialize(churn.examples(read_datasets(spark, data_dir), rule))
    warehouse = Warehouse.at(spark, warehouse_root)
    model_name = f"churn_drivers/{rule}"
    model = Classifier.load_or_train(
        warehouse, model_name, partial(churn.train, customers)
    )
    return churn.explain(model, customers)


def churn_risk_outlook(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Predict each currently active customer's probability of churning in the next quarter.

    The model is trained on the previous quarter and applied to the current feature values.
    It is saved and reused for the same date and threshold.
    """
    tables = read_datasets(spark, data_dir)
    rule = ChurnRule(as_of, threshold_days)
    model = Classifier.load_or_train(
        Warehouse.at(spark, warehouse_root),
        f"churn_outlook/{rule}",
        lambda: churn.train(materialize(churn.examples(tables, rule))),
    )
    scored_df = model.score(churn.examples(tables, rule.following), "churn_probability")
    return scored_df.selectExpr(
        "customer_id", "int(silent_days) days_inactive", "churn_probability"
    )


def churn_model_backtest(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_SNAPSHOT_MONTH,
    trained_on: date = TRAINING_DAY,
    last_month: date = LAST_SNAPSHOT_MONTH,
    window_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Backtest a churn model by month to measure its decay and decide how often to retrain."""
    snapshots = customer_monthly_snapshots(
        spark, data_dir, first_month, last_month, window_days
    )
    return backtest.backtest_by_month(materialize(snapshots), trained_on, window_days)


def churn_feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline_month: date = TRAINING_DAY,
    last_month: date = REPORTING_DAY,
    window_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Measure drift in sender features at each month end against the training baseline.

    Unlike a backtest, this needs no labels, so it can warn a quarter earlier.
    """
    transactions = read(spark, data_dir, TRANSACTIONS)
    empty_tickets = create_empty_df(spark, TICKETS.columns)
    period = (baseline_month, last_month)
    snapshots = features.build_monthly_snapshots(
        transactions, empty_tickets, *period, window_days
    )
    return drift.compute_population_stability(snapshots, *period)


def late_payment_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    cutoff: date = date(2025, 4, 1),
) -> DataFrame:
    """Predict late payment for bills due on or after the cutoff, and save the model.

    Training uses only bills that were both due and paid before the cutoff.
    """
    bills, profiles = read_tables(spark, data_dir, BILLS, PROFILES)
    customers = get_current_customers(profiles, *late_payment.PROFILE_FIELDS)
    monthly_payments = late_payment.aggregate_monthly_payments(bills, cutoff)
    customers, monthly_payments = run_concurrently(
        spark, [partial(materialize, df) for df in (customers, monthly_payments)]
    )

    model = late_payment.train(monthly_payments, customers)
    save_model = partial(
        model.save, Warehouse.at(spark, warehouse_root), late_payment.MODEL_NAME
    )
    materialize_scores = partial(
        materialize, late_payment.score_customers(model, monthly_payments, customers)
    )
    _, scores = run_concurrently(spark, [save_model, materialize_scores])
    return late_payment.score_bills(bills, scores, model.baseline, cutoff)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    kinds: int = 5,
) -> DataFrame:
    """Cluster customers by activity, late payments and complaints.

    `kinds` is the number of clusters. A summary of each is written to ``cluster_centres``.
    """
    tables = read_datasets(spark, data_dir, PROFILES, TRANSACTIONS, BILLS, TICKETS)
    assignments = clusters.assign(
        materialize(clusters.compute_behaviour_counts(tables)), kinds
    )
    Warehouse.at(spark, warehouse_root).publish(
        "cluster_centres", clusters.summarise_clusters(assignments)
    )
    return assignments.select("customer_id", *clusters.AXES, "cluster")


def transaction_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 6, 1),
    days: int = 30,
) -> DataFrame:
    """Forecast daily transfer counts per customer tier, with actuals where available."""
    profiles, transactions = read_tables(spark, data_dir, PROFILES, TRANSACTIONS)
    # Materialize the tiers so Spark knows their size and can broadcast them to avoid a shuffle.
    customers = materialize(get_current_customers(profiles, "customer_tier"))
    daily_counts = forecast.count_daily_transfers(
        customers, transactions, first_day, days
    )
    return forecast.forecast(daily_counts, first_day)
