"""Tests for the models: out-of-sample performance, data leakage and edge-case inputs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.landed import day
from tests.support.tables import (
    TABLES,
    make_delivery_rows,
    read_rows,
    select,
    write_tables,
)
from tillbook.datasets import BILLS, PROFILES, TRANSACTIONS
from tillbook.models import churn
from tillbook.models.classifier import Classifier
from tillbook.plans import predictions

ACTIVE_AT_CUTOFF = """
    SELECT customer_id, right(customer_id, 1) IN ('0', '5') AS held_out,
        (max(v_transaction_date) <= DATE '2025-03-31')::INT AS churned
    FROM (SELECT customer_id FROM customers) JOIN transfers ON sender = customer_id
    WHERE v_transaction_date BETWEEN '2024-12-31' AND '2025-06-30'
    GROUP BY customer_id HAVING min(v_transaction_date) <= DATE '2025-03-31'"""
UPCOMING_BILLS = """
    SELECT file_id, row_no, customer_id, (late_days > 0)::INT AS paid_late
    FROM bills WHERE ok AND v_month >= DATE '2025-04-01'"""
BEHAVIOUR_COUNTS = """
    SELECT customer_id,
        (SELECT count(*) FROM transfers t WHERE t.ok AND sender = c.customer_id) transaction_count,
        (SELECT count(*) FROM bills b
            WHERE b.ok AND late_days > 0 AND b.customer_id = c.customer_id) late_bills,
        (SELECT count(*) FROM tickets t WHERE t.ok AND t.customer_id = c.customer_id) tickets
    FROM customers c"""
DAILY_COUNTS = """
    SELECT v_customer_tier AS tier, v_transaction_date AS day, count(*) AS n
    FROM customers JOIN transfers ON sender = customer_id GROUP BY 1, 2"""


def table(df):
    return pd.DataFrame(collect_dicts(df), columns=df.columns)


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.fixture(scope="module")
def lone_dir(tmp_path_factory):
    """Write a single-customer dataset, which has constant features and only one label class."""
    return write_tables(
        tmp_path_factory.mktemp("lone"),
        raw_customer_profiles=make_delivery_rows(PROFILES, {}),
        raw_transactions=make_delivery_rows(
            TRANSACTIONS, {}, {"transaction_date": "2025-03-01"}
        ),
        raw_credit_cards_billing=make_delivery_rows(BILLS, {}),
    )


@pytest.fixture(params=["odd", "lone", "empty"])
def awkward_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.mark.parametrize(
    ("job", "facts", "output", "highest"),
    [
        (predictions.churn_model, ACTIVE_AT_CUTOFF, "churn_probability", 1),
        (predictions.late_payment_model, UPCOMING_BILLS, "late_probability", 1),
        (predictions.customer_clusters, BEHAVIOUR_COUNTS, "cluster", 4),
    ],
    ids=["churn", "late payment", "clusters"],
)
def test_models_score_every_row_on_edge_cases(
    spark, awkward_dir, job, facts, output, highest
):
    result_df = job(spark, awkward_dir)
    assert_same_rows(result_df.drop(output), select(awkward_dir, facts))
    assert table(result_df)[output].between(0, highest).all()


def test_churn_model_on_held_out_customers(spark, large_dir, warehouse):
    result_df = predictions.churn_model(spark, large_dir, warehouse.root)
    assert_same_rows(
        result_df.drop("churn_probability"), select(large_dir, ACTIVE_AT_CUTOFF)
    )
    held_out = table(result_df.where("held_out"))
    auc = roc_auc(held_out.churned, held_out.churn_probability)
    assert auc >= 0.8
    assert held_out.churn_probability.mean() == pytest.approx(
        held_out.churned.mean(), abs=0.02
    )

    metrics = spark.read.parquet(warehouse.path("churn_model_quality")).first()
    assert (metrics.examples, metrics.roc_auc) == (
        len(held_out),
        pytest.approx(auc, abs=1e-3),
    )
    assert (
        Classifier.load(warehouse, churn.MODEL_NAME).coefficients.keys()
        == churn.FEATURES.keys()
    )


def copy_with_transforms(data_dir, output_dir, **transforms):
    """Copy all tables, updating each row of the named tables with its transform's output."""
    rows = {name: read_rows(data_dir, name) for name in TABLES}
    updated = {
        name: [{**row, **transforms[name](row)} for row in rows[name]]
        for name in transforms
    }
    return write_tables(output_dir, **{**rows, **updated})


def after_cutoff(date_str):
    return (day(date_str) or date.min) > date(2025, 3, 31)


def assert_same_scores(left, right, *key_columns):
    left, right = (table(df.orderBy(*key_columns)).iloc[:, -1] for df in (left, right))
    np.testing.assert_allclose(left, right, atol=1e-6)


def test_churn_scores_ignore_held_out_labels_and_post_cutoff_events(
    spark, sample_dir, tmp_path
):
    def mask_held_out_activity(row):
        held_out = (row["sender"] or "").endswith(("0", "5"))
        return (
            {"sender": None}
            if held_out and after_cutoff(row["transaction_date"])
            else {}
        )

    def make_overdue(row):
        return {"month": "2020-01"} if after_cutoff(row["payment_date"]) else {}

    modified_dir = copy_with_transforms(
        sample_dir,
        tmp_path,
        raw_transactions=mask_held_out_activity,
        raw_support_tickets=lambda r: (
            {"severity": 10} if after_cutoff(r["complaint_date"]) else {}
        ),
        raw_credit_cards_billing=make_overdue,
    )
    results = (
        predictions.churn_model(spark, path) for path in (sample_dir, modified_dir)
    )
    assert_same_scores(*results, "customer_id")


def test_contributions_sum_to_centred_log_odds(spark, sample_dir):
    drivers = table(predictions.churn_drivers(spark, sample_dir))
    by_customer = drivers.groupby("customer_id")
    assert by_customer.ngroups == len(select(sample_dir, ACTIVE_AT_CUTOFF))
    probability = by_customer.churn_probability.first()
    log_odds = np.log(probability / (1 - probability))
    np.testing.assert_allclose(
        by_customer.contribution.sum(), log_odds - log_odds.mean(), atol=1e-8
    )

    ranked_contributions = (
        drivers.sort_values("customer_rank").groupby("customer_id").contribution
    )
    assert ranked_contributions.is_monotonic_decreasing.all()
    by_behaviour = drivers.assign(push=drivers.contribution.clip(lower=0)).groupby(
        ["bank_rank", "behaviour"]
    )
    np.testing.assert_allclose(
        by_behaviour.push.mean(), by_behaviour.bank_importance.first()
    )
    assert by_behaviour.push.mean().is_monotonic_decreasing
    assert by_behaviour.push.mean().index[0][1] in ("activity", "silence")


def test_risk_outlook_predicts_next_quarter_churn(spark, sample_dir):
    outlook_df = predictions.churn_risk_outlook(
        spark, sample_dir, as_of=date(2025, 3, 31)
    )
    labels = pd.DataFrame(select(sample_dir, ACTIVE_AT_CUTOFF))
    joined = table(outlook_df).merge(labels, how="outer")
    assert joined.notna().all(axis=None)
    assert roc_auc(joined.churned, joined.churn_probability) >= 0.75


def test_backtest_covers_months_after_training(spark, sample_dir):
    monthly_metrics = table(predictions.churn_model_backtest(spark, sample_dir))
    assert (len(monthly_metrics), monthly_metrics.month_end.min()) == (
        7,
        date(2024, 9, 30),
    )
    assert monthly_metrics.roc_auc.mean() >= 0.75


def test_late_payment_model_on_post_cutoff_bills(spark, sample_dir):
    bills = table(predictions.late_payment_model(spark, sample_dir))
    assert roc_auc(bills.paid_late, bills.late_probability) >= 0.75


def test_late_payment_scores_ignore_post_cutoff_payments(spark, sample_dir, tmp_path):
    def delay_payment(row):
        return (
            {"payment_date": "2026-01-01"} if after_cutoff(row["payment_date"]) else {}
        )

    modified_dir = copy_with_transforms(
        sample_dir, tmp_path, raw_credit_cards_billing=delay_payment
    )
    results = (
        predictions.late_payment_model(spark, path)
        for path in (sample_dir, modified_dir)
    )
    assert_same_scores(*results, "file_id", "row_no")


def test_within_cluster_variance_is_low(spark, sample_dir, warehouse):
    customers = table(predictions.customer_clusters(spark, sample_dir, warehouse.root))
    count_columns = ["transaction_count", "late_bills", "tickets"]
    assert (customers.groupby(count_columns).cluster.nunique() == 1).all()

    log_counts = np.log1p(customers[count_columns])
    features = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    squared_errors = (
        features - features.groupby(customers.cluster).transform("mean")
    ) ** 2
    assert squared_errors.to_numpy().sum() <= 0.45 * (features**2).to_numpy().sum()

    stored_centres = table(
        spark.read.parquet(warehouse.path("cluster_centres")).orderBy("cluster")
    )
    centres = stored_centres[["activity", "lateness", "complaints"]]
    np.testing.assert_allclose(centres, features.groupby(customers.cluster).mean())


def test_forecast_covers_every_tier_and_day(spark, awkward_dir):
    counts = {
        (row["tier"], row["day"]): row["n"] for row in select(awkward_dir, DAILY_COUNTS)
    }
    rows = predictions.transaction_volume_forecast(spark, awkward_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 90
    assert {row.forecast_date for row in rows} == {
        date(2025, 6, n) for n in range(1, 31)
    }
    assert all(
        row.actual == counts.get(row[:2], 0) and row.forecast >= 0 for row in rows
    )


def test_forecast_beats_previous_month_average_without_leakage(
    spark, sample_dir, tmp_path
):
    result_df = predictions.transaction_volume_forecast(spark, sample_dir)
    counts = pd.DataFrame(select(sample_dir, DAILY_COUNTS)).dropna()
    may_totals = (
        counts[counts.day.between(date(2025, 5, 1), date(2025, 5, 31))]
        .groupby("tier")
        .n.sum()
    )
    for tier, daily_volume in table(result_df).groupby("customer_tier"):
        absolute_error = (daily_volume.forecast - daily_volume.actual).abs().sum()
        assert (
            absolute_error
            <= 0.8 * (may_totals[tier] / 31 - daily_volume.actual).abs().sum()
        )

    def mask_june(row):
        return (
            {"sender": None}
            if (row["transaction_date"] or "").startswith("2025-06")
            else {}
        )

    masked_result_df = predictions.transaction_volume_forecast(
        spark, copy_with_transforms(sample_dir, tmp_path, raw_transactions=mask_june)
    )
    assert_same_scores(result_df, masked_result_df, "customer_tier", "forecast_date")


def test_forecast_uses_full_history_and_ignores_date_outliers(
    spark, sample_dir, tmp_path
):
    def run_forecast(name, transform):
        modified_dir = copy_with_transforms(
            sample_dir, tmp_path / name, raw_transactions=transform
        )
        rows = sorted(
            predictions.transaction_volume_forecast(spark, modified_dir).collect()
        )
        return np.array([row.forecast for row in rows])

    def mask_first_month(row):
        return (
            {"sender": None}
            if (row["transaction_date"] or "").startswith("2024-01")
            else {}
        )

    def inject_date_outliers(row):
        outlier_date = {1: "1900-01-01", 2: "2023-01-01"}.get(row["row_no"])
        return (
            {"transaction_date": outlier_date}
            if outlier_date and row["file_id"] % 10 == 0
            else {}
        )

    baseline = run_forecast("usual", lambda row: {})
    assert (np.abs(run_forecast("shorter", mask_first_month) - baseline) > 1e-6).all()
    np.testing.assert_allclose(
        run_forecast("misdated", inject_date_outliers), baseline, rtol=0.02
    )


def test_risk_outlook_reuses_persisted_model(spark, odd_dir, warehouse, monkeypatch):
    initial_df = predictions.churn_risk_outlook(spark, odd_dir, warehouse.root)
    monkeypatch.delattr(Classifier, "train")
    rerun_df = predictions.churn_risk_outlook(spark, odd_dir, warehouse.root)
    assert_same_scores(initial_df, rerun_df, "customer_id")
