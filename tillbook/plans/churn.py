"""Churn reports.

A customer has churned if, on the `as_of` date, they have sent no transfers for more than
`threshold_days`. Unless stated otherwise, attributes come from their latest delivered profile.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.datasets import BILLS, PROFILES, REPORTING_DAY, TICKETS, TRANSACTIONS
from tillbook.operators import churn, extraction, lifecycle, network
from tillbook.operators.churn import THRESHOLD_DAYS, ChurnRule
from tillbook.operators.customers import get_current_customers
from tillbook.operators.discovery import filter_data_files
from tillbook.sources.tables import INCOMING_FILES, read, read_tables
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Warehouse

# Branch reports flag churn one month earlier than the other reports.
EARLY_THRESHOLD_DAYS = 60


def churn_flags(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Return each customer's last activity, days of inactivity and churn flag."""
    profiles, transactions = read_tables(spark, data_dir, PROFILES, TRANSACTIONS)
    customers = get_current_customers(profiles, "city")
    return churn.with_inactivity(
        customers, transactions, ChurnRule(as_of, threshold_days)
    )


def churn_top_cities(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
    cities: int = 10,
) -> DataFrame:
    """List the top cities by churn rate across all drops, in descending order."""
    city_churn = churn.churn_by_city(
        _read_flagged_customers(spark, data_dir, as_of, threshold_days, "city")
    )
    return city_churn.orderBy(F.desc("churn_rate"), "city").limit(cities)


def high_churn_cities(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
    above_rate: float = 0.2,
) -> DataFrame:
    """List all cities whose churn rate exceeds `above_rate`, regardless of customer count."""
    city_churn = churn.churn_by_city(
        _read_flagged_customers(spark, data_dir, as_of, threshold_days, "city")
    )
    return city_churn.filter(F.col("churn_rate") > above_rate)


def churn_top_cities_daily(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    threshold_days: int = THRESHOLD_DAYS,
    cities: int = 10,
) -> DataFrame:
    """Rank cities by churn for `day` (default: each day), using only that day's drops."""
    profiles, transactions = (
        _filter_by_drop_date(df, day)
        for df in read_tables(spark, data_dir, PROFILES, TRANSACTIONS)
    )
    activity = churn.get_last_activity(transactions, "drop_date")
    return churn.top_cities_per_day(
        profiles, activity, transactions, threshold_days, cities
    )


def churn_top_cities_from_files(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    threshold_days: int = EARLY_THRESHOLD_DAYS,
    cities: int = 5,
) -> DataFrame:
    """Rank cities by churn for `day` (default: each day), directly from the landed files.

    Reads files with the standard names and skips unreadable ones. No prior ingestion is required.
    """
    files = _filter_by_drop_date(
        filter_data_files(read(spark, data_dir, INCOMING_FILES)), day
    )
    profile_files, transaction_files = (
        extraction.parse_files(files.filter(F.col("file_path").endswith(f"/{name}")))
        for name in ("customer_profiles.csv", "transactions.json")
    )
    # Keep each empty transaction file as a null record to show that its day had a delivery.
    transactions = extraction.records(transaction_files, TRANSACTIONS, keep_empty=True)
    activity = materialize(churn.get_last_activity(transactions, "drop_date"))
    profiles = extraction.records(profile_files, PROFILES)
    return churn.top_cities_per_day(
        profiles, activity, activity, threshold_days, cities
    )


def churn_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    as_of: date = REPORTING_DAY,
    threshold_days: int = EARLY_THRESHOLD_DAYS,
    cities: int = 5,
) -> DataFrame:
    """Write the daily report of churn by age group and for the highest-churn cities.

    Overwrites any existing report for the same date and leaves other dates unchanged.
    """
    flagged = _read_flagged_customers(
        spark, data_dir, as_of, threshold_days, "age", "city"
    )
    report = churn.build_report_tables(flagged, cities)
    report = report.withColumn("threshold_days", F.lit(threshold_days))
    return Warehouse.at(spark, warehouse_root).publish(
        "churn_report", report, report_date=as_of
    )


def churn_by_segment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Compare churn in the newcomer, normal and loyal segments with the overall rate."""
    flagged = _read_flagged_customers(
        spark, data_dir, as_of, threshold_days, "account_open_date"
    )
    return churn.by_segment(flagged, as_of)


def churn_cube(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Compute churn for every combination of city, tier and product, with all subtotals."""
    dimensions = ("city", "customer_tier", "product_type")
    return churn.cube(
        _read_flagged_customers(spark, data_dir, as_of, threshold_days, *dimensions),
        dimensions,
    )


def churn_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    thresholds: Sequence[int] = (30, 60, 90, 120, 180, 365),
) -> DataFrame:
    """Compute the churn rate at each inactivity threshold, to help choose one."""
    profiles, transactions = read_tables(spark, data_dir, PROFILES, TRANSACTIONS)
    customers = churn.with_inactivity(
        get_current_customers(profiles), transactions, ChurnRule(as_of)
    )
    return churn.sweep_thresholds(customers, thresholds)


def churn_by_complaint(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Compute churn by complaint category, with customers who never complained as a baseline."""
    flagged = _read_flagged_customers(spark, data_dir, as_of, threshold_days)
    return churn.churn_by_complaint_category(flagged, read(spark, data_dir, TICKETS))


def late_payer_churn(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
    late_limit: int = 5,
) -> DataFrame:
    """Compare churn between frequent late payers and all other customers."""
    flagged = _read_flagged_customers(spark, data_dir, as_of, threshold_days)
    return churn.churn_by_payer_group(flagged, read(spark, data_dir, BILLS), late_limit)


def late_payment_churn_correlation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Compute the correlation between a customer's late payment count and churn."""
    flagged = _read_flagged_customers(spark, data_dir, as_of, threshold_days)
    return churn.late_payment_correlation(flagged, read(spark, data_dir, BILLS))


def churn_network_distance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Count hops from each customer to the nearest churned one over reciprocal transfer edges."""
    flagged = _read_flagged_customers(spark, data_dir, as_of, threshold_days)
    return network.distance_to_churn(flagged, read(spark, data_dir, TRANSACTIONS))


def churn_monthly_history(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Compute churn at each month end, with that month's newly churned and reactivated senders."""
    transactions = read(spark, data_dir, TRANSACTIONS)
    return lifecycle.churn_history(
        transactions, first_month, last_month, threshold_days
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for sender cohorts, grouped by their first active month."""
    return lifecycle.cohorts(read(spark, data_dir, TRANSACTIONS))


def churn_survival_curve(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Estimate a survival curve for each tier, treating active customers as right-censored."""
    profiles, transactions = read_tables(spark, data_dir, PROFILES, TRANSACTIONS)
    customers = get_current_customers(profiles, "customer_tier")
    return lifecycle.survival_curve(
        customers, transactions, ChurnRule(as_of, threshold_days)
    )


def retention_call_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
    quiet_days: int = 30,
    per_city: int = 10,
) -> DataFrame:
    """Select each city's highest-value customers who are inactive but have not yet churned."""
    profiles, transactions = read_tables(spark, data_dir, PROFILES, TRANSACTIONS)
    customers = get_current_customers(profiles, "name", "city")
    rule = ChurnRule(as_of, threshold_days)
    return churn.build_call_list(customers, transactions, rule, quiet_days, per_city)


def _read_flagged_customers(
    spark: SparkSession, data_dir: str, as_of: date, threshold_days: int, *fields: str
) -> DataFrame:
    profiles, transactions = read_tables(spark, data_dir, PROFILES, TRANSACTIONS)
    customers = get_current_customers(profiles, *fields)
    return churn.flag_churn(customers, transactions, ChurnRule(as_of, threshold_days))


def _filter_by_drop_date(df: DataFrame, day: date | None) -> DataFrame:
    return df if day is None else df.filter(F.col("drop_date") == day)
