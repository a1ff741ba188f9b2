"""Flags churned customers and compares churn rates across customer groups.

Every fact table is aggregated to one row per customer before it is joined, so an account that sends
a large share of all transfers doesn't skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.datasets import PROFILES, REPORTING_DAY, TICKETS, TRANSACTIONS
from tillbook.functions import tariffs
from tillbook.functions.numbers import percent
from tillbook.operators.billing import late_payments
from tillbook.operators.customers import join_customer_metrics
from tillbook.operators.frames import safe_divide, top_n_per_group
from tillbook.operators.validation import filter_date_range, filter_valid_rows

THRESHOLD_DAYS = 90

# The report's age groups, each with its minimum age.
AGE_GROUPS = {"18-29": 18, "30-39": 30, "40-49": 40, "50-59": 50, "60+": 60}
NO_COMPLAINT = "No Complaint"


@dataclass(frozen=True)
class ChurnRule:
    """A customer has churned after more than `threshold_days` without sending a transfer."""

    as_of: date = REPORTING_DAY
    threshold_days: int = THRESHOLD_DAYS

    def __str__(self) -> str:
        return f"{self.as_of}-{self.threshold_days}d"

    @property
    def window_start(self) -> date:
        """The earliest date on which a transfer keeps its sender active."""
        return self.as_of - timedelta(self.threshold_days)

    @property
    def previous(self) -> ChurnRule:
        """The same rule as of the day before this rule's window starts."""
        return ChurnRule(self.window_start - timedelta(1), self.threshold_days)

    @property
    def following(self) -> ChurnRule:
        """The same rule for the window that starts the day after this rule's as-of date."""
        return ChurnRule(
            self.as_of + timedelta(self.threshold_days + 1), self.threshold_days
        )

    def days_since(self, day: Column | str) -> Column:
        """Return the number of days from `day` to the as-of date; negative if `day` is later."""
        return F.datediff(F.lit(self.as_of), day)

    def churned(self, last_active: Column | str) -> Column:
        """Return 1 if `last_active` is null or older than the threshold, else 0."""
        return _churn_flag(self.days_since(last_active), self.threshold_days)


def _churn_flag(days_inactive: Column, threshold_days: int) -> Column:
    return F.when(days_inactive <= threshold_days, 0).otherwise(1)


def get_last_activity(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest valid transaction date per sender and `group_cols`."""
    return transactions.groupBy(*group_cols, F.col("sender").alias("customer_id")).agg(
        F.max(TRANSACTIONS["transaction_date"].valid_value).alias(
            "last_transaction_date"
        )
    )


def with_inactivity(
    customers: DataFrame, transactions: DataFrame, rule: ChurnRule
) -> DataFrame:
    """Add ``last_transaction_date``, ``days_inactive`` and ``churned`` to each customer."""
    last_date_col = "last_transaction_date"
    return join_customer_metrics(
        customers, get_last_activity(transactions)
    ).withColumns(
        {
            "days_inactive": rule.days_since(last_date_col),
            "churned": rule.churned(last_date_col),
        }
    )


def flag_churn(
    customers: DataFrame, transactions: DataFrame, rule: ChurnRule
) -> DataFrame:
    """Add only ``churned``, which allows skipping transactions before the rule's window."""
    recent = filter_date_range(
        transactions, TRANSACTIONS["transaction_date"], rule.window_start
    )
    active = (
        recent.selectExpr("sender AS customer_id")
        .distinct()
        .withColumn("churned", F.lit(0))
    )
    return join_customer_metrics(customers, active).fillna({"churned": 1})


def churn_aggregates() -> list[Column]:
    """Return aggregate expressions for the customer count, churned count and churn rate."""
    return [
        F.count("*").alias("customers"),
        F.sum("churned").alias("churned_customers"),
        F.avg("churned").alias("churn_rate"),
    ]


def churn_by_city(flagged: DataFrame) -> DataFrame:
    """Aggregate churn by raw city name, excluding customers with a null city."""
    return (
        flagged.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(*churn_aggregates())
        .selectExpr(
            "city", "churned_customers", "customers AS total_customers", "churn_rate"
        )
    )


def top_cities_per_day(
    profiles: DataFrame,
    activity: DataFrame,
    days: DataFrame,
    threshold_days: int,
    top_n: int,
) -> DataFrame:
    """Return the `top_n` cities by churn rate for each of `days`, using only that day's drops.

    `activity` is `get_last_activity` per ``drop_date``. Profile rows are not deduplicated.
    """
    days_inactive = F.datediff("drop_date", "last_transaction_date")
    city_churn = (
        profiles.filter("city IS NOT NULL")
        .groupBy("drop_date", "customer_id", "city")
        .agg(F.count("*").alias("copies"))
        .join(activity, ["drop_date", "customer_id"], "left")
        .groupBy("drop_date", "city")
        .agg(
            F.sum(F.col("copies") * _churn_flag(days_inactive, threshold_days)).alias(
                "churned_customers"
            ),
            F.sum("copies").alias("total_customers"),
        )
        .withColumn("churn_rate", safe_divide("churned_customers", "total_customers"))
    )
    order_by = [F.desc("churn_rate"), "city"]
    top_cities = top_n_per_group(city_churn, "drop_date", order_by, top_n, "city_rank")
    return top_cities.join(days.select("drop_date").distinct(), "drop_date").select(
        "drop_date",
        "city_rank",
        "city",
        "churned_customers",
        "total_customers",
        "churn_rate",
    )


def build_report_tables(flagged: DataFrame, top_n: int) -> DataFrame:
    """Build both report sections in one pass: churn by age group and `top_n` cities by churn."""
    age = PROFILES["age"].valid_value
    age_group = F.coalesce(
        *(
            F.when(age >= min_age, label)
            for label, min_age in reversed(AGE_GROUPS.items())
        )
    )
    groups = (
        flagged.withColumn("age_group", age_group)
        .unpivot("churned", ["age_group", "city"], "section", "label")
        .filter("label IS NOT NULL")
        .groupBy("section", "label")
        .agg(*churn_aggregates())
    )
    max_section_rows = max(top_n, len(AGE_GROUPS))
    ranked = top_n_per_group(
        groups, "section", [F.desc("churn_rate"), "label"], max_section_rows, "rank"
    )
    is_city = F.col("section") == "city"
    age_order = F.array_position(F.lit(list(AGE_GROUPS)), F.col("label"))
    return ranked.filter(~is_city | (F.col("rank") <= top_n)).select(
        "section",
        "label",
        F.when(is_city, F.col("rank"))
        .otherwise(age_order)
        .cast("int")
        .alias("sort_order"),
        "customers",
        "churned_customers",
        percent(F.col("churned_customers"), F.col("customers")).alias("churn_pct"),
    )


def by_segment(flagged: DataFrame, as_of: date) -> DataFrame:
    """Aggregate churn by tenure segment, with each segment's ratio to the overall churn rate."""
    tenure = tariffs.tenure(PROFILES["account_open_date"].valid_value, F.lit(as_of))
    all_segments = Window.partitionBy()
    overall_rate = safe_divide(
        F.sum("churned_customers").over(all_segments),
        F.sum("customers").over(all_segments),
    )
    return (
        flagged.groupBy(tariffs.tenure_segment(tenure).alias("customer_segment"))
        .agg(*churn_aggregates())
        .withColumn("ratio_to_overall", safe_divide("churn_rate", overall_rate))
    )


def cube(flagged: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate churn for every subset of `dimensions`. ``level`` is the grouping ID bitmask."""
    return (
        flagged.cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("level"), *churn_aggregates())
        .select("level", *dimensions, "customers", "churned_customers", "churn_rate")
    )


def sweep_thresholds(customers: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute churn at each of `thresholds` from the output of `with_inactivity`."""
    days_inactive = F.col("days_inactive")
    outcomes = [
        F.struct(
            F.lit(threshold).alias("threshold_days"),
            F.count("*").alias("customers"),
            F.count_if(days_inactive.isNull()).alias("never_active"),
            F.count_if(_churn_flag(days_inactive, threshold) == 1).alias(
                "churned_customers"
            ),
        )
        for threshold in thresholds
    ]
    return (
        customers.agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("churn_rate", safe_divide("churned_customers", "customers"))
    )


def churn_by_complaint_category(flagged: DataFrame, tickets: DataFrame) -> DataFrame:
    """Aggregate churn by complaint category, including a group for customers with no complaints."""
    complaints = (
        filter_valid_rows(tickets, TICKETS, "complaint_category")
        .select("customer_id", "complaint_category")
        .distinct()
    )
    return (
        flagged.join(complaints, "customer_id", "left")
        .fillna({"complaint_category": NO_COMPLAINT})
        .groupBy("complaint_category")
        .agg(*churn_aggregates())
    )


def _with_late_payments(flagged: DataFrame, bills: DataFrame) -> DataFrame:
    return join_customer_metrics(flagged, late_payments(bills)).fillna(
        {"late_payments": 0}
    )


def churn_by_payer_group(
    flagged: DataFrame, bills: DataFrame, threshold: int
) -> DataFrame:
    """Compare churn between customers with at least `threshold` late payments and the rest."""
    is_often_late = F.col("late_payments") >= threshold
    group = F.when(is_often_late, f"{threshold}_or_more").otherwise(
        f"under_{threshold}"
    )
    return (
        _with_late_payments(flagged, bills)
        .groupBy(group.alias("payer_group"))
        .agg(*churn_aggregates(), F.sum("late_payments").alias("late_payments"))
        .select(
            "payer_group",
            "customers",
            "churned_customers",
            "late_payments",
            "churn_rate",
        )
    )


def late_payment_correlation(flagged: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of late payments with churn; null if either is constant."""
    late = F.col("late_payments")
    churned = F.col("churned")
    # F.corr raises on a constant column, and rounding can give such a column a tiny variance.
    both_vary = (F.min(late) < F.max(late)) & (F.min(churned) < F.max(churned))
    correlation = safe_divide(
        F.covar_pop(late, churned), F.stddev_pop(late) * F.stddev_pop(churned)
    )
    return _with_late_payments(flagged, bills).agg(
        F.count("*").alias("customers"),
        F.avg(late).alias("mean_late_payments"),
        F.avg(churned).alias("churn_rate"),
        F.when(both_vary, correlation).alias("correlation"),
    )


def build_call_list(
    customers: DataFrame,
    transactions: DataFrame,
    rule: ChurnRule,
    at_risk_days: int,
    top_n: int,
) -> DataFrame:
    """Return each city's top senders by amount, inactive over `at_risk_days` but not churned."""
    activity = (
        filter_valid_rows(transactions, TRANSACTIONS, "transaction_date")
        .groupBy(F.col("sender").alias("customer_id"))
        .agg(
            rule.days_since(F.max("transaction_date")).alias("days_inactive"),
            F.sum(TRANSACTIONS["transaction_amount"].valid_value).alias("amount_sent"),
        )
        .filter(F.col("days_inactive").between(at_risk_days + 1, rule.threshold_days))
        .fillna({"amount_sent": 0})
    )
    candidates = customers.filter("city IS NOT NULL").join(activity, "customer_id")
    order_by = [F.desc("amount_sent"), "customer_id"]
    return top_n_per_group(candidates, "city", order_by, top_n, "call_rank").select(
        "city", "call_rank", "customer_id", "name", "days_inactive", "amount_sent"
    )
