"""Forecasts the daily number of transfers per tier as a linear trend times a weekday factor.

The expensive step is counting the transfers. The model is then fitted to the full history by
weighted least squares, using window functions over a table with one row per tier and day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.datasets import CUSTOMER_TIERS, PROFILES, TRANSACTIONS
from tillbook.operators.frames import safe_divide
from tillbook.operators.validation import filter_valid_rows

# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 180
# Days in a gap of this length get half weight, and those in a much longer one almost none:
# such a gap indicates a misdated row or a missing feed rather than real transfer volume.
SUSPICIOUS_GAP_DAYS = 60
# The slope is shrunk towards zero; with this many days of history, it is halved.
HALF_TREND_DAYS = 56


def count_daily_transfers(
    customers: DataFrame, transactions: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Count transfers per tier and ``day`` (offset from `start_date`), filling gaps with 0.

    Each tier's days run from its first transfer to the end of the forecast. ``silence`` is the
    length of the gap (consecutive past days without a transfer) that a day belongs to.
    """
    day = F.datediff("transaction_date", F.lit(start_date)).alias("day")
    sender_counts = (
        filter_valid_rows(transactions, TRANSACTIONS, "transaction_date")
        .filter(F.col("transaction_date") < start_date + timedelta(horizon_days))
        .groupBy(F.col("sender").alias("customer_id"), day)
        .count()
        .join(filter_valid_rows(customers, PROFILES, "customer_tier"), "customer_id")
        .select("customer_tier", "day", "count")
    )
    period_start = customers.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(CUSTOMER_TIERS))), F.lit(0), F.lit(0)
    )
    next_day = F.lead("day", 1, horizon_days).over(
        Window.partitionBy("customer_tier").orderBy("day")
    )
    return (
        sender_counts.union(period_start)
        .groupBy("customer_tier", "day")
        .agg(F.sum("count").alias("count"))
        .withColumn("gap", next_day - F.col("day") - 1)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "gap")))
        .selectExpr(
            "customer_tier",
            "day + later AS day",
            "if(later = 0, count, 0) AS actual",
            "if(later = 0, 0, gap) AS silence",
        )
    )


def forecast(counts: DataFrame, start_date: date) -> DataFrame:
    """Fit on the `count_daily_transfers` rows before `start_date` and forecast the rest."""
    tier_window = Window.partitionBy("customer_tier")
    weekday_window = Window.partitionBy("customer_tier", F.pmod("day", F.lit(7)))
    day = F.col("day")
    actual = F.col("actual")
    level = F.col("level")
    recency_weight = F.pow(2.0, day / HALF_LIFE_DAYS)
    gap_weight = 1 / (1 + F.pow(F.col("silence") / SUSPICIOUS_GAP_DAYS, 4))

    def weighted_sum(value: Column, window: WindowSpec = tier_window) -> Column:
        return F.sum(F.col("weight") * value).over(window)

    def weighted_mean(value: Column, window: WindowSpec = tier_window) -> Column:
        return safe_divide(weighted_sum(value, window), weighted_sum(F.lit(1), window))

    offset = F.col("offset")
    slope = weighted_sum(offset * level) / (
        weighted_sum(offset * offset) + HALF_TREND_DAYS**3 / 12
    )
    return (
        counts.withColumn("weight", F.when(day < 0, recency_weight * gap_weight))
        .withColumn(
            "factor",
            F.coalesce(
                safe_divide(
                    weighted_mean(actual, weekday_window), weighted_mean(actual)
                ),
                F.lit(1.0),
            ),
        )
        .withColumn("level", safe_divide(actual, "factor"))
        .withColumn("weight", F.col("weight") * F.col("factor"))
        .withColumn("offset", day - weighted_mean(day))
        .withColumn(
            "forecast", (weighted_mean(level) + slope * offset) * F.col("factor")
        )
        .filter(day >= 0)
        .withColumn("forecast_date", F.date_add(F.lit(start_date), "day"))
        .withColumn("forecast", F.greatest("forecast", F.lit(0.0)))
        .select("customer_tier", "forecast_date", "actual", "forecast")
    )
