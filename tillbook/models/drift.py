"""Measures drift in a churn model's features since it was trained."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_from_number, month_number, month_number_of
from tillbook.storage.scratch import materialize

FEATURES = ("transaction_count", "amount", "days_inactive")
BINS = 10

# Additive smoothing, so that empty bins have a non-zero share.
_SMOOTHING = 0.5


def compute_population_stability(
    snapshots: DataFrame,
    baseline_month: date,
    last_month: date,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return ``senders`` and the stability index ``psi`` per feature and month after the baseline.

    The bins are the exact deciles of the baseline month's snapshots. Senders are counted per value
    first, so the ranking sorts only distinct values. PSI is null if either month has no senders;
    by convention, a PSI above 0.25 calls for retraining.
    """
    first = month_number_of(baseline_month)
    last = month_number_of(last_month)
    value_counts = materialize(
        snapshots.withColumn("month", month_number("month_end"))
        .unpivot("month", list(features), "feature", "value")
        .groupBy("feature", "month", "value")
        .agg(F.count("*").alias("n"))
    )
    bin_index = F.size(F.filter("cuts", lambda edge: edge < F.col("value")))
    bins = F.array(
        *(F.sum(F.when(bin_index == i, F.col("n")).otherwise(0)) for i in range(BINS))
    )
    smoothed_total = F.col("senders") + BINS * _SMOOTHING
    shares = F.transform("bins", lambda n: (n + _SMOOTHING) / smoothed_total)
    histograms = (
        value_counts.join(
            F.broadcast(
                _compute_bin_edges(value_counts.filter(F.col("month") == first))
            ),
            "feature",
            "left",
        )
        .groupBy("feature", "month")
        .agg(F.sum("n").alias("senders"), bins.alias("bins"))
        .withColumn("shares", shares)
    )
    baseline = histograms.filter(F.col("month") == first).selectExpr(
        "feature", "shares AS before"
    )
    terms = F.zip_with(
        "shares",
        "before",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    return (
        snapshots.sparkSession.range(first + 1, last + 1, numPartitions=1)
        .select(F.explode(F.lit(list(features))), F.col("id").cast("int"))
        .toDF("feature", "month")
        .join(histograms, ["feature", "month"], "left")
        .join(baseline, "feature", "left")
        .select(
            "feature",
            F.last_day(month_from_number(F.col("month"))).alias("month_end"),
            F.coalesce("senders", F.lit(0)).alias("senders"),
            F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term).alias("psi"),
        )
    )


def _compute_bin_edges(baseline: DataFrame) -> DataFrame:
    """Return one row per feature with its decile boundaries, weighted by sender count."""
    window = Window.partitionBy("feature")
    ranked = baseline.withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("value")),
            "total": F.sum("n").over(window),
        }
    )
    conditions = (
        F.col("rank") * BINS >= F.col("total") * decile for decile in range(1, BINS)
    )
    edges = F.array(
        *(F.min(F.when(condition, F.col("value"))) for condition in conditions)
    )
    return ranked.groupBy("feature").agg(edges.alias("cuts"))
