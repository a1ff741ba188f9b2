"""Segment customers with k-means on their transfer, late payment and complaint counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import BILLS, PROFILES, TICKETS, TRANSACTIONS
from tillbook.operators.billing import get_valid_bills
from tillbook.operators.customers import get_current_customers, join_customer_metrics
from tillbook.operators.validation import filter_valid_rows
from tillbook.runtime import cached, run_concurrently
from tillbook.schema import Dataset

# Maps each count column to the feature derived from it.
AXES = {
    "transaction_count": "activity",
    "late_bills": "lateness",
    "tickets": "complaints",
}

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def compute_behaviour_counts(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count each customer's valid outgoing transfers, late bills and tickets."""
    event_dfs = {
        "transaction_count": filter_valid_rows(
            tables[TRANSACTIONS], TRANSACTIONS
        ).withColumnRenamed("sender", "customer_id"),
        "late_bills": get_valid_bills(tables[BILLS]).filter("late_days > 0"),
        "tickets": filter_valid_rows(tables[TICKETS], TICKETS),
    }
    count_dfs = [
        df.groupBy("customer_id").agg(F.count("*").alias(name))
        for name, df in event_dfs.items()
    ]
    return join_customer_metrics(
        get_current_customers(tables[PROFILES]), *count_dfs
    ).fillna(0)


def assign(counts_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add each customer's features and ``cluster``. `counts_df` is evaluated several times.

    Features are standardised ln(1 + count), so no single feature or outlier account dominates.
    """
    scaled_features = _standardise_features(counts_df)
    features_df = counts_df.withColumns(
        {name: scaled_features.get(name, F.lit(0.0)) for name in AXES.values()}
    )
    if not scaled_features:
        return features_df.withColumn("cluster", F.lit(0))
    vectors_df = VectorAssembler(
        inputCols=list(AXES.values()), outputCol="features"
    ).transform(features_df)
    with cached(vectors_df.select("features")) as train_df:
        fit_tasks = [
            lambda seed=seed: KMeans(
                k=num_clusters, seed=seed, predictionCol="cluster"
            ).fit(train_df)
            for seed in SEEDS
        ]
        models = run_concurrently(counts_df.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors_df).drop("features")


def summarise_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size, centroid and mean raw counts."""
    means = [F.avg(column).alias(column) for column in (*AXES.values(), *AXES)]
    return clustered_df.groupBy("cluster").agg(F.count("*").alias("customers"), *means)


def _standardise_features(counts_df: DataFrame) -> dict[str, Column]:
    stddev_template = "if(min({0}) < max({0}), stddev_pop(log1p({0})), NULL)"
    stats = counts_df.selectExpr(
        *(
            f"struct(avg(log1p({column})), {stddev_template.format(column)})"
            for column in AXES
        )
    ).first()
    return {
        feature: (F.log1p(column) - mean) / stddev
        for (column, feature), (mean, stddev) in zip(AXES.items(), stats)
        if stddev
    }
