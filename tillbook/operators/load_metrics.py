"""Row counts and summary metrics for each delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.enrichment import enrich
from tillbook.schema import Dataset

_ROW_COUNT_METRICS = {
    "rows_read": "count(*)",
    "invalid_rows": "count_if(invalid)",
    "rows_saved": "if(count_if(invalid) = 0, count(*), 0)",
}

# Aggregates over the enriched rows, reported only for accepted files.
_DATASET_METRICS = {
    "customer_profiles": {
        "tenure_min": "min(tenure)",
        "tenure_max": "max(tenure)",
        "loyal": "count_if(customer_segment = 'Loyal')",
        "newcomer": "count_if(customer_segment = 'Newcomer')",
        "normal": "count_if(customer_segment = 'Normal')",
    },
    "support_tickets": {"age_min": "min(age)", "age_max": "max(age)"},
    "credit_cards_billing": {
        "fully_paid_pct": "100 * count_if(fully_paid) / count(*)",
        "debt_sum": "sum(debt)",
        "fine_sum": "sum(fine)",
    },
    "transactions": {"cost_sum": "sum(cost)", "total_amount_sum": "sum(total_amount)"},
    "loans": {
        "age_min": "min(age)",
        "age_max": "max(age)",
        "total_cost_sum": "sum(total_cost)",
    },
}


def compute_file_metrics(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per file and metric, validating and aggregating in a single pass."""
    metrics = {**_ROW_COUNT_METRICS, **_DATASET_METRICS.get(dataset.name, {})}
    file_metrics = (
        enrich(df.withColumn("invalid", dataset.is_invalid), dataset)
        .groupBy("file_id")
        .agg(
            *(
                F.expr(f"CAST({sql} AS double) AS {name}")
                for name, sql in metrics.items()
            )
        )
        .withColumn("accepted", F.col("invalid_rows") == 0)
    )
    return (
        file_metrics.unpivot(["file_id", "accepted"], list(metrics), "metric", "value")
        .filter(F.col("accepted") | F.col("metric").isin(*_ROW_COUNT_METRICS))
        .select("file_id", "metric", "value")
    )
