"""Streaming aggregations of transaction activity per sender.

There is no watermark because rows can arrive months late and must still be counted. The state
store stays small because it holds one row per sender rather than per transaction.

Results are specific to a churn rule, so each rule has its own tables and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.models import recency
from tillbook.models.classifier import Classifier
from tillbook.operators.churn import ChurnRule
from tillbook.operators.lifecycle import get_dated_transfers
from tillbook.storage.keyed import KeyedTable
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.queries import STATE_PARTITIONS, start, create_upsert_writer


def sender_flags(warehouse: Warehouse, rule: ChurnRule) -> KeyedTable:
    """Return the sink table for `start_churn_flags`."""
    columns = {
        "sender": "string",
        "last_transaction_date": "date",
        "transaction_count": "bigint",
        "churned": "int",
    }
    return warehouse.keyed(f"sender_flags/{rule}", columns, ["sender"])


def start_churn_flags(
    transactions_df: DataFrame,
    warehouse: Warehouse,
    rule: ChurnRule,
    trigger_interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start a query that upserts each sender's last activity, transfer count and churn flag."""
    flags_df = (
        get_dated_transfers(transactions_df)
        .groupBy("sender")
        .agg(
            F.max("transaction_date").alias("last_transaction_date"),
            F.count("*").alias("transaction_count"),
        )
        .withColumn("churned", rule.churned("last_transaction_date"))
    )
    writer = create_upsert_writer(flags_df, sender_flags(warehouse, rule))
    return start(
        writer, warehouse, f"sender_flags/{rule}", trigger_interval, state_partitions
    )


def churn_scores(warehouse: Warehouse, rule: ChurnRule) -> KeyedTable:
    """Return the sink table for `start_scoring`."""
    columns = {
        "sender": "string",
        "recent_transactions": "bigint",
        "days_inactive": "int",
        "churn_probability": "double",
    }
    return warehouse.keyed(f"churn_scores/{rule}", columns, ["sender"])


def start_scoring(
    transactions_df: DataFrame,
    warehouse: Warehouse,
    rule: ChurnRule,
    trigger_interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start a query that rescores senders with the saved recency model as their features change."""
    model = Classifier.load(warehouse, recency.get_model_name(rule))
    scores_df = recency.score(model, recency.compute_features(transactions_df, rule))
    writer = create_upsert_writer(scores_df, churn_scores(warehouse, rule))
    return start(
        writer, warehouse, f"churn_scores/{rule}", trigger_interval, state_partitions
    )
