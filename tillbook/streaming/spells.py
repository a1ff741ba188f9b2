"""Sessionize each sender's transfers into activity sessions (spells) using a maximum gap in days.

A late row can merge two sessions, which Spark's session windows can only report by re-emitting all
sessions for all senders. Instead, the output table serves as the state, with one row per sender,
and each batch upserts only the affected senders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.lifecycle import get_dated_transfers
from tillbook.storage.keyed import KeyedTable
from tillbook.storage.scratch import ScratchSpace
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.queries import start

_COLUMNS = {
    "sender": "string",
    "spells": "array<struct<first_date: date, last_date: date, transaction_count: bigint>>",
    "batch_id": "bigint",
}


def read_activity_spells(warehouse: Warehouse, threshold_days: int) -> DataFrame:
    """Return the activity sessions maintained by `start_spells`, one per row."""
    return _table(warehouse, threshold_days).read().select("sender", F.inline("spells"))


def start_spells(
    transactions: DataFrame,
    warehouse: Warehouse,
    threshold_days: int,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each sender's activity sessions.

    Each row records the last batch that updated it, which makes replays idempotent.
    """
    table = _table(warehouse, threshold_days)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day so that even high-volume accounts have few rows.
        daily_counts = (
            batch_df.groupBy("sender", "transaction_date")
            .count()
            .toDF("sender", "day", "n")
        )
        daily_counts = daily_counts.selectExpr(
            "sender", "day first_date", "day last_date", "n transaction_count"
        )
        with ScratchSpace(warehouse.spark, "spells") as scratch:
            new_sessions = scratch.keep(_merge_spells(daily_counts, threshold_days))
            existing_df = table.read().join(new_sessions, "sender", "left_semi")
            sessions = (
                _merge_spells(
                    new_sessions.union(
                        existing_df.select("sender", F.inline("spells"))
                    ),
                    threshold_days,
                )
                .groupBy("sender")
                .agg(
                    F.collect_list(F.struct(*new_sessions.columns[1:])).alias("spells")
                )
                .join(
                    existing_df.filter(F.col("batch_id") == batch_id),
                    "sender",
                    "left_anti",
                )
            )
            table.upsert(sessions.withColumn("batch_id", F.lit(batch_id)))

    transfers = get_dated_transfers(transactions).select("sender", "transaction_date")
    return start(
        transfers.writeStream.foreachBatch(upsert_sessions),
        warehouse,
        _get_table_name(threshold_days),
        trigger_interval,
    )


def _merge_spells(sessions: DataFrame, threshold_days: int) -> DataFrame:
    """Merge each sender's sessions that overlap or are at most `threshold_days` apart."""
    sender_window = Window.partitionBy("sender").orderBy("first_date", "last_date")
    previous_end_date = F.max("last_date").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "is_apart", F.datediff("first_date", previous_end_date) > threshold_days
        )
        .withColumn("spell", F.count_if("is_apart").over(sender_window))
        .groupBy("sender", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        .drop("spell")
    )


def _get_table_name(threshold_days: int) -> str:
    return f"sender_spells/{threshold_days}d"


def _table(warehouse: Warehouse, threshold_days: int) -> KeyedTable:
    return warehouse.keyed(_get_table_name(threshold_days), _COLUMNS, ["sender"])
