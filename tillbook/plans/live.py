"""Streaming jobs that incrementally update warehouse tables from the source tables.

If the trigger interval `every` is set (e.g. ``"1 minute"``), a job runs until stopped. Otherwise it
processes the available data and returns its table. In both modes, progress and state are stored in
the warehouse, and the next run resumes from there. Late-arriving rows are never dropped.

The number of `state_partitions` is fixed on the first run; set it higher for large data volumes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.datasets import BILLS, PROFILES, REPORTING_DAY, TICKETS, TRANSACTIONS
from tillbook.models import recency
from tillbook.models.classifier import Classifier
from tillbook.operators.churn import THRESHOLD_DAYS, ChurnRule
from tillbook.sources.tables import read, read_stream
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming import activity, disputes, spells, tickets, totals
from tillbook.streaming.queries import STATE_PARTITIONS


def stream_churn_flags(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Keep every sender's last activity and churn flag up to date."""
    warehouse = Warehouse.at(spark, warehouse_root)
    rule = ChurnRule(as_of, threshold_days)
    transactions = read_stream(spark, data_dir, TRANSACTIONS)
    query = activity.start_churn_flags(
        transactions, warehouse, rule, every, state_partitions
    )
    query.awaitTermination()
    return activity.sender_flags(warehouse, rule).read()


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Sessionize each sender's activity, splitting on gaps longer than the churn threshold."""
    warehouse = Warehouse.at(spark, warehouse_root)
    transactions = read_stream(spark, data_dir, TRANSACTIONS)
    spells.start_spells(
        transactions, warehouse, threshold_days, every
    ).awaitTermination()
    return spells.read_activity_spells(warehouse, threshold_days)


def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    as_of: date = REPORTING_DAY,
    threshold_days: int = THRESHOLD_DAYS,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Update each active sender's churn probability as their transactions arrive.

    The first run trains and saves the model. Later runs reuse it, so scores stay comparable.
    """
    warehouse = Warehouse.at(spark, warehouse_root)
    rule = ChurnRule(as_of, threshold_days)
    model_name = recency.get_model_name(rule)
    if not Classifier.is_saved(warehouse, model_name):
        recency.train(read(spark, data_dir, TRANSACTIONS), rule).save(
            warehouse, model_name
        )
    transactions = read_stream(spark, data_dir, TRANSACTIONS)
    query = activity.start_scoring(
        transactions, warehouse, rule, every, state_partitions
    )
    query.awaitTermination()
    return activity.churn_scores(warehouse, rule).read()


def stream_daily_transfer_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain transfer totals by transaction date, updating them as late rows arrive."""
    warehouse = Warehouse.at(spark, warehouse_root)
    transactions = read_stream(spark, data_dir, TRANSACTIONS)
    query = totals.start_daily_totals(transactions, warehouse, every, state_partitions)
    query.awaitTermination()
    return totals.get_daily_totals_table(warehouse).read()


def stream_fines_by_city(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Enrich bills with the customer's city and maintain monthly fines and debt per city."""
    warehouse = Warehouse.at(spark, warehouse_root)
    bills = read_stream(spark, data_dir, BILLS)
    profiles = read(spark, data_dir, PROFILES)
    query = totals.start_city_fines(bills, profiles, warehouse, every, state_partitions)
    query.awaitTermination()
    return totals.get_city_fines_table(warehouse).read()


def stream_unique_tickets(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate the support ticket stream so that re-sent tickets are not handled twice."""
    warehouse = Warehouse.at(spark, warehouse_root)
    ticket_stream = read_stream(spark, data_dir, TICKETS)
    query = tickets.start_unique_tickets(
        ticket_stream, warehouse, every, state_partitions
    )
    query.awaitTermination()
    return tickets.unique_tickets(warehouse).read().drop("batch_id")


def stream_disputed_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    every: str | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Join each unauthorized transaction complaint to the customer's recent transfers."""
    warehouse = Warehouse.at(spark, warehouse_root)
    input_streams = [
        read_stream(spark, data_dir, dataset) for dataset in (TICKETS, TRANSACTIONS)
    ]
    disputes.start_disputes(
        *input_streams, warehouse, window_days, every
    ).awaitTermination()
    return disputes.disputed_transfers(warehouse).read().drop("batch_id")
