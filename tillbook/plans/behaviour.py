"""Customer behaviour reports: trends, complaints, approximate metrics and the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.datasets import TICKETS, TRANSACTIONS
from tillbook.operators import lifecycle, network, sketches, tickets
from tillbook.sources.tables import read
from tillbook.storage.warehouse import Warehouse


def behaviour_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trends in transfers, amounts and active senders."""
    return lifecycle.monthly_trend(read(spark, data_dir, TRANSACTIONS))


def ticket_summary(
    spark: SparkSession, data_dir: str, repeat_days: int = 30
) -> DataFrame:
    """Summarise support tickets by category, including repeat complaint counts."""
    return tickets.summary(read(spark, data_dir, TICKETS), repeat_days)


def approx_active_senders(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Estimate monthly and rolling three-month active sender counts.

    The monthly sketches are stored in ``sender_sketches``, so any range of months can be
    estimated without rescanning the transactions.
    """
    monthly_sketches = sketches.sender_sketches(read(spark, data_dir, TRANSACTIONS))
    stored_sketches = Warehouse.at(spark, warehouse_root).publish(
        "sender_sketches", monthly_sketches
    )
    return sketches.active_senders(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of transfer amounts without sorting."""
    return sketches.estimate_amount_quantiles(read(spark, data_dir, TRANSACTIONS))


def approx_busiest_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find high-volume senders and receivers, such as payroll and merchant accounts."""
    return sketches.find_heavy_hitters(read(spark, data_dir, TRANSACTIONS), min_share)


def transfer_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the transfer graph to identify isolated customer groups."""
    return network.groups(read(spark, data_dir, TRANSACTIONS))


def transfer_network_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each customer's centrality in the transfer graph to show whose churn matters most."""
    return network.compute_centrality(
        read(spark, data_dir, TRANSACTIONS), iterations, damping
    )
