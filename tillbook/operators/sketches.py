"""Approximate aggregations using fixed-size sketches to avoid a full shuffle.

Each task builds sketches from its rows, and only the sketches are shuffled. They are merged in two
stages so that no single task has to merge all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import TRANSACTIONS
from tillbook.functions.dates import month_start
from tillbook.operators.lifecycle import get_dated_transfers
from tillbook.operators.validation import filter_valid_rows

MERGE_LANES = 128
# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of at most 0.0014 with 99% confidence.
KLL_SIZE = 2048
# With this many counters, counts are overestimated by at most 0.03% of the total row count.
TRACKED_ACCOUNTS = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _aggregate_sketches(
    df: DataFrame, group_col: str, sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Return ``row_count`` and ``sketch`` per group, applying `sketch_agg` and then `merge_agg`."""
    return (
        df.withColumn("lane", F.spark_partition_id() % MERGE_LANES)
        .groupBy(group_col, "lane")
        .agg(F.count("*").alias("row_count"), sketch_agg.alias("sketch"))
        .groupBy(group_col)
        .agg(F.sum("row_count").alias("row_count"), merge_agg.alias("sketch"))
    )


def sender_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transfer count and a HyperLogLog sketch of senders for each month."""
    return _aggregate_sketches(
        get_dated_transfers(transactions).withColumn(
            "month_start", month_start("transaction_date")
        ),
        "month_start",
        F.hll_sketch_agg("sender", HLL_PRECISION),
        F.hll_union_agg("sketch"),
    )


def active_senders(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and rolling three-month distinct senders from `sender_sketches` output."""
    is_current_month = F.col("months_later") == 0
    current_month_sketch = F.when(is_current_month, F.col("sketch"))
    return (
        sketches.withColumn("months_later", F.explode(F.lit([0, 1, 2])))
        .groupBy(F.add_months("month_start", "months_later").alias("month_start"))
        .agg(
            F.max(F.when(is_current_month, F.col("row_count"))).alias(
                "transaction_count"
            ),
            F.max(F.hll_sketch_estimate(current_month_sketch)).alias("active_senders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_senders_3m"),
        )
        .filter("transaction_count IS NOT NULL")
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile transaction amounts for each month."""
    transfers = filter_valid_rows(
        transactions, TRANSACTIONS, "transaction_amount", "transaction_date"
    )
    monthly_sketches = _aggregate_sketches(
        transfers.withColumn("month_start", month_start("transaction_date")),
        "month_start",
        F.kll_sketch_agg_bigint("transaction_amount", KLL_SIZE),
        F.kll_merge_agg_bigint("sketch", KLL_SIZE),
    )
    quantile_cols = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return monthly_sketches.select(
        "month_start", F.col("row_count").alias("transaction_count"), *quantile_cols
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float) -> DataFrame:
    """Find accounts that send or receive at least `min_share` of all transfers.

    The frequent-items sketch never undercounts, so there are no false negatives.
    """
    top_k = 2 * math.ceil(1 / min_share)
    max_items_tracked = max(TRACKED_ACCOUNTS, 25 * top_k)
    role_cols = [
        TRANSACTIONS[role].valid_value.alias(role) for role in ("sender", "receiver")
    ]
    role_sketches = _aggregate_sketches(
        transactions.select(*role_cols).unpivot([], None, "role", "account").dropna(),
        "role",
        F.expr(f"approx_top_k_accumulate(account, {max_items_tracked})"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    return (
        role_sketches.selectExpr(
            "role", "row_count", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") / F.col("row_count") >= min_share)
        .selectExpr(
            "role",
            "item AS customer_id",
            "count AS estimated_count",
            "row_count AS role_rows",
        )
    )
