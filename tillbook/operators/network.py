"""Graph analytics with customers as nodes and transfers as edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import TRANSACTIONS
from tillbook.operators import graph
from tillbook.operators.validation import filter_valid_rows
from tillbook.storage.scratch import materialize

_ID_PREFIX = "CUST"


def _to_node_id(customer_id_col: str) -> Column:
    """Convert a valid customer id to an integer, which sorts the same and is a cheaper join key."""
    return F.substr(customer_id_col, F.lit(len(_ID_PREFIX) + 1)).try_cast("int")


def _to_customer_id(node_col: str) -> Column:
    return F.concat(F.lit(_ID_PREFIX), F.lpad(F.col(node_col).cast("string"), 6, "0"))


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Build one edge per transfer between two different valid customer ids."""
    return (
        filter_valid_rows(transactions, TRANSACTIONS, "sender", "receiver")
        .filter("sender != receiver")
        .select(
            _to_node_id("sender").alias("src"), _to_node_id("receiver").alias("dst")
        )
    )


def groups(transactions: DataFrame) -> DataFrame:
    """Find the transfer graph's connected components, each labelled by its smallest customer id."""
    labels = graph.connected_components(build_transfer_edges(transactions))
    component_sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    # Materialize the sizes so Spark can split the skewed join key (the giant component) or avoid
    # the shuffle altogether.
    return labels.join(materialize(component_sizes), "label").select(
        _to_customer_id("node").alias("customer_id"),
        _to_customer_id("label").alias("group_id"),
        "group_size",
    )


def compute_centrality(
    transactions: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each customer's PageRank, weighting edges by transfer count. Scores sum to 1."""
    scores = graph.page_rank(build_transfer_edges(transactions), iterations, damping)
    return scores.select(_to_customer_id("node").alias("customer_id"), "score")


def distance_to_churn(churn_flags: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the hop count from each customer in `churn_flags` to the nearest churned customer.

    Two customers are adjacent only if each has sent a transfer to the other.
    """
    customers = materialize(
        churn_flags.select(_to_node_id("customer_id").alias("node"), "churned")
    )
    mutual_edges = (
        build_transfer_edges(transactions)
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(F.expr("min(src) < max(src) AS mutual"))
        .filter("mutual")
        .join(customers.selectExpr("node AS low"), "low", "left_semi")
        .join(customers.selectExpr("node AS high"), "high", "left_semi")
        .selectExpr("stack(2, low, high, high, low) AS (src, dst)")
    )
    nearest_churned = graph.find_nearest_sources(
        mutual_edges, customers.filter("churned = 1")
    )
    return customers.join(nearest_churned, "node", "left").select(
        _to_customer_id("node").alias("customer_id"),
        "hops",
        _to_customer_id("source").alias("nearest_churned"),
    )
