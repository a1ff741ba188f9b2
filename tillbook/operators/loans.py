"""Loan portfolio summary metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import LOANS
from tillbook.operators.enrichment import enrich
from tillbook.operators.validation import filter_valid_rows


def summarise_portfolio(loans: DataFrame) -> DataFrame:
    """Aggregate valid loans by type and quarter, with a subtotal per type and a grand total."""
    # Pre-aggregate by borrower so the rollup doesn't expand every loan into three rows.
    borrower_stats = (
        enrich(filter_valid_rows(loans, LOANS), LOANS)
        .withColumn("quarter_start", F.trunc("utilization_date", "quarter"))
        .groupBy("loan_type", "quarter_start", "customer_id")
        .agg(
            F.count("*").alias("loans"),
            F.sum("amount_utilized").alias("amount"),
            F.sum("total_cost").alias("total_cost"),
            F.max("age").alias("max_age"),
        )
    )
    return borrower_stats.rollup("loan_type", "quarter_start").agg(
        F.sum("loans").alias("loans"),
        F.count_distinct("customer_id").alias("borrowers"),
        F.sum("amount").alias("amount"),
        F.sum("total_cost").alias("total_cost"),
        F.max("max_age").alias("max_age"),
    )
