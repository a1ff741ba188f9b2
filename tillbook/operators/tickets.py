"""Support ticket metrics by complaint category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.datasets import TICKETS
from tillbook.operators.validation import filter_valid_rows

# Ticket numbers restart in every file, so the deduplication key must include all fields.
TICKET_KEY = TICKETS.field_names


def summary(tickets: DataFrame, repeat_days: int) -> DataFrame:
    """Summarise volume, severity, age at first delivery and repeat complaints by category.

    A ticket is a repeat if the customer had one in the same category 1 to `repeat_days` days
    earlier. Tickets are pre-aggregated by customer, day and age, so window partition size is
    bounded by the date range rather than by a customer's ticket count.
    """
    ticket_counts = (
        filter_valid_rows(tickets, TICKETS)
        .groupBy(*TICKET_KEY)
        .agg(F.datediff(F.min("drop_date"), "complaint_date").alias("age"))
        .groupBy("complaint_category", "customer_id", "complaint_date", "age")
        .agg(F.count("*").alias("tickets"), F.sum("severity").alias("severity"))
    )
    window = Window.partitionBy("complaint_category", "customer_id").orderBy("day")
    flagged = ticket_counts.withColumn(
        "day", F.unix_date("complaint_date")
    ).withColumns(
        {
            "is_first": F.row_number().over(window) == 1,
            "is_repeat": F.count("*").over(window.rangeBetween(-repeat_days, -1)) > 0,
        }
    )
    return flagged.groupBy("complaint_category").agg(
        F.sum("tickets").alias("tickets"),
        F.count_if("is_first").alias("customers"),
        (F.sum("severity") / F.sum("tickets")).alias("mean_severity"),
        F.percentile("age", 0.5, F.col("tickets")).alias("median_age"),
        F.sum(F.expr("if(is_repeat, tickets, 0)")).alias("repeat_tickets"),
    )
