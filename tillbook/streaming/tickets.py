"""Streaming deduplication of support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.datasets import TICKETS
from tillbook.operators.tickets import TICKET_KEY
from tillbook.operators.validation import filter_valid_rows
from tillbook.storage.partitioned import PartitionedTable
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.queries import start

_TABLE_NAME = "unique_tickets"


def unique_tickets(warehouse: Warehouse) -> PartitionedTable:
    """Return the output table of `start_unique_tickets`, partitioned by batch."""
    lineage_columns = {"file_id": "bigint", "row_no": "bigint", "batch_id": "bigint"}
    columns = {**TICKETS.columns, "complaint_date": "date", **lineage_columns}
    return warehouse.partitioned(_TABLE_NAME, columns, ["batch_id"])


def start_unique_tickets(
    tickets: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that appends each valid ticket once, however late its duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a ticket to one task. An aggregation combines
    them before the shuffle instead. A ticket is new if all its rows have the same batch timestamp.
    """
    new_tickets = (
        filter_valid_rows(tickets, TICKETS)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*TICKET_KEY)
        .agg(
            F.min(F.struct("file_id", "row_no")).alias("copy"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select(*TICKET_KEY, "copy.*")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.publish(_TABLE_NAME, batch_df, batch_id=batch_id)

    writer = new_tickets.writeStream.outputMode("update").foreachBatch(write_batch)
    return start(
        writer,
        warehouse,
        _TABLE_NAME,
        trigger_interval,
        state_partitions,
        growing_state=True,
    )
