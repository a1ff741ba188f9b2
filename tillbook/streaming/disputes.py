"""Match unauthorized transaction complaints with the customer's recent transfers.

Either side may arrive first, with unbounded delay, so rows can never be evicted. A Spark
stream-stream join would keep all of the bank's transactions in its state store. Instead, each batch
is joined with a narrow Parquet table of previously seen rows. This has no size limit and lets Spark
broadcast the small set of complaints or split a skewed account's partition.

The history table is partitioned by day bucket (`block`) and sorted by customer, so a batch reads
only the buckets that can contain matches. Each bucket is subpartitioned by `era`, a fixed-size
range of batches that is compacted once, after its last batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.datasets import TICKETS, TRANSACTIONS
from tillbook.operators.validation import filter_valid_rows
from tillbook.runtime import run_concurrently
from tillbook.storage.compaction import compact
from tillbook.storage.partitioned import PartitionedTable
from tillbook.storage.scratch import ScratchSpace
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.queries import start

DISPUTE_CATEGORY = "Unauthorized Transaction"

BATCHES_PER_ERA = 32

# Push a customer filter down to Parquet when a batch has at most this many distinct customers.
MAX_NAMED_CUSTOMERS = 200

_PAIRS_TABLE = "disputed_transfers"
_CANDIDATES_TABLE = "dispute_candidates"
_CANDIDATE_COLUMNS = {
    "file_id": "bigint",
    "row_no": "bigint",
    "customer_id": "string",
    "day": "int",
    "transaction_amount": "bigint",
    "batch_id": "bigint",
    "block": "int",
    "era": "bigint",
}


def disputed_transfers(warehouse: Warehouse) -> PartitionedTable:
    """Return the output table of `start_disputes`, partitioned by batch."""
    columns = {
        "ticket_file_id": "bigint",
        "ticket_row_no": "bigint",
        "transaction_file_id": "bigint",
        "transaction_row_no": "bigint",
        "customer_id": "string",
        "transaction_amount": "bigint",
        "days_before": "int",
        "batch_id": "bigint",
    }
    return warehouse.partitioned(_PAIRS_TABLE, columns, ["batch_id"])


def start_disputes(
    tickets: DataFrame,
    transactions: DataFrame,
    warehouse: Warehouse,
    window_days: int,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that joins each dispute to the customer's transfers up to `window_days` earlier.

    A pair is written by the batch in which its second row arrives. Replays are idempotent: a batch
    overwrites its own pairs and appends only the rows missing from the history.
    """
    complaints = (
        filter_valid_rows(tickets, TICKETS)
        .filter(F.col("complaint_category") == DISPUTE_CATEGORY)
        .selectExpr(
            "'ticket' side", "file_id", "row_no", "customer_id", "complaint_date AS day"
        )
    )
    transfers = (
        filter_valid_rows(transactions, TRANSACTIONS)
        .withColumnsRenamed({"sender": "customer_id", "transaction_date": "day"})
        .selectExpr("'transfer' side", *complaints.columns[1:], "transaction_amount")
    )
    candidates = complaints.unionByName(transfers, allowMissingColumns=True)
    candidates = candidates.withColumn("day", F.unix_date("day"))
    candidates = candidates.withColumn(
        "block", _get_day_bucket(F.col("day"), window_days)
    )
    ticket_history, transfer_history = (
        _CandidateHistory(warehouse, f"{_CANDIDATES_TABLE}/{window_days}d/{side}")
        for side in ("tickets", "transfers")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(warehouse.spark, "disputes") as scratch:
            batch_df = scratch.keep(
                batch_df.withColumn("batch_id", F.lit(batch_id)), "side"
            )
            new_tickets = scratch.keep(batch_df.filter("side = 'ticket'"))
            new_transfers = batch_df.filter("side = 'transfer'")
            old_transfers = transfer_history.before(
                batch_id, near=new_tickets, other_block=-1
            )
            old_tickets = ticket_history.before(
                batch_id, near=new_transfers, other_block=+1
            )
            candidate_transfers = old_transfers.unionByName(
                new_transfers, allowMissingColumns=True
            )
            pairs = _join_tickets_to_transfers(
                new_tickets, candidate_transfers, window_days
            ).union(_join_tickets_to_transfers(old_tickets, new_transfers, window_days))
            writes = [
                partial(warehouse.publish, _PAIRS_TABLE, pairs, batch_id=batch_id),
                partial(ticket_history.add, new_tickets, batch_id),
                partial(transfer_history.add, new_transfers, batch_id),
            ]
            run_concurrently(warehouse.spark, writes)
        for history in (ticket_history, transfer_history):
            history.close_era(batch_id)

    return start(
        candidates.writeStream.foreachBatch(process_batch),
        warehouse,
        _PAIRS_TABLE,
        trigger_interval,
    )


class _CandidateHistory:
    """Rows persisted by earlier batches for one side of the join."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._table = PartitionedTable(
            warehouse.spark,
            warehouse.path(name),
            _CANDIDATE_COLUMNS,
            ["block", "era"],
            ["customer_id"],
        )

    def before(self, batch_id: int, near: DataFrame, other_block: int) -> DataFrame:
        """Return rows from earlier batches that may match `near`.

        Only the day buckets in `near` and their neighbors at offset `other_block` are read.
        """
        self._table.finish_rewrites()
        if not self._table.exists():
            return self._table.read()
        # Safe to collect: the number of buckets is bounded by the date range, not the row count.
        (buckets,) = near.agg(F.collect_set("block")).first()
        partitions = {
            str(bucket + offset) for bucket in buckets for offset in (0, other_block)
        }
        history_df = self._table.read_partitions(partitions).filter(
            F.col("batch_id") < batch_id
        )
        customers = near.select("customer_id").distinct().take(MAX_NAMED_CUSTOMERS + 1)
        if len(customers) > MAX_NAMED_CUSTOMERS:
            return history_df
        return history_df.filter(
            F.col("customer_id").isin([customer_id for (customer_id,) in customers])
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, skipping any already written by an interrupted attempt."""
        era = batch_id // BATCHES_PER_ERA
        if self._table.exists():
            (buckets,) = df.agg(F.collect_set(F.col("block").cast("string"))).first()
            existing_df = self._table.read_partitions(buckets)
            existing_df = existing_df.filter(f"era = {era} AND batch_id = {batch_id}")
            df = df.join(existing_df, ["file_id", "row_no"], "left_anti")
        self._table.append(df.withColumn("era", F.lit(era)))

    def close_era(self, batch_id: int) -> None:
        """Compact the current era's partitions if this is its last batch."""
        era, batch_offset = divmod(batch_id, BATCHES_PER_ERA)
        if batch_offset == BATCHES_PER_ERA - 1:
            compact(self._table, F.col("era") == era)


def _get_day_bucket(day: Column, window_days: int) -> Column:
    return F.floor(day / (window_days + 1)).cast("int")


def _join_tickets_to_transfers(
    tickets: DataFrame, transfers: DataFrame, window_days: int
) -> DataFrame:
    """Run the range join as an equi-join on day buckets. A window spans at most two buckets."""
    buckets = F.sequence(
        _get_day_bucket(F.col("day") - window_days, window_days), "block"
    )
    return (
        tickets.withColumn("block", F.explode(buckets))
        .alias("ticket")
        .join(transfers.alias("transfer"), ["customer_id", "block"])
        .selectExpr(
            "ticket.file_id AS ticket_file_id",
            "ticket.row_no AS ticket_row_no",
            "transfer.file_id AS transaction_file_id",
            "transfer.row_no AS transaction_row_no",
            "customer_id",
            "transfer.transaction_amount",
            "ticket.day - transfer.day AS days_before",
        )
        .filter(F.col("days_before").between(0, window_days))
    )
