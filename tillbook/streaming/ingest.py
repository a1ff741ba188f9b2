"""Streaming ingestion: process existing files first, then new files as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.etl.ingest import Ingest
from tillbook.sources.landing import LandingFolder, LandingTable
from tillbook.streaming.queries import start


def ingest_from_table(
    landing: LandingTable,
    ingest: Ingest,
    trigger_interval: str | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    """Ingest files from a landing table until caught up, or until stopped with `trigger_interval`.

    The stream contains only paths and timestamps. An interrupted batch is replayed on restart,
    which is safe because `Ingest.run` is idempotent. Files that failed to write are retried at
    startup and before each batch, so they don't block the stream.
    """

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        ingest.finish_unsaved(landing)
        ingest.run(landing, batch_df)
        after_batch()

    ingest.finish_unsaved(landing)
    if ingest.status.entries.exists():
        after_batch()
    writer = landing.arrivals().writeStream.foreachBatch(ingest_batch)
    start(writer, ingest.warehouse, "ingest", trigger_interval).awaitTermination()


def ingest_from_folder(
    landing: LandingFolder,
    ingest: Ingest,
    trigger_interval: str | None = None,
    after_batch: Callable[[], None] = lambda: None,
) -> None:
    """Ingest the files under a landing folder once, or poll at `trigger_interval` until stopped.

    Each batch compares the full listing with the status flags, the only record of progress. It also
    picks up files that have since stopped changing, had their flags cleared or failed to write.
    """

    def ingest_batch(*_) -> None:
        ingest.run(landing)
        after_batch()

    if trigger_interval is None:
        ingest_batch()
        return
    rate_stream = landing.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    writer = rate_stream.writeStream.foreachBatch(ingest_batch)
    start(
        writer, ingest.warehouse, "ingest_folder", trigger_interval
    ).awaitTermination()
