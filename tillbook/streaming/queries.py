"""Helpers for starting streaming queries that resume from a checkpoint."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.storage.keyed import KeyedTable
from tillbook.storage.warehouse import Warehouse

# Each state partition writes files in every batch, and these queries store at most one row per
# customer or day. The checkpoint fixes the partition count on the first run.
STATE_PARTITIONS = 8

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None,
    state_partitions: int | None = None,
    growing_state: bool = False,
) -> StreamingQuery:
    """Start a query that is checkpointed under `checkpoint_name` in the warehouse.

    With a `trigger_interval` such as ``"1 minute"`` it runs until stopped. Otherwise it processes
    the available data and exits, which suits scheduled jobs; the next run reads only new data.

    `state_partitions` defaults to the session's shuffle partition count. With `growing_state`,
    state is stored in RocksDB so it can exceed the heap, unless the session sets another provider.
    """
    spark, settings = warehouse.spark, {}
    if state_partitions:
        settings[_SHUFFLE_PARTITIONS_CONF] = str(state_partitions)
    if growing_state:
        settings[_STATE_STORE_PROVIDER_CONF] = spark.conf.get(
            _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint = warehouse.path("_checkpoints", checkpoint_name)
    with _applied(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def create_upsert_writer(
    aggregated_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Return a writer that upserts an aggregation's updated rows. Batch replays are idempotent."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


@contextmanager
def _applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session. A query copies the session config on start."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
