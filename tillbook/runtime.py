"""Helpers for jobs that run multiple Spark actions."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")

# Spark closes a batch only after it exceeds this size, so leave headroom to stay under 4 MiB.
ARROW_BATCH_BYTES = 4_000_000

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few MB, unless the session already configures a size.

    With large values, copies of a default-sized batch in the JVM and Python would use more memory
    than the processing itself. The setting is not restored, as Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, ARROW_BATCH_BYTES)


@contextmanager
def stage(name: str, rows: DataFrame) -> Iterator[None]:
    """Log a stage's status, duration and output schema."""
    start_time = time.monotonic()
    status = "FAILED"
    try:
        yield
        status = "OK"
    finally:
        elapsed = time.monotonic() - start_time
        log.info(
            "[%s] [%s] - %.2f s, %s", name, status, elapsed, rows.schema.simpleString()
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lost cache blocks are recomputed from their lineage.

    Once an action has populated the cache, Spark uses its actual size rather than an estimate
    to choose between broadcast and shuffle joins.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so a small one doesn't leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
