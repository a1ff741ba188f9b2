"""Retries failed writes and isolates persistent failures by bisecting the batch."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

log = logging.getLogger(__name__)

Part = TypeVar("Part", bound=Hashable)

WRITE_ERRORS = (Py4JJavaError, PySparkException, OSError)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts for a full write and the initial delay for exponential backoff."""

    attempts: int = 3
    pause_seconds: float = 1.0

    def pause_after(self, attempt: int) -> None:
        """Sleep for the backoff delay that follows the given attempt."""
        time.sleep(self.pause_seconds * 2 ** (attempt - 1))


class WriteOutcome(NamedTuple):
    """The number of write attempts for a part, and the error if the last attempt failed."""

    attempts: int
    error: str | None


def write_whole(write: Callable[[], None], what: str, policy: RetryPolicy) -> None:
    """Call `write` with retries, raising if the last attempt fails. `write` must be idempotent."""
    for attempt in range(1, policy.attempts):
        if _try_write(write, f"attempt {attempt}, {what}") is None:
            return
        policy.pause_after(attempt)
    write()


def write_parts(
    write: Callable[[Sequence[Part]], None], parts: Sequence[Part], policy: RetryPolicy
) -> dict[Part, WriteOutcome]:
    """Write as many parts as possible and return each part's outcome. `write` must be idempotent.

    All parts are first written as one batch. Once retries are exhausted, failed batches are
    bisected, which isolates a few bad parts in a logarithmic number of writes. If every batch
    fails, an empty write checks for a storage outage, in which case bisection stops.
    """
    outcomes: dict[Part, WriteOutcome] = {}
    batches = [parts] if parts else []
    health_check = partial(write_whole, partial(write, []), "no parts", policy)
    for attempt in count(1):
        failed = []
        for batch in batches:
            error = _try_write(
                partial(write, batch), f"attempt {attempt}, {len(batch)} parts"
            )
            outcomes |= dict.fromkeys(batch, WriteOutcome(attempt, error))
            failed += [batch] if error else []
        if failed and attempt < policy.attempts:
            policy.pause_after(attempt)
            continue
        halves = [
            half for batch in failed if len(batch) > 1 for half in _split_in_half(batch)
        ]
        if (
            not halves
            or failed == batches
            and _try_write(health_check, "the storage is down")
        ):
            return outcomes
        batches = halves


def summary(error: BaseException) -> str:
    """Return the error type and message without JVM stack frames."""
    lines = [line for line in str(error).splitlines() if not line.startswith("\t")]
    return f"{type(error).__name__}: {' '.join(lines)}"


def _try_write(write: Callable[[], None], what: str) -> str | None:
    try:
        write()
    except WRITE_ERRORS as error:
        log.warning("[write] [FAILED] - %s: %s", what, summary(error))
        return summary(error)
    return None


def _split_in_half(parts: Sequence[Part]) -> tuple[Sequence[Part], Sequence[Part]]:
    return parts[: len(parts) // 2], parts[len(parts) // 2 :]
