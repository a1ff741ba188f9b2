"""Training sequence packing using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

from bisect import insort
from collections import deque
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_binary_array, bounds_from_counts, to_byte_array
from tillbook.llm.frames import sanitise_text, column_type_ddl
from tillbook.llm.tokenizing import Encoder

ID_BYTES = 4

# Approximate number of pieces packed together. Larger groups reduce padding but use more memory.
PIECES_PER_GROUP = 4096

_TARGET_FILL_RATIO = 0.99
_MIN_PROGRESS_RATIO = 0.05
_PIECE_ORDER = ("doc_id", "start", "ids", "doc_tokens")
_window_load = itemgetter(0)


class Span(NamedTuple):
    """A slice of `length` tokens from the piece at `position`, starting at offset `skipped`."""

    position: int
    skipped: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence with ``sequence_id``, ``ids`` and ``pieces``. ``ids`` holds the
    unpadded token ids as little-endian 32-bit integers. Each entry in ``pieces`` maps `length`
    tokens of `doc_id`, beginning at `start`, to `offset` in the sequence; `doc_tokens` is the
    document's total token count.

    Documents longer than `capacity` are split into full sequences and a remainder. Others are split
    only to fill a sequence whose padding ratio would exceed `max_padding`, so at most one sequence
    per group exceeds it. A `max_padding` of 1 disables these extra splits.

    `end_id` is appended to every document, so null or empty text yields just that token. All rows
    are packed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input gives an empty result. Pieces are grouped by hash and ties are broken by id, so the result
    is independent of partitioning and task retries, and a skewed source is spread over all groups.
    """
    docs = docs.select(
        F.col(id_column).alias("doc_id"), sanitise_text(text_column).alias("text")
    )
    # A byte yields at most about one token, which bounds the piece count without tokenising.
    (max_pieces,) = docs.agg(
        F.sum(1 + F.floor(F.octet_length("text") / capacity))
    ).first()
    num_groups = (max_pieces or 0) // PIECES_PER_GROUP + 1

    encoder = Encoder(tokenizer_file, end_id)
    id_type = encoder.id_type
    bytes_per_id = encoder.id_type.itemsize
    pieces = (
        encoder.encode(docs)
        .withColumn(
            "start", F.expr(f"explode(sequence(0L, n_tokens - 1, {capacity}L))")
        )
        .selectExpr(
            "doc_id",
            "start",
            f"least(n_tokens - start, {capacity}) AS length",
            "n_tokens AS doc_tokens",
            f"substring(ids, int(start * {bytes_per_id} + 1), {capacity * bytes_per_id}) AS ids",
        )
        .withColumn(
            "group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_groups))
        )
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, int(max_padding * capacity), id_type)

    piece_schema = f"doc_id {column_type_ddl(docs, 'doc_id')}, start long, length long, doc_tokens long, offset long"
    output_schema = (
        f"sequence_id long, ids binary, pieces array<struct<{piece_schema}>>"
    )
    return pieces.groupBy("group").applyInArrow(pack, output_schema)


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `sequences` to one row per piece, with its ``sequence_id`` and slice of ``ids``."""
    piece_ids_expr = (
        f"substring(ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES}))"
    )
    return sequences.select(F.inline("pieces"), "sequence_id", "ids").withColumn(
        "ids", F.expr(piece_ids_expr)
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack `lengths` into balanced windows and return the indices in each window.

    No length may exceed `capacity`. Starts from a lower bound on the window count. While any window
    overflows, the nearly full ones are finalised and the remaining pieces are rebalanced, with
    extra windows if too few were finalised in that round.
    """
    packed, remaining, extra_windows = [], range(len(lengths)), 0
    while remaining:
        remaining_lengths = [lengths[i] for i in remaining]
        # Two pieces longer than half the capacity cannot share a window.
        min_windows = max(
            -(-sum(remaining_lengths) // capacity),
            sum(2 * n > capacity for n in remaining_lengths),
        )
        windows = balance_windows(remaining_lengths, min_windows + extra_windows)
        min_load = (
            _TARGET_FILL_RATIO * capacity if _window_load(windows[-1]) > capacity else 0
        )
        accepted = [
            indices for load, indices in windows if min_load <= load <= capacity
        ]
        packed += [[remaining[i] for i in indices] for indices in accepted]
        remaining = [
            remaining[i]
            for i in sorted(set(range(len(remaining))).difference(*accepted))
        ]
        if len(accepted) < _MIN_PROGRESS_RATIO * len(windows):
            extra_windows += 1 + extra_windows // 3
    return packed


def balance_windows(lengths: Sequence[int], count: int) -> list[tuple[int, list[int]]]:
    """Return at most `count` balanced windows as ``(load, indices)``, in ascending order of load.

    Each length starts as its own partial partition. The two partitions with the largest imbalance
    are merged, pairing the heaviest window of one with the lightest of the other, until a single
    partition remains. Empty windows are not stored.
    """
    heap = [(-length, i, [(length, [i])]) for i, length in enumerate(lengths)]
    heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, windows), (_, _, other_windows) = heappop(heap), heappop(heap)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # The other partition's heaviest windows take the empty slots; the rest must be merged.
        num_merges = max(len(windows) + len(other_windows) - count, 0)
        pairs = zip(windows[:num_merges], reversed(other_windows[:num_merges]))
        merged = [(left[0] + right[0], left[1] + right[1]) for left, right in pairs]
        del windows[:num_merges]
        for window in merged + other_windows[num_merges:]:
            insort(windows, window, key=_window_load)
        min_load = _window_load(windows[0]) if len(windows) == count else 0
        heappush(heap, (min_load - _window_load(windows[-1]), tiebreaker, windows))
    return heap[0][2] if heap else []


def fill_window_gaps(
    windows: list[list[Span]], capacity: int, max_gap: int
) -> list[list[Span]]:
    """Redistribute spans so that at most one window has more than `max_gap` unused token slots.

    Among the underfilled windows, tokens move from the lightest to the heaviest. This needs at most
    one split per filled window, and handles cases that partitioning alone cannot, such as pieces
    that are all just over half the capacity.
    """

    def get_gap(window: list[Span]) -> int:
        return capacity - sum(span.length for span in window)

    packed = [window for window in windows if get_gap(window) <= max_gap]
    underfilled = deque(
        sorted(
            (list(window) for window in windows if get_gap(window) > max_gap),
            key=get_gap,
        )
    )
    while underfilled:
        packed.append(window := underfilled.popleft())
        gap = get_gap(window)
        while underfilled and gap > max_gap:
            position, offset, length = underfilled[-1].pop()
            num_moved = min(length, gap)
            window.append(Span(position, offset, num_moved))
            gap -= num_moved
            if num_moved < length:
                underfilled[-1].append(
                    Span(position, offset + num_moved, length - num_moved)
                )
            elif not underfilled[-1]:
                underfilled.pop()
    return packed


def _pack_group(
    pieces: pa.Table, capacity: int, max_gap: int, id_type: np.dtype
) -> pa.Table:
    pieces = pieces.sort_by([(name, "ascending") for name in _PIECE_ORDER])
    (pieces,) = pieces.combine_chunks().to_batches()
    spans = [
        Span(i, 0, length) for i, length in enumerate(pieces["length"].to_pylist())
    ]
    balanced = pack_windows([span.length for span in spans], capacity)
    windows = fill_window_gaps(
        [[spans[i] for i in window] for window in balanced], capacity, max_gap
    )

    positions, piece_offsets, lengths = np.array(
        [span for window in windows for span in window]
    ).T
    span_counts = np.array([len(window) for window in windows])
    window_bounds = bounds_from_counts(span_counts)
    span_bounds = bounds_from_counts(lengths)
    layout = pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(positions),
            "start": pieces["start"].to_numpy()[positions] + piece_offsets,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(positions),
            "offset": span_bounds[:-1]
            - np.repeat(span_bounds[window_bounds[:-1]], span_counts),
        }
    )
    source_ids = to_byte_array(pieces["ids"])[0].view(id_type)
    starts = bounds_from_counts(pieces["length"].to_numpy())[positions] + piece_offsets
    id_slices = [
        source_ids[start:stop] for start, stop in zip(starts, starts + lengths)
    ]
    ids = np.concatenate(id_slices, dtype=f"<u{ID_BYTES}")
    return pa.table(
        {
            "sequence_id": (pieces["group"][0].as_py() << 32) + np.arange(len(windows)),
            "ids": to_binary_array(ids, span_bounds[window_bounds]).cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(window_bounds, layout.to_struct_array()),
        }
    )
