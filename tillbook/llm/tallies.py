"""Count-by-key aggregation that shuffles compressed blocks, one per task and shard, not rows.

A corpus has about as many distinct n-grams as words. As rows they would be many times the size of
the corpus; sorted and split into byte planes within a block, each takes about four bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    hash_rows,
    narrow,
    reuse_freed_memory,
    run_starts,
    sort_hashes,
)
from tillbook.llm.hash_arrays import shard_slices

BLOCK_SCHEMA = "shard long, block binary"

# Number of new items a task buffers before aggregating them.
ITEMS_HELD = 1_000_000

# Shard id bits resolved per shuffle. More would make the blocks too small to be efficient.
BITS_PER_SHUFFLE = 10


class ItemCounts(NamedTuple):
    """Integer columns that identify items, and the corresponding count columns.

    All columns are unsigned and should use the narrowest dtype that fits: most counts fit in a
    byte, and memory traffic dominates the cost.
    """

    items: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    @property
    def size(self) -> int:
        """The number of items."""
        return len(self.items[0])


def merge_counts(partial_counts: list[ItemCounts]) -> tuple[np.ndarray, ItemCounts]:
    """Sum counts by item, returning the sorted hash keys and the matching aggregated counts."""
    reuse_freed_memory()
    items, counts = (
        list(map(np.concatenate, zip(*columns))) for columns in zip(*partial_counts)
    )
    keys, order = sort_hashes(hash_rows(items))
    starts = run_starts(keys)
    dup_predecessors = np.flatnonzero(keys[1:] == keys[:-1])
    first_indices = order.take(starts)
    dup_indices = order[1:].take(dup_predecessors)
    dup_groups = dup_predecessors - np.arange(len(dup_indices))

    def sum_by_key(column: np.ndarray) -> np.ndarray:
        sums = column.take(first_indices).astype(np.min_scalar_type(column.sum()))
        np.add.at(sums, dup_groups, column.take(dup_indices).astype(sums.dtype))
        return narrow(sums)

    distinct_items = [column.take(first_indices) for column in items]
    return keys.take(starts), ItemCounts(distinct_items, list(map(sum_by_key, counts)))


def to_blocks(
    partial_counts: Iterable[ItemCounts], shard_bits: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts in bounded memory and encode blocks for 2 ** `shard_bits` shards.

    Items are hash-partitioned on all their columns, and frequent items are combined map-side, so
    shards stay about the same size however skewed the corpus is.
    """
    return _partition_into_blocks(partial_counts, min(shard_bits, BITS_PER_SHUFFLE))


def map_shards(
    blocks: DataFrame,
    shard_bits: int,
    shape: tuple[int, int],
    process_shard: Callable[[int, np.ndarray, ItemCounts], Iterable[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Apply `process_shard` to every shard's id, hash keys and aggregated counts.

    `shape` is the number of item columns and of count columns. `columns` is the output schema.
    """

    def aggregate_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffer = [ItemCounts(*(np.empty((width, 0), np.uint8) for width in shape))]
        n_unmerged = 0
        for item_counts in _iter_block_counts(batches, shape):
            buffer.append(item_counts)
            if (n_unmerged := n_unmerged + item_counts.size) >= max(
                2 * ITEMS_HELD, buffer[0].size
            ):
                buffer, n_unmerged = [merge_counts(buffer)[1]], 0
        keys, item_counts = merge_counts(buffer)
        buffer.clear()
        yield from process_shard(key[0].as_py(), keys, item_counts)

    for prefix_bits in range(BITS_PER_SHUFFLE, shard_bits, BITS_PER_SHUFFLE):
        blocks = _split_shards(blocks, shape, prefix_bits, shard_bits)
    all_shards = blocks.sparkSession.range(2**shard_bits).select("id", F.lit(None))
    return (
        blocks.union(all_shards).groupBy("shard").applyInArrow(aggregate_shard, columns)
    )


def sum_shards(blocks: DataFrame, shard_bits: int, shape: tuple[int, int]) -> DataFrame:
    """Aggregate each non-empty shard into a single ``block``.

    ``items`` is the number of distinct items, and ``total`` is the sum of the first count column.
    """

    def encode_shard(
        _: int, keys: np.ndarray, merged: ItemCounts
    ) -> Iterator[pa.RecordBatch]:
        if merged.size:
            block = _encode_blocks(keys, merged, shard_bits)["block"]
            total = int(merged.counts[0].sum())
            yield pa.record_batch(
                {"block": block, "items": [merged.size], "total": [total]}
            )

    return map_shards(
        blocks, shard_bits, shape, encode_shard, "block binary, items long, total long"
    )


def reshard_blocks(
    blocks: DataFrame, shard_bits: int, shape: tuple[int, int]
) -> DataFrame:
    """Re-encode the same counts as blocks for a different number of shards."""

    def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_blocks(_iter_block_counts(batches, shape), shard_bits)

    return blocks.select("block").mapInArrow(reshard, BLOCK_SCHEMA)


def _split_shards(
    blocks: DataFrame, shape: tuple[int, int], prefix_bits: int, shard_bits: int
) -> DataFrame:
    """Split blocks partitioned by the first `prefix_bits` of the shard id on the next bits."""

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_into_blocks(
            _iter_block_counts(batches, shape),
            min(shard_bits, prefix_bits + BITS_PER_SHUFFLE),
        )

    salt = F.pmod(F.xxhash64("block"), F.lit(2 ** (shard_bits - prefix_bits)))
    return (
        blocks.withColumn("share", salt)
        .groupBy("shard", "share")
        .applyInArrow(split_blocks, BLOCK_SCHEMA)
    )


def _partition_into_blocks(
    partial_counts: Iterable[ItemCounts], shard_bits: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_items = [], 0
    for item_counts in partial_counts:
        buffer.append(item_counts)
        if (n_items := n_items + item_counts.size) >= ITEMS_HELD:
            yield _encode_blocks(*merge_counts(buffer), shard_bits)
            buffer, n_items = [], 0
    if buffer:
        yield _encode_blocks(*merge_counts(buffer), shard_bits)


def _iter_block_counts(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> Iterator[ItemCounts]:
    for batch in batches:
        for block in batch["block"].drop_null():
            yield _unpack(block.as_buffer(), *shape)


def _encode_blocks(
    keys: np.ndarray, item_counts: ItemCounts, shard_bits: int
) -> pa.RecordBatch:
    """Encode one block per shard: each column's byte width, then the compressed byte planes.

    Each block is sorted by its first column, which is delta-encoded.
    """
    runs = dict(shard_slices(keys, shard_bits))
    order = _argsort_by_shard(keys, item_counts.items[0], shard_bits)
    first, *others = (
        column.take(order) for column in (*item_counts.items, *item_counts.counts)
    )
    deltas = np.diff(first, prepend=first[:1])
    starts = [run.start for run in runs.values()]
    deltas[starts] = first[starts]

    planes_by_column = [_split_byte_planes(column) for column in (deltas, *others)]
    widths = bytes(map(len, planes_by_column))
    planes = [plane for column_planes in planes_by_column for plane in column_planes]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        widths + _pack([plane[run] for plane in planes], compressor)
        for run in runs.values()
    ]
    return pa.record_batch(
        {
            "shard": pa.array(list(runs), pa.int64()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _argsort_by_shard(
    keys: np.ndarray, column: np.ndarray, shard_bits: int
) -> np.ndarray:
    """Return the indices that sort by shard, then by `column`. Only 64-bit values can lose sort
    key bits to the shard prefix, and their deltas decode correctly in any order."""
    sort_keys = column.astype(np.uint64)
    sort_keys <<= np.uint64(64 - int(column.max(initial=0)).bit_length())
    sort_keys >>= np.uint64(shard_bits)
    sort_keys |= keys & np.uint64(2**64 - 2 ** (64 - shard_bits))
    return sort_hashes(sort_keys)[1]


def _split_byte_planes(column: np.ndarray) -> list[np.ndarray]:
    bits = int(column.max(initial=1)).bit_length()
    return [(column >> shift).astype(np.uint8) for shift in range(0, bits, 8)]


def _pack(planes: list[np.ndarray], compressor: zstandard.ZstdCompressor) -> bytes:
    stream = compressor.compressobj(sum(map(len, planes)))
    parts = []
    for plane in planes:
        parts.append(stream.compress(plane))
        # Flush so that each plane is entropy-coded separately.
        parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _unpack(block: pa.Buffer, n_item_columns: int, n_count_columns: int) -> ItemCounts:
    widths = block[: n_item_columns + n_count_columns].to_pybytes()
    data = zstandard.decompress(block[len(widths) :])
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), -1))
    columns = []
    for width in widths:
        *low_planes, high_plane = islice(planes, width)
        column = high_plane.astype(np.min_scalar_type(256**width - 1))
        for plane in reversed(low_planes):
            column <<= 8
            column |= plane
        columns.append(column)
    columns[0] = narrow(np.cumsum(columns[0], dtype=np.uint64))
    return ItemCounts(columns[:n_item_columns], columns[n_item_columns:])
