"""Flat array representations of texts and words for vectorised NumPy processing within a task.

A ragged array of lists is stored as a flat array of values plus *offsets*, so that list i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Masks for the first 0 to 8 bytes of a little-endian integer.
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Sized so that a chunk of hashes stays in the CPU cache between hashing steps.
_HASH_CHUNK_SIZE = 2**14


class EncodedParts(NamedTuple):
    """Dictionary-encoded parts, such as words or lines, of a batch of texts."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of parts in each text."""
        return np.diff(self.bounds)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct part, deterministic across tasks."""
        return _hash_each(self.distinct)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each part."""
        return self.distinct_hashes()[self.codes]

    def spread(self, lookup: pa.Array) -> np.ndarray:
        """Map each part to its value in `lookup`, which has one entry per distinct part."""
        return lookup.to_numpy(zero_copy_only=False)[self.codes]

    def of_texts(self, mask: np.ndarray) -> EncodedParts:
        """Return the parts of the texts selected by the boolean `mask`."""
        codes = self.codes[np.repeat(mask, self.counts)]
        return EncodedParts(codes, self.distinct, bounds_from_counts(self.counts[mask]))


def split_words(texts: pa.Array) -> EncodedParts:
    """Split texts into words on ASCII whitespace."""
    return _encode_parts(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> EncodedParts:
    """Split texts on line feeds only, dropping blank lines and leaving the rest untrimmed."""
    return _encode_parts(pc.split_pattern(texts, "\n"))


def _encode_parts(lists: pa.ListArray) -> EncodedParts:
    encoded = lists.flatten().dictionary_encode()
    offsets = bounds_from_counts(lists.value_lengths().to_numpy())
    parts = EncodedParts(encoded.indices.to_numpy(), encoded.dictionary, offsets)
    non_blank = parts.spread(
        pc.not_equal(pc.ascii_ltrim_whitespace(parts.distinct), "")
    )
    blanks_before = np.searchsorted(np.flatnonzero(~non_blank), offsets)
    return EncodedParts(parts.codes[non_blank], parts.distinct, offsets - blanks_before)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, as defined by `split_words`, and the per-text offsets.

    A word of up to 16 bytes is read as two integers, so only longer ones become Python objects.
    """
    data, offsets = to_byte_array(texts)
    in_word = np.pad((data > ord("\r")) & (data != ord(" ")) | (data < ord("\t")), 1)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_edge = prev_in_word != next_in_word
    is_edge[offsets] = True
    starts = np.flatnonzero(is_edge & next_in_word)
    stops = np.flatnonzero(is_edge & prev_in_word)
    lengths = stops - starts

    byte_windows = np.ndarray(len(data) + 1, "V16", np.pad(data, (0, 16)), strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for chunk in _chunk_slices(len(starts)):
        low, high = byte_windows[starts[chunk]].view("<u8").reshape(-1, 2).T
        low = low & _BYTE_MASKS.take(lengths[chunk], mode="clip")
        high = high & _BYTE_MASKS.take(lengths[chunk] - 8, mode="clip")
        hashes[chunk] = (
            splitmix64(splitmix64(low) + lengths[chunk].view(np.uint64)) + high
        )

    long_idx = np.flatnonzero(lengths > 16)
    with_gaps = to_binary_array(
        data, np.append(np.column_stack([starts[long_idx], stops[long_idx]]), len(data))
    )
    hashes[long_idx] = _hash_each(with_gaps.take(2 * np.arange(len(long_idx))))
    return hashes, np.searchsorted(starts, offsets)


def _hash_each(values: pa.Array) -> np.ndarray:
    values = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def _chunk_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _HASH_CHUNK_SIZE)
        for start in range(0, count, _HASH_CHUNK_SIZE)
    )


def to_byte_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each list to one binary value. This is the inverse of `to_byte_array`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bounds_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(bounds_from_counts(values)[offsets])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = bounds_from_counts(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def chunk_by_size(item_sizes: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` chunks that total at most `size`, excluding their first item."""
    if len(item_sizes):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(item_sizes, dtype=np.int64) // size)) + 1
        )
        yield from pairwise([0, *split_points.tolist(), len(item_sizes)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def reuse_freed_memory() -> None:
    """Make the allocator retain up to 62 MB of freed memory, since allocating new pages is slow.

    glibc sets its trim threshold to twice the size of the largest block under 32 MB freed so far.
    The block allocated here is never accessed, so it costs nothing with other allocators.
    """
    np.empty(31 * 2**20, np.uint8)


def narrow(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted uint64 `hashes` and their original indices.

    Packing the indices into the low bits allows a plain sort, which is several times faster than
    ``argsort``. Hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[exact_order], order[exact_order]
    return sorted_hashes, order


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    combined = columns[0].copy()
    for column in columns[1:]:
        combined *= _HASH_MULTIPLIER
        combined += column
    return combined


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one hash per row from integer columns, independent of their dtypes."""
    hashes = np.empty(len(columns[0]), np.uint64)
    for chunk in _chunk_slices(len(hashes)):
        hashes[chunk] = combine_hashes(
            [splitmix64(column[chunk]) for column in columns]
        )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each full sliding window of `width` hashes."""
    count = max(len(hashes) - width + 1, 0)
    return combine_hashes([hashes[shift : shift + count] for shift in range(width)])


def in_repeated_window(
    codes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Flag values covered by an n-gram of length `width` that is repeated within the same list."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    hashes = splitmix64(np.arange(codes.max(initial=0) + 1))[codes]
    keys = window_hashes(hashes, width)[starts] ^ np.repeat(
        splitmix64(~offsets[:-1]), counts
    )
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    is_covered = np.zeros(len(codes), bool)
    for shift in range(width):
        is_covered[duplicate_starts + shift] = True
    return is_covered


def value_counts(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and occurrence count for each distinct 32-bit code in each list."""
    keys = np.sort(parent_indices(offsets) << 32 | codes)
    starts = run_starts(keys)
    return keys[starts] >> 32, np.diff(starts, append=len(keys))


def is_duplicate_in_list(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each 32-bit code that already occurred earlier in the same list."""
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[
        np.unique(parent_indices(offsets) << 32 | codes, return_index=True)[1]
    ] = False
    return is_duplicate
