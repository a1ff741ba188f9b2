"""Lookup tables from 64-bit hashes to a few integers, stored as memory-mapped sorted arrays.

A key's highest bits select its shard (one file), and the next bits select a bucket in that shard.
Only a fingerprint taken from the remaining bits is stored, with an index into the shard's
dictionary-encoded value rows. An n-gram with its counts therefore takes about six bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    bounds_from_counts,
    hash_rows,
    narrow,
    run_starts,
    sort_hashes,
)
from tillbook.llm.files import create, map_file

_KEYS_PER_BUCKET = 16
_ALIGNMENT = 8


def shard_of(keys: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the shard id of each key."""
    return (keys >> np.uint64(64 - shard_bits)).astype(
        np.min_scalar_type(2**shard_bits)
    )


def shard_slices(keys: np.ndarray, shard_bits: int) -> Iterator[tuple[int, slice]]:
    """Yield each shard id with its slice of `keys`, which must be sorted by shard."""
    shards = shard_of(keys, shard_bits)
    for start, stop in pairwise([*run_starts(shards).tolist(), len(keys)]):
        yield int(shards[start]), slice(start, stop)


class HashTable:
    """A hash table stored in ``2 ** shard_bits`` shard files, each memory-mapped on first use.

    With ``key_bytes=4``, the false positive rate is about three per billion missing keys,
    regardless of table size. With ``key_bytes=8``, full keys are compared.
    """

    def __init__(self, folder: str, shard_bits: int, key_bytes: int = 4):
        self.folder = folder
        self.shard_bits = shard_bits
        self._key_bytes = key_bytes
        self._mapped: dict[int, _Shard] = {}

    def write(self, shard: int, keys: np.ndarray, values: Sequence[np.ndarray]) -> None:
        """Write a shard from sorted, distinct `keys` and columns of non-negative `values`."""
        bucket_bits = (len(keys) // _KEYS_PER_BUCKET).bit_length()
        buckets, fingerprints = self._split(keys, bucket_bits)
        offsets = bounds_from_counts(np.bincount(buckets, minlength=2**bucket_bits))
        encoded = pa.array(hash_rows(values)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        source_rows = np.empty(len(encoded.dictionary), np.int64)
        source_rows[codes] = np.arange(len(codes))
        # Row 0 is reserved for missing keys.
        unique = np.stack(
            [np.pad(column[source_rows], (1, 0)) for column in values], axis=1
        )
        shape = np.array([len(values), np.diff(offsets).max()])
        with create(self._path(shard)) as file:
            for array in (
                *map(narrow, (shape, offsets, codes + 1, unique.ravel())),
                fingerprints,
            ):
                file.write(np.array([array.itemsize, len(array)], "<i8").tobytes())
                file.write(array.astype(f"<u{array.itemsize}", copy=False))
                file.write(bytes(-array.nbytes % _ALIGNMENT))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of values for each key, or zeros if it is missing. `keys` must be non-empty.

        Keys are deduplicated and looked up in storage order.
        """
        keys, order = sort_hashes(keys)
        starts = run_starts(keys)
        keys = keys.take(starts)
        slices = shard_slices(keys, self.shard_bits)
        values = np.concatenate(
            [self.find_in(shard, keys[span]) for shard, span in slices]
        )
        ranks = np.zeros_like(order)
        inverse = np.empty_like(order)
        ranks[starts[1:]] = 1
        inverse[order] = np.cumsum(ranks, out=ranks)
        return values.take(inverse, axis=0)

    def find_in(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """Look up keys that all belong to `shard`. See `find`."""
        mapped = self._map(shard)
        return mapped.find(*self._split(keys, mapped.bucket_bits))

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct value rows and the number of keys that map to each."""
        mapped = self._map(shard)
        return mapped.values, np.bincount(mapped.rows, minlength=len(mapped.values))

    def _split(
        self, keys: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        suffixes = keys << np.uint64(self.shard_bits)
        buckets = (suffixes >> np.uint64(64 - bucket_bits)).view(np.int64)
        fingerprints = (
            suffixes << np.uint64(bucket_bits) >> np.uint64(64 - 8 * self._key_bytes)
        )
        return buckets, fingerprints.astype(f"<u{self._key_bytes}")

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard:08d}.hashes"

    def _map(self, shard: int) -> _Shard:
        if shard not in self._mapped:
            self._mapped[shard] = _Shard(map_file(self._path(shard)))
        return self._mapped[shard]


class _Shard:
    def __init__(self, buffer):
        (num_cols, max_size), self._directory, self.rows, values, self._rests = (
            _read_arrays(buffer)
        )
        self.values = values.reshape(-1, num_cols)
        self.bucket_bits = (len(self._directory) - 2).bit_length()
        self._steps = [
            1 << bit for bit in reversed(range(max(int(max_size) - 1, 0).bit_length()))
        ]

    def find(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        if not len(self.rows):
            return self.values.repeat(len(fingerprints), axis=0)
        # Vectorised binary search within each key's bucket.
        idx, stop = (
            self._directory.take(buckets + shift).astype(np.int64) for shift in (0, 1)
        )
        for step in self._steps:
            probe = idx + step
            idx += step * (
                (probe < stop) & (self._rests.take(probe, mode="clip") <= fingerprints)
            )
        found = (idx < stop) & (self._rests.take(idx, mode="clip") == fingerprints)
        return self.values.take(self.rows.take(idx, mode="clip") * found, axis=0)


def _read_arrays(buffer) -> Iterator[np.ndarray]:
    offset = 0
    while offset < len(buffer):
        header = np.frombuffer(buffer, "<i8", 2, offset)
        item_bytes, count = header.tolist()
        array = np.frombuffer(buffer, f"<u{item_bytes}", count, offset + header.nbytes)
        offset += header.nbytes + array.nbytes + -array.nbytes % _ALIGNMENT
        yield array
