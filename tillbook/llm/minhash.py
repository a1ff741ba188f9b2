"""Word shingling, MinHash signatures and pairwise similarity checks within a tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tillbook.llm.arrays import (
    bounds_from_counts,
    to_byte_array,
    concat_ranges,
    run_starts,
    splitmix64,
    split_words,
    segment_sums,
    window_hashes,
)

# Signature length. A posting is a shingle hash with the permutation index in its low bits.
NUM_PERMUTATIONS = 128

_SHINGLE_CHUNK_SIZE = 1024


class SimilarityConfig(NamedTuple):
    """Parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. The false negative rate is at most `miss_rate` for pairs at
    the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    @property
    def matches(self) -> int:
        """Minimum number of matching signature positions required for an exact comparison."""
        threshold = self.percent / 100
        probabilities = (
            comb(NUM_PERMUTATIONS, k)
            * threshold**k
            * (1 - threshold) ** (NUM_PERMUTATIONS - k)
            for k in range(NUM_PERMUTATIONS)
        )
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(probabilities)), 1)

    def sketch(self, texts: pa.Array) -> dict:
        """Compute ``n_shingles``, a shingle-set ``fingerprint`` and ``postings`` for each text."""
        shingle_sets = list(self._shingle_sets(texts))
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
            "postings": _compute_minhashes(shingle_sets),
        }

    def detail(self, texts: pa.Array) -> dict:
        """Compute each text's ``shingles`` (sorted hashes) and ``signature`` (32-bit values)."""
        shingle_sets = list(self._shingle_sets(texts))
        return {
            "shingles": [shingles.tobytes() for shingles in shingle_sets],
            "signature": [
                (keys >> 32).astype(np.int32).tobytes()
                for keys in _compute_minhashes(shingle_sets)
            ],
        }

    def collide(self, tile: pa.Table, min_matches: int) -> pa.Table:
        """Find candidate pairs in a tile with at least `min_matches` signature collisions.

        Returns the rows that belong to a pair, with each probe's matches listed in ``partners``.

        Each ``probe`` is compared with the non-probe rows, skipping those with the same ``label``
        or too different a size. If both nodes are ``open``, and so are probes in some tile, only
        the smaller node id checks the pair. A probe with a ``prefix`` of signature positions keeps
        only pairs whose first collision is at one of its ``places``; other tiles handle the rest.
        """
        nodes, labels, sizes, is_probe, is_open = (
            tile[name].to_numpy()
            for name in ("node", "label", "n_shingles", "probe", "open")
        )
        data, _ = to_byte_array(tile["signature"].combine_chunks())
        signatures = data.view(np.int32).reshape(-1, NUM_PERMUTATIONS)
        partners = [nodes[:0]] * len(nodes)
        is_paired = np.zeros(len(nodes), bool)
        for i in np.flatnonzero(is_probe):
            min_sizes = np.minimum(sizes, sizes[i])
            max_sizes = np.maximum(sizes, sizes[i])
            is_eligible = (
                ~is_probe & (labels != labels[i]) & (~is_open | (nodes > nodes[i]))
            )
            candidates = np.flatnonzero(
                is_eligible & (100 * min_sizes >= self.percent * max_sizes)
            )
            collisions = signatures[candidates] == signatures[i]
            is_match = collisions.sum(axis=1) >= min_matches
            if prefix := tile["prefix"][i].as_py():
                is_match &= np.isin(
                    collisions[:, prefix].argmax(axis=1), tile["places"][i].as_py()
                )
            if len(candidates := candidates[is_match]):
                partners[i], is_paired[i], is_paired[candidates] = (
                    nodes[candidates],
                    True,
                    True,
                )
        members = tile.select(["tile", "node", "label"])
        return members.append_column("partners", pa.array(partners)).filter(is_paired)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact Jaccard similarity and return ``(src, dst)`` edges.

        Pairs whose labels are already connected are skipped, so the result is a spanning forest
        with fewer edges than the tile has rows.
        """
        nodes = tile["node"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        data, byte_bounds = to_byte_array(tile["shingles"].combine_chunks())
        unique_hashes, shingle_ids = np.unique(
            data.view(np.uint64), return_inverse=True
        )
        bounds = byte_bounds // unique_hashes.itemsize
        node_order = np.argsort(nodes)
        sizes = np.diff(bounds)
        last_seen_row = np.full(len(unique_hashes), -1)
        edges = []
        for i, partners in enumerate(tile["partners"].to_numpy()):
            candidates = node_order[np.searchsorted(nodes, partners, sorter=node_order)]
            if not len(candidates := candidates[labels[candidates] != labels[i]]):
                continue
            last_seen_row[shingle_ids[bounds[i] : bounds[i + 1]]] = i
            candidate_shingles = shingle_ids[
                concat_ranges(bounds[candidates], sizes[candidates])
            ]
            overlaps = segment_sums(
                last_seen_row[candidate_shingles] == i,
                bounds_from_counts(sizes[candidates]),
            )
            union_sizes = sizes[i] + sizes[candidates] - overlaps
            for j in candidates[100 * overlaps >= self.percent * union_sizes]:
                if labels[j] != labels[i]:
                    edges.append((nodes[i], nodes[j]))
                    labels[labels == labels[j]] = labels[i]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )

    def _shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        # Zero-pad short texts to one full shingle.
        padded_bounds = bounds_from_counts(np.maximum(words.counts, width))
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
        shingles = splitmix64(window_hashes(padded, width))
        counts = np.where(words.counts, np.diff(padded_bounds) - width + 1, 0)
        for start, count in zip(padded_bounds.tolist(), counts.tolist()):
            sorted_shingles = np.sort(shingles[start : start + count])
            yield sorted_shingles[run_starts(sorted_shingles)]


def _compute_minhashes(shingle_sets: list[np.ndarray]) -> list[np.ndarray]:
    """Return each set's minimum shingle under each permutation, encoded as a posting."""
    permutation_ids = np.arange(NUM_PERMUTATIONS)
    multipliers = (splitmix64(permutation_ids) | np.uint64(1)).astype(np.uint32)[
        :, None
    ]

    def find_min_shingles(shingles: np.ndarray) -> np.ndarray:
        if len(shingles) > _SHINGLE_CHUNK_SIZE:
            chunks = np.array_split(shingles, len(shingles) // _SHINGLE_CHUNK_SIZE + 1)
            return find_min_shingles(
                np.concatenate([find_min_shingles(chunk) for chunk in chunks])
            )
        return shingles[(multipliers * shingles.astype(np.uint32)).argmin(axis=1)]

    return [
        (
            find_min_shingles(shingles).view(np.int64) & -NUM_PERMUTATIONS
            | permutation_ids
            if len(shingles)
            else permutation_ids[:0]
        )
        for shingles in shingle_sets
    ]
