"""Locality-sensitive hashing for edit distance, and exact edit distance computation.

The CGK embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence:
each step emits the current symbol, and a random bit derived from the step and that symbol decides
whether to advance. Two walks misaligned by an edit soon realign, so a small edit distance maps to a
small Hamming distance. Sampling a few of the emitted symbols then gives a locality-sensitive hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillbook.llm.arrays import splitmix64

# Sentinel symbol after the end of a sequence. A walk never advances past it.
PADDING = 0

SAMPLES_PER_HASH = 4

_TRIALS = 400
_WALK_COUNT_STEP = 16


class CgkWalks:
    """Independent, separately sampled random walks over windows of `length` 32-bit symbols."""

    def __init__(self, length: int, walk_ids: range):
        # A walk advances every other step on average, so later steps would mostly sample padding.
        steps = 2 * length
        seeds = splitmix64(np.array(walk_ids)) + np.uint64(length)
        draws = splitmix64(
            splitmix64(np.arange(steps + SAMPLES_PER_HASH))[:, None] * 3 + seeds
        )
        self.count = len(walk_ids)
        self._seeds = seeds[:, None]
        self._coins = (draws[:steps, :, None] | np.uint64(1)).astype(np.uint32)
        sampled = draws[steps:] % np.uint64(steps)
        self._sampling = [
            np.flatnonzero((sampled == step).any(axis=0)) for step in range(steps)
        ]

    @classmethod
    def for_recall(cls, length: int, edits: int, recall: float) -> CgkWalks:
        """Create enough walks to reach `recall` on simulated windows with `edits` random edits."""
        rng = np.random.default_rng(length)
        originals = rng.integers(1, 2**32, (_TRIALS, length), np.uint32)
        edited = np.array(
            [_apply_random_edits(window, edits, rng) for window in originals]
        )
        count = 0
        while count == 0 or len(originals) > (1 - recall) * _TRIALS:
            new_walks = cls(length, range(count, count := count + _WALK_COUNT_STEP))
            missed = (new_walks.hashes(originals) != new_walks.hashes(edited)).all(
                axis=0
            )
            originals, edited = originals[missed], edited[missed]
        return cls(length, range(count))

    def hashes(self, windows: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash for each walk (rows) and window (columns)."""
        num_windows, length = windows.shape
        symbols = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
        positions = np.tile(np.arange(num_windows) * (length + 1), (self.count, 1))
        hashes = np.repeat(self._seeds, num_windows, axis=1)
        for multipliers, sampled in zip(self._coins, self._sampling):
            emitted = symbols.take(positions)
            hashes[sampled] = hashes[sampled] * multipliers[sampled] + emitted[sampled]
            positions += emitted * multipliers >> 31
        return splitmix64(hashes)


def closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` within `text`.

    Uses the bit-vector algorithm of Myers (1999): each column of the distance matrix is encoded as
    bitmasks of its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _apply_random_edits(
    window: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `edits` random substitutions, insertions or deletions, preserving the window length."""
    symbols = window.tolist()
    for position, edit_type, new_symbol in rng.integers(1, 2**32, (edits, 3)).tolist():
        i = position % len(symbols)
        symbols[i : i + 1] = ([new_symbol], [new_symbol, symbols[i]], [])[edit_type % 3]
    suffix = rng.integers(1, 2**32, edits).tolist()
    return np.array([*symbols, *suffix][: len(window)], np.uint32)
