"""Canonical length-limited Huffman codes for token ids, encoded and decoded in blocks."""

from __future__ import annotations

import numpy as np

from tillbook.llm.arrays import bounds_from_counts, run_starts

# Codes are packed into 32-bit words, most significant bit first.
WORD = np.dtype(">u4")
WORD_BITS = 32

# Bounds the decoding table, which has 2 ** (longest code length) entries.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"can't code {len(used_ids)} ids with a limit of {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    packages, levels = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max())
        used_ids = np.flatnonzero(lengths)
        ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        slot_counts = 1 << (self._longest - lengths[ids].astype(np.int64))
        self._table_ids = np.repeat(ids.astype(np.uint32), slot_counts)
        self._table_lengths = np.repeat(lengths[ids], slot_counts)
        # Codes are left-aligned in 64-bit integers.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = bounds_from_counts(slot_counts)[:-1].astype(np.uint64) << (
            64 - self._longest
        )

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded `ids`, padded to a word boundary, and the bit offset of each block."""
        offsets = bounds_from_counts(self.lengths.take(ids))
        starts = offsets[:-1]
        shifted_codes = self._codes.take(ids) >> (starts % WORD_BITS).view(np.uint64)
        # Codes are shorter than a word, so a code starts in every word and spans at most two.
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, run_starts(starts // WORD_BITS)
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> WORD_BITS
        words[1:] |= word_pairs.astype(np.uint32)
        used_words = words[: -(-offsets[-1] // WORD_BITS)]
        return used_words.astype(WORD).tobytes(), starts[::block_size].copy()

    def decode(
        self, data: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode the blocks starting at `block_offsets` (in bits) and concatenate their ids.

        Blocks are independent, so decoding is vectorised across them, with one table lookup per id.
        If the last block is partial, its trailing ids are meaningless and should be discarded.
        """
        words = np.append(np.frombuffer(data, WORD).astype(np.uint64), np.uint64(0))
        word_pairs = words[:-1] << WORD_BITS | words[1:]
        offsets = block_offsets.astype(np.int64)
        ids = np.empty((block_size, len(offsets)), np.uint32)
        for step_ids in ids:
            lookahead = word_pairs.take(offsets >> 5, mode="clip") << (
                offsets & 31
            ).view(np.uint64)
            slots = (lookahead >> (64 - self._longest)).view(np.int64)
            step_ids[:] = self._table_ids.take(slots)
            offsets += self._table_lengths.take(slots)
        return ids.T.ravel()
