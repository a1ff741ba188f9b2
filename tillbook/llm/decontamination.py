"""Detect benchmark contamination in documents using fuzzy matching.

Item-sized windows of each document are embedded and hashed as described in `cgk`. Windows whose
hashes collide with an item's are candidates, and are verified by exact edit distance. A prefilter
skips windows that share too few word n-grams with the benchmark to match. It has no false negatives
and avoids computing the embedding for nearly all of a clean corpus.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    to_byte_array,
    concat_ranges,
    split_words,
    window_hashes,
)
from tillbook.llm.cgk import PADDING, CgkWalks, closest_match
from tillbook.llm.frames import (
    annotate,
    cache_per_worker,
    sanitise_text,
    column_type_ddl,
    temp_column_name,
)
from tillbook.storage.scratch import materialize

# Longer items are indexed in segments. If an item is within tolerance, so is at least one segment.
MAX_WINDOW_WORDS = 64

# Bytes of benchmark text to search for per pass over the corpus. The index takes about 100 MB.
BENCHMARK_BYTES_PER_PASS = 8 * 2**20

_WINDOW_CHUNK_SIZE = 256
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class MatchTolerance(NamedTuple):
    """Thresholds for matching a benchmark item.

    Up to `edit_percent` of an item's words may be substituted, inserted or deleted. Exact matches
    are always found; matches at the edit limit are found with a probability of about `recall`.
    Items shorter than `min_words` words are ignored because they can occur by chance.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 6

    def edits(self, num_words: int) -> int:
        """Return the maximum number of edits allowed in `num_words` words."""
        return num_words * self.edit_percent // 100

    def surviving_grams(self, num_words: int, width: int) -> int:
        """Return how many `width`-grams a match must share with an item of `num_words` words."""
        return num_words - width + 1 - width * self.edits(num_words)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of matched benchmark items, sorted by id.

    Each leak has the ``item_id``, the minimum edit distance (``edits``), and the ``end_word`` of
    the first match at that distance. Case, punctuation and whitespace are ignored, and each Chinese
    or Japanese character counts as a word. The corpus is not shuffled; a benchmark larger than
    `bytes_per_pass` is split into blocks, with one pass over the corpus per block.

    Null and empty texts are never flagged, and null and empty items match nothing. Each row is
    searched independently and in full, and existing output columns are overwritten. Benchmark items
    are deduplicated, and item ids may be null. An empty benchmark flags no rows.
    """
    if not (
        0 <= tolerance.edit_percent < 50 and tolerance.recall < 1 <= tolerance.min_words
    ):
        raise ValueError(f"can't search with {tolerance}")
    items_df = benchmark.select(
        item_id_column, sanitise_text(item_text_column)
    ).distinct()
    items_df = items_df.toDF("id", "text")
    (total_bytes,) = items_df.agg(F.sum(F.octet_length("text") + 1)).first()
    num_passes = (total_bytes or 0) // bytes_per_pass + 1
    leak_ddl = (
        f"struct<item_id {column_type_ddl(items_df, 'id')}, edits int, end_word long>"
    )
    leak_cols = [temp_column_name() for _ in range(num_passes)]
    for i, column in enumerate(leak_cols):
        block = items_df.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_passes)) == i
        ).toArrow()
        index = BenchmarkIndex(
            block["id"].to_pylist(), block["text"].combine_chunks(), tolerance
        )
        annotator = cache_per_worker(docs.sparkSession, partial(_search, index, column))
        docs = materialize(docs) if i else docs
        docs = annotate(docs, text_column, f"{column} array<{leak_ddl}>", annotator)
    leaks = F.sort_array(F.concat(*leak_cols))
    return docs.withColumns({"contaminated": F.size(leaks) > 0, "leaks": leaks}).drop(
        *leak_cols
    )


def _search(index: BenchmarkIndex, column: str, texts: pa.Array) -> dict:
    return {column: index.search(texts)}


def hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lower-cased alphanumeric word, and the bounds of each text."""
    data, bounds = to_byte_array(texts)
    unpunctuated = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    texts = to_binary_array(unpunctuated, bounds).view(pa.large_string())
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    words = split_words(texts)
    return words._replace(distinct=pc.utf8_lower(words.distinct)).hashes(), words.bounds


class BenchmarkIndex:
    """A locality-sensitive hash index for finding a block of benchmark items in batches of text."""

    def __init__(self, ids: Sequence, texts: pa.Array, tolerance: MatchTolerance):
        self._ids, self._tolerance = ids, tolerance
        self._words, self._bounds = hash_normalised_words(texts)
        segments = np.array(list(self._segments()), np.int64).reshape(-1, 3)
        self._segment_items, self._segment_starts, lengths = segments.T
        self._walks = {
            length: CgkWalks.for_recall(
                length, tolerance.edits(length), tolerance.recall
            )
            for length in np.unique(lengths).tolist()
        }
        self._gram_width = max(
            width
            for width in (1, 2, 3)
            if all(
                tolerance.surviving_grams(length, width) > 0 for length in self._walks
            )
        )
        ngram_counts = lengths - self._gram_width + 1
        ngram_starts = concat_ranges(self._segment_starts, ngram_counts)
        ngram_hashes = window_hashes(self._words, self._gram_width)[ngram_starts]
        self._lengths_by_gram = _Multimap(
            ngram_hashes, np.repeat(lengths, ngram_counts)
        )
        self._segments_by_hash = {}
        for length, walks in self._walks.items():
            idx = np.flatnonzero(lengths == length)
            starts = self._segment_starts[idx]
            hashes = walks.hashes(
                _extract_windows(self._words, starts, starts + length, length)
            )
            self._segments_by_hash[length] = _Multimap(
                hashes.ravel(), np.tile(idx, walks.count)
            )

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """Return the benchmark matches found in each text."""
        words, bounds = hash_normalised_words(texts)
        candidates = defaultdict(set)
        for doc, item, start in self._candidates(words, bounds):
            candidates[doc, item].add(start)
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        for (doc, item), starts in candidates.items():
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            edits, end = self._verify(
                pattern, words[bounds[doc] : bounds[doc + 1]], starts
            )
            if edits <= self._tolerance.edits(len(pattern)):
                leaks[doc].append(
                    {"item_id": self._ids[item], "edits": edits, "end_word": end}
                )
        return leaks

    def _segments(self) -> Iterator[tuple[int, int, int]]:
        """Yield the item index, start offset and length of each segment to index."""
        for item, (start, length) in enumerate(
            zip(self._bounds, np.diff(self._bounds).tolist())
        ):
            if length >= self._tolerance.min_words:
                for segment in np.array_split(
                    np.arange(length), -(-length // MAX_WINDOW_WORDS)
                ):
                    yield item, start + segment[0], len(segment)

    def _window_starts(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield chunks of window starts that pass the n-gram prefilter, by segment length."""
        positions, lengths = self._lengths_by_gram.find(
            window_hashes(words, self._gram_width)
        )
        for length in self._walks:
            hits = positions[lengths == length]
            min_hits = self._tolerance.surviving_grams(length, self._gram_width)
            max_span = length + self._tolerance.edits(length) - self._gram_width
            last_hits = hits[min_hits - 1 :]
            first_hits = hits[: len(last_hits)]
            min_starts = np.maximum(
                last_hits - max_span, np.append(0, first_hits + 1)[:-1]
            )
            starts = concat_ranges(
                min_starts, np.maximum(first_hits - min_starts + 1, 0)
            )
            for offset in range(0, len(starts), _WINDOW_CHUNK_SIZE):
                yield length, starts[offset : offset + _WINDOW_CHUNK_SIZE]

    def _candidates(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and estimated match start for each hash collision."""
        for length, starts in self._window_starts(words):
            docs = np.searchsorted(bounds, starts, "right") - 1
            hashes = self._walks[length].hashes(
                _extract_windows(words, starts, bounds[docs + 1], length)
            )
            positions, segments = self._segments_by_hash[length].find(hashes.ravel())
            windows = positions % len(starts)
            items = self._segment_items[segments]
            segment_offsets = self._segment_starts[segments] - self._bounds[items]
            match_starts = (starts - bounds[docs])[windows] - segment_offsets
            yield from zip(
                docs[windows].tolist(), items.tolist(), match_starts.tolist()
            )

    def _verify(
        self, pattern: list[int], words: np.ndarray, starts: set[int]
    ) -> tuple[int, int]:
        """Return the best match near `starts` as (edits, end), merging overlapping search spans."""
        margin = self._tolerance.edits(len(pattern)) + MAX_WINDOW_WORDS // 2
        spans: list[list[int]] = []
        for start in sorted(starts):
            if not spans or start - margin > spans[-1][1]:
                spans.append([max(start - margin, 0), 0])
            spans[-1][1] = start + len(pattern) + margin
        matches = (
            closest_match(pattern, words[offset:stop].tolist())
            for offset, stop in spans
        )
        return min(
            (edits, offset + end) for (offset, _), (edits, end) in zip(spans, matches)
        )


def _extract_windows(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Extract `length` words from each start as 32-bit symbols, padding at and after `ends`."""
    positions = starts[:, None] + np.arange(length)
    symbols = words.take(positions, mode="clip").astype(np.uint32)
    return np.where(positions < ends[:, None], symbols, PADDING)


class _Multimap:
    """A multimap from hashes to distinct integers. A Bloom-style filter rejects most misses."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.lexsort((values, hashes))
        hashes, values = hashes[order], values[order]
        distinct_mask = np.ones(len(order), bool)
        distinct_mask[1:] = (hashes[1:] != hashes[:-1]) | (values[1:] != values[:-1])
        self._hashes = hashes[distinct_mask]
        self._values = values[distinct_mask].astype(np.int32)
        prefix_bits = (8 * len(self._hashes)).bit_length()
        self._shift = np.uint64(64 - prefix_bits)
        self._maybe = np.zeros(2**prefix_bits, bool)
        self._maybe[self._hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `hashes` and the value of every match, ordered by index."""
        idx = np.flatnonzero(self._maybe.take((hashes >> self._shift).view(np.int64)))
        candidates = hashes[idx]
        start, stop = (
            self._hashes.searchsorted(candidates, side) for side in ("left", "right")
        )
        return (
            np.repeat(idx, stop - start),
            self._values[concat_ranges(start, stop - start)],
        )
