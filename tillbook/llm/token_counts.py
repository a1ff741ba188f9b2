"""Count BPE tokens as initial symbols minus applied merges, without materialising the tokens."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.arrays import segment_sums
from tillbook.llm.frames import annotate, cache_per_worker
from tillbook.llm.tokenizing import ChunkCache, load_tokenizer

# Unsupported tokenizer options: with these set, the merges alone don't determine the token count.
_EXTRA_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_EXTRA_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text"
) -> DataFrame:
    """Add each text's UTF-8 size ``n_bytes`` and token count ``n_tokens``, without a shuffle.

    Counts match the ``tokenizers`` library for a byte-level BPE file: no BOS or EOS token is
    added, and a special token's string inside a text counts as one token. Both counts are 0 for
    null or empty text. Long texts are not truncated, and duplicate rows are preserved. Existing
    columns with these names are overwritten.
    """
    compute_counts = cache_per_worker(
        docs.sparkSession, TokenCounter(tokenizer_file).describe
    )
    return annotate(docs, text_column, "n_bytes long, n_tokens long", compute_counts)


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count the merges applied to `symbols`, lowest rank first, breaking ties left to right.

    Symbols are kept in a linked list and candidate pairs in a heap, so a word of n symbols takes
    O(n log n). Stale heap entries, whose symbols changed after the push, are skipped when popped.
    """
    symbols = [*symbols, None]
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(symbols)))
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, zip(symbols, symbols[1:])))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens using the merge ranks and pre-tokenizer from a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        tokenizer = load_tokenizer(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in str(config["pre_tokenizer"])
            or any(model.get(option) for option in _EXTRA_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _EXTRA_ADDED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._word_end = model["end_of_word_suffix"] or ""
        special_patterns = sorted(
            (re.escape(token["content"]) for token in added_tokens),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(special_patterns) or "(?!)")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._memo = ChunkCache(tokenizer, pa.int64())

    def describe(self, texts: pa.Array) -> dict:
        """Return the byte and token counts of each text."""
        chunks, counts = self._memo.look_up(texts, self._count_each)
        n_tokens = segment_sums(chunks.spread(counts), chunks.bounds)
        return {"n_bytes": pc.binary_length(texts), "n_tokens": n_tokens}

    def _count_each(self, chunks: pa.Array) -> Iterator[int]:
        return map(self._count, chunks.to_numpy(zero_copy_only=False))

    def _count(self, chunk: str) -> int:
        segments = self._special.split(chunk)
        count = len(segments) - 1
        for text in segments:
            for symbols in self._words(text):
                count += len(symbols) - count_merges(symbols, self._ranks)
        return count

    def _words(self, text: str) -> Iterator[list[str]]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        for word, _ in self._pre_tokenizer.pre_tokenize_str(text):
            yield [*word[:-1], word[-1] + self._word_end]
