"""Cached tokenization with a ``tokenizers`` file, much faster than encoding each text separately.

Texts are split into *chunks*, usually a word and its leading whitespace, at boundaries no token
can span. Most chunks in a corpus are duplicates, so a worker encodes each only once.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import (
    EncodedParts,
    to_binary_array,
    bounds_from_counts,
    to_byte_array,
)
from tillbook.llm.frames import annotate, cache_per_worker
from tillbook.storage.files import open_file

# A worker clears its chunk cache when it reaches roughly this size.
MEMO_BYTES = 48 * 2**20

# Each 32-bit hash table slot packs a chunk index (high bits) and a hash fingerprint (low bits).
_SLOTS = 2**21
_MARK_BITS = 11

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_TRAILING_PUNCTUATION = b".,;:!?#$%&*"

# Delimits chunks encoded in one call. It contains a split point, so it can't occur in a chunk.
_SEPARATOR = "\0 a\1"

# The byte-level pre-tokenizer doesn't split words of Latin, Greek or Cyrillic letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]*$"

# Byte-level alphabet: printable bytes map to Latin-1, the rest to code points from 256 upward.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Detects tokenizers that are unsafe to chunk: they encode this text differently once it is split.
_PROBE_TEXT = (
    "It's 10 o'clock.\nNo! e.g. a.com I*R &c; New  York,"
    "\n\n  of the\tin a (b) 1 000 ?\n \n'll é 中 文 x\n"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Executors don't need the file."""
    with open_file(path) as file:
        tokenizer = Tokenizer.from_buffer(file.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_into_chunks(texts: pa.Array) -> EncodedParts:
    """Split texts before a word's leading space and before its trailing newline or punctuation."""
    data, bounds = to_byte_array(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (prev_bytes == ord(" ")) & (next_bytes > ord(" "))
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_boundary[:-2] &= next_bytes != lead_byte
    is_boundary[1:-1] |= (
        (next_bytes == ord("\n")) & (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    )
    is_punctuation = np.zeros(len(next_bytes), bool)
    for punctuation in _TRAILING_PUNCTUATION:
        is_punctuation |= next_bytes == punctuation
    lowercased = prev_bytes | 0x20
    is_boundary[1:-1] |= (
        is_punctuation & (lowercased >= ord("a")) & (lowercased <= ord("z"))
    )
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, offsets).dictionary_encode()
    distinct = chunks.dictionary.cast(pa.large_string())
    return EncodedParts(
        chunks.indices.to_numpy(), distinct, np.searchsorted(offsets, bounds)
    )


class _GrowableArray:
    """Append-only array of non-null numbers, large strings or large binaries, grown in place."""

    def __init__(self, value_type: pa.DataType):
        self._type, self.size = value_type, 0
        self._bounds = bytearray(8)
        self._data = bytearray()

    @property
    def nbytes(self) -> int:
        return len(self._bounds) + len(self._data)

    def extend(self, values: pa.Array) -> None:
        if pa.types.is_primitive(self._type):
            data = values.to_numpy()
        else:
            data, bounds = to_byte_array(values)
            self._bounds += (len(self._data) + bounds[1:]).tobytes()
        self._data += data.tobytes()
        self.size += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        raw_buffers = (
            [self._data]
            if pa.types.is_primitive(self._type)
            else [self._bounds, self._data]
        )
        buffers = [None, *map(pa.py_buffer, raw_buffers)]
        return pa.Array.from_buffers(self._type, self.size, buffers).take(indices)


class ChunkCache:
    """Memory-bounded cache of one computed value per chunk.

    Chunks and values are stored in flat arrays, using a quarter of the memory of a dict. The arrays
    grow in place, so lookup cost is independent of cache size. Chunks are located by hash and then
    checked for equality. If tokens can span chunk boundaries, each text is treated as one chunk.
    """

    def __init__(self, tokenizer: Tokenizer, value_type: pa.DataType):
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens, "end"])
        chunks = split_into_chunks(pa.array([probe]))
        expected_ids, *chunk_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (probe, *chunks.spread(chunks.distinct))
        )
        self.may_cut = expected_ids == [
            token_id for ids in chunk_ids for token_id in ids
        ]
        # Allocate the arrays lazily so they aren't serialized and sent to the workers.
        self._value_type, self._slots = value_type, None

    def look_up(
        self, texts: pa.Array, compute: Callable[[pa.Array], Iterable]
    ) -> tuple[EncodedParts, pa.Array]:
        """Return the chunks of `texts` and a value per distinct chunk; call `compute` on misses."""
        if self._slots is None or self._is_full():
            self._forget()
        if self.may_cut:
            chunks = split_into_chunks(texts)
        else:
            unsplit_texts = texts.cast(pa.large_string())
            chunks = EncodedParts(
                np.arange(len(texts)), unsplit_texts, np.arange(len(texts) + 1)
            )

        slots, fingerprints = self._find_slots(chunks.distinct_hashes())
        entries = self._slots.take(slots)
        indices = (entries >> _MARK_BITS).astype(np.int64)
        is_hit = entries != 0
        is_equal = pc.equal(
            self._chunks.take(indices[is_hit]), chunks.distinct.filter(is_hit)
        )
        is_hit[np.flatnonzero(is_hit)] = is_equal.to_numpy(zero_copy_only=False)
        misses = np.flatnonzero(~is_hit)
        indices[misses] = self._chunks.size + np.arange(len(misses))

        new_chunks = chunks.distinct.take(misses)
        self._values.extend(pa.array(compute(new_chunks), self._value_type))
        self._chunks.extend(new_chunks)
        # On a slot collision only one chunk is indexed; the others miss on their next lookup.
        self._slots[slots[misses]] = (
            indices[misses] << _MARK_BITS | fingerprints[misses]
        )
        return chunks, self._values.take(indices)

    def _find_slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's empty or matching slot (by linear probing) and nonzero fingerprint."""
        mask = 2**_MARK_BITS - 1
        fingerprints = (hashes & mask | 1).astype(np.uint32)
        slots = (hashes >> _MARK_BITS).view(np.int64) % _SLOTS
        pending = np.arange(len(slots))
        while len(pending):
            entries = self._slots.take(slots[pending])
            pending = pending[
                (entries != 0) & (entries & mask != fingerprints[pending])
            ]
            slots[pending] = (slots[pending] + 1) % _SLOTS
        return slots, fingerprints

    def _is_full(self) -> bool:
        nbytes = self._chunks.nbytes + self._values.nbytes + self._slots.nbytes
        return nbytes > MEMO_BYTES or self._chunks.size > 0.75 * _SLOTS

    def _forget(self) -> None:
        self._chunks, self._values = map(
            _GrowableArray, (pa.large_string(), self._value_type)
        )
        self._slots = np.zeros(_SLOTS, np.uint32)


class Encoder:
    """Encodes texts as token ids followed by `end_id`, without adding other special tokens."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._tokenizer = load_tokenizer(tokenizer_file)
        self._memo = ChunkCache(self._tokenizer, pa.large_binary())
        self._end_id = end_id
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 2**16 else "<u4")
        self._keeps_plain_words = _keeps_plain_words(self._tokenizer)
        if self._memo.may_cut:
            self._tokenizer.add_special_tokens([_SEPARATOR])

    def encode(self, docs_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``n_tokens`` and ``ids``, a binary column of token ids packed as `id_type`."""
        encode_batch = cache_per_worker(docs_df.sparkSession, self.describe)
        return annotate(docs_df, text_column, "n_tokens long, ids binary", encode_batch)

    def describe(self, texts: pa.Array) -> dict:
        """Return the token count and token ids for each text."""
        chunks, ids = self._memo.look_up(texts, self._encode_chunks)
        data, chunk_bounds = to_byte_array(ids.take(chunks.codes))
        bounds = chunk_bounds[chunks.bounds] // self.id_type.itemsize
        terminated_ids = np.insert(data.view(self.id_type), bounds[1:], self._end_id)
        counts = np.diff(bounds) + 1
        return {
            "n_tokens": counts,
            "ids": to_binary_array(terminated_ids, bounds_from_counts(counts)),
        }

    def _encode_chunks(self, chunks: pa.Array, batch_size: int = 256) -> Iterable:
        if not self._memo.may_cut or not len(chunks):
            return (
                self._ids_of(text.as_py()).astype(self.id_type).tobytes()
                for text in chunks
            )
        is_plain = pc.and_(
            pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN),
            self._keeps_plain_words,
        )
        words = chunks.filter(is_plain)
        other_chunks = chunks.filter(pc.invert(is_plain))
        encoded = [
            encode(subset[start : start + batch_size].to_numpy(zero_copy_only=False))
            for encode, subset in (
                (self._encode_together, other_chunks),
                (self._encode_words, words),
            )
            for start in range(0, len(subset), batch_size)
        ]
        return pa.concat_arrays(encoded).take(
            pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
        )

    def _encode_words(self, words: Iterable[str]) -> pa.Array:
        """Encode words directly with the tokenizer's model; preprocessing would double the cost."""
        byte_level_text, _ = codecs.charmap_decode(
            "|".join(words).encode(), "strict", _BYTE_LEVEL_ALPHABET
        )
        tokens = list(map(self._tokenizer.model.tokenize, byte_level_text.split("|")))
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], self.id_type
        )
        return to_binary_array(
            ids, bounds_from_counts(np.fromiter(map(len, tokens), np.int64))
        )

    def _encode_together(self, chunks: Iterable[str]) -> pa.Array:
        ids = self._ids_of(_SEPARATOR.join(["", *chunks, ""]))
        sep_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return to_binary_array(
            np.delete(ids, sep_indices).astype(self.id_type),
            sep_indices - np.arange(len(sep_indices)),
        )

    def _ids_of(self, text: str) -> np.ndarray:
        # Spark allocates one core per task, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _keeps_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether preprocessing leaves plain words intact, apart from their leading space."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.pre_tokenizer, ByteLevel)
        and not tokenizer.pre_tokenizer.add_prefix_space
        and not any(
            re.match(_PLAIN_WORD_PATTERN, token.content) for token in added_tokens
        )
    )
