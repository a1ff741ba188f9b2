"""An interpolated modified Kneser-Ney language model, trained in Spark without pruning.

Each text is tokenised into ASCII-lower-cased words plus an end token. A model folder contains:

==============  ==============================================================================
``words``       maps each word to its id and count
``1-grams`` ..  maps each n-gram to its count and its context statistics: the total count of
                its successors, and the number of successors with count 1, 2, and 3 or more
``model.json``  sizes and discounts; written last
==============  ==============================================================================

Lower orders use continuation counts: the number of distinct words that precede the n-gram.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillbook.llm.arrays import (
    bounds_from_counts,
    hash_rows,
    hash_words,
    narrow,
    concat_ranges,
    reuse_freed_memory,
    split_words,
)
from tillbook.llm.files import create
from tillbook.llm.frames import sanitise_text, chunk_texts
from tillbook.llm.hash_arrays import HashTable
from tillbook.llm.tallies import (
    BLOCK_SCHEMA,
    ItemCounts,
    reshard_blocks,
    map_shards,
    sum_shards,
    to_blocks,
)
from tillbook.storage import paths
from tillbook.storage.files import open_file
from tillbook.storage.scratch import ScratchSpace

# Id of the start-of-text padding token. Unknown words have id 0, and known words follow this id.
START_ID = 1

# Words never contain whitespace, so a newline is safe to use as the end token.
_END_HASH = np.uint64(xxh3_64_intdigest(b"\n"))

# Version 1 models hash words with `Parts.hashes`; later versions use the faster `hash_words`.
_VERSION = 2

# Fallback when an order's counts of counts give no estimate, as in a tiny or repetitive corpus.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Approximate bytes of input text per distinct word that a task writes to the shuffle.
_SHUFFLE_BYTES_PER_WORD = 16

_LOWER_ORDER_COUNTS = 5
_WORD_SHAPE = (1, 1)


class LanguageModel(NamedTuple):
    """The storage location and metadata of a trained language model."""

    folder: str
    order: int
    unigram_shard_bits: int
    word_shard_bits: int = 0
    gram_shard_bits: int = 0
    tokens: int = 0
    vocabulary: int = 0
    discounts: Sequence[Sequence[float]] = ()
    empty_context: Sequence[int] = ()
    version: int = 1

    @classmethod
    def load(cls, folder: str) -> LanguageModel:
        """Load the model that `train_language_model` saved in `folder`."""
        with open_file(f"{folder}/model.json") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def words(self) -> HashTable:
        """Return the vocabulary table."""
        return HashTable(f"{self.folder}/words", self.word_shard_bits, key_bytes=8)

    def grams(self, order: int) -> HashTable:
        """Return the n-gram table for the given `order`."""
        shard_bits = self.gram_shard_bits if order > 1 else self.unigram_shard_bits
        return HashTable(f"{self.folder}/{order}-grams", shard_bits)


class Tokens(NamedTuple):
    """A tokenised batch of texts: each token's id and training count, and each text's bounds."""

    ids: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    tokens_per_shard: int = 2**20,
    text_column: str = "text",
) -> LanguageModel:
    """Count all n-grams in `docs` up to `order` and save the model to a new or empty `folder`.

    The corpus is scanned once for the vocabulary and once for the highest-order n-grams. Each lower
    order is derived from the one above with one more shuffle. A task holds at most one shard, and
    only a few aggregates are collected to the driver. A shard's file depends only on its counts, so
    task retries are idempotent.

    A null or empty text yields a single end token. Rows are not deduplicated, and other columns
    are ignored. Empty input produces a model with an empty vocabulary.
    """
    spark = docs.sparkSession
    if paths.list_folder(spark, folder):
        raise FileExistsError(folder)
    texts_df = docs.select(sanitise_text(text_column).alias("text"))
    (size,) = texts_df.agg(F.sum(F.octet_length("text"))).first()
    unigram_shard_bits = (
        (size or 0) // _SHUFFLE_BYTES_PER_WORD // tokens_per_shard
    ).bit_length()
    folder = paths.qualify_path(spark, folder)
    model = LanguageModel(folder, order, unigram_shard_bits, version=_VERSION)

    model = _count_words(texts_df, model, tokens_per_shard)
    model = model._replace(
        gram_shard_bits=(model.tokens // tokens_per_shard).bit_length()
    )
    _count_ngrams(texts_df, model)

    counts_of_counts = _compute_counts_of_counts(spark, model)
    total, (n1, n2, *n3_plus) = counts_of_counts[0]
    model = model._replace(
        discounts=[estimate_discounts(*counts[:4]) for _, counts in counts_of_counts],
        empty_context=(total, n1, n2, sum(n3_plus)),
    )
    with create(f"{model.folder}/model.json") as file:
        file.write(json.dumps(model._asdict(), indent=2).encode())
    return model


def estimate_discounts(*counts_of_counts: int) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4.

    Uses the estimator of Chen and Goodman (1998).
    """
    n = dict(enumerate(counts_of_counts, 1))
    if not (n[1] and n[2] and n[3]):
        return _DEFAULT_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def look_up_tokens(texts: pa.Array, vocab: HashTable, version: int) -> Tokens:
    """Tokenise `texts` and look the tokens up in `vocab`, using the model `version`'s hashing."""
    hashes, bounds = _hash_tokens(texts, version)
    ids, counts = vocab.find(hash_rows([hashes])).T
    return Tokens(ids.astype(np.int64), counts.astype(np.int64), bounds)


def pad_starts(
    ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start tokens.

    Returns the padded ids and the positions of the original ids within them.
    """
    lengths = np.diff(bounds)
    padded_bounds = bounds_from_counts(lengths + order - 1)
    positions = concat_ranges(padded_bounds[:-1] + order - 1, lengths)
    padded = np.full(padded_bounds[-1], START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _hash_tokens(texts: pa.Array, version: int) -> tuple[np.ndarray, np.ndarray]:
    reuse_freed_memory()
    if version == 1:
        words = split_words(pc.ascii_lower(texts))
        hashes, bounds = words.hashes(), words.bounds
    else:
        hashes, bounds = hash_words(pc.ascii_lower(texts))
    return np.insert(hashes, bounds[1:], _END_HASH), bounds + np.arange(len(bounds))


def _count_words(
    texts: DataFrame, model: LanguageModel, words_per_shard: int
) -> LanguageModel:
    """Write each word's id and count, and return `model` with its token count and vocabulary size.

    The aggregation is partitioned by corpus size. The table is then resharded by the much smaller
    vocabulary size, because every worker memory-maps all its files and per-process maps are limited.
    """
    agg_bits = model.unigram_shard_bits

    def count_chunk(chunk: pa.Array) -> ItemCounts:
        hashes, counts = np.unique(
            _hash_tokens(chunk, model.version)[0], return_counts=True
        )
        return ItemCounts([hashes], [narrow(counts)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = map(
            count_chunk, chunk_texts(batch["text"] for batch in batches)
        )
        return to_blocks(partial_counts, agg_bits)

    with ScratchSpace(texts.sparkSession, "words") as scratch:
        agg_df = scratch.keep(
            sum_shards(
                texts.mapInArrow(count_partition, BLOCK_SCHEMA), agg_bits, _WORD_SHAPE
            )
        )
        num_tokens, vocab_size = (
            n or 0 for n in agg_df.groupBy().sum("total", "items").first()
        )
        shard_bits = (vocab_size // words_per_shard).bit_length()
        model = model._replace(
            tokens=num_tokens, vocabulary=vocab_size, word_shard_bits=shard_bits
        )
        _store_words(reshard_blocks(agg_df, shard_bits, _WORD_SHAPE), model.words())
    return model


def _store_words(blocks_df: DataFrame, vocab: HashTable) -> None:
    def write_shard(
        shard: int, keys: np.ndarray, totals: ItemCounts
    ) -> Iterator[pa.RecordBatch]:
        # Assign small ids to frequent words to keep the n-gram blocks compact.
        counts = totals.counts[0].astype(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = START_ID + 1 + (ranks << vocab.shard_bits) + shard
        vocab.write(shard, keys, [ids, counts])
        yield pa.record_batch({"shard": [shard]})

    written_df = map_shards(
        blocks_df, vocab.shard_bits, _WORD_SHAPE, write_shard, "shard long"
    )
    written_df.write.format("noop").mode("overwrite").save()


def _count_ngrams(texts: DataFrame, model: LanguageModel) -> None:
    vocab = model.words()

    def count_chunk(chunk: pa.Array) -> ItemCounts:
        ids, _, bounds = look_up_tokens(chunk, vocab, model.version)
        padded, positions = pad_starts(narrow(ids), bounds, model.order)
        ngrams = [padded.take(positions - lag) for lag in reversed(range(model.order))]
        return ItemCounts(ngrams, [np.ones(len(positions), np.uint8)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = map(
            count_chunk, chunk_texts(batch["text"] for batch in batches)
        )
        return to_blocks(partial_counts, model.grams(model.order).shard_bits)

    def write_shard(
        shard: int, keys: np.ndarray, totals: ItemCounts
    ) -> Iterator[pa.RecordBatch]:
        order = len(totals.items)
        model.grams(order).write(shard, keys, totals.counts)
        if order > 1:
            yield from to_blocks(
                [_lower_order_counts(totals)], model.grams(order - 1).shard_bits
            )

    df = texts.mapInArrow(count_partition, BLOCK_SCHEMA)
    for order in range(model.order, 0, -1):
        shape = (order, 1 if order == model.order else _LOWER_ORDER_COUNTS)
        df = map_shards(
            df, model.grams(order).shard_bits, shape, write_shard, BLOCK_SCHEMA
        )
    df.write.format("noop").mode("overwrite").save()


def _lower_order_counts(grams: ItemCounts) -> ItemCounts:
    """Derive (n-1)-gram counts: each distinct n-gram contributes to the continuation count of its
    suffix and the context statistics of its prefix."""
    observed = np.flatnonzero(grams.counts[0])
    *words, counts = (
        column.take(observed) for column in (*grams.items, grams.counts[0])
    )
    zeros = np.zeros(len(observed), np.uint8)
    ones = np.ones(len(observed), np.uint8)
    context_stats = (counts, counts == 1, counts == 2, counts > 2)
    return ItemCounts(
        [np.concatenate(pair) for pair in zip(words[1:], words[:-1])],
        [
            np.concatenate([ones, zeros]),
            *(np.concatenate([zeros, stat]) for stat in context_stats),
        ],
    )


def _compute_counts_of_counts(
    spark: SparkSession, model: LanguageModel
) -> list[tuple[int, list[int]]]:
    """Return each order's total count and its numbers of n-grams with count 1, 2, 3, 4 and 5+."""

    def read_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order, shard in zip(*batch.to_pydict().values()):
                values, freqs = model.grams(order).histogram(shard)
                counts = values[:, 0].astype(np.int64)
                yield pa.record_batch(
                    {"order": [order] * len(freqs), "n": counts, "grams": freqs}
                )

    orders = range(1, model.order + 1)
    max_shard_ids = F.array(
        *(F.lit(2 ** model.grams(order).shard_bits - 1) for order in orders)
    )
    shards_df = (
        spark.range(2 ** max(model.unigram_shard_bits, model.gram_shard_bits))
        .select(F.posexplode(max_shard_ids).alias("at", "last"), "id")
        .filter("id <= last")
        .select(F.col("at") + 1, "id")
    )
    count_exprs = (
        F.expr(f"sum(if(least(n, 5) = {count}, grams, 0))") for count in range(1, 6)
    )
    histograms_df = (
        shards_df.mapInArrow(read_histograms, "order long, n long, grams long")
        .groupBy("order")
        .agg(F.sum(F.col("n") * F.col("grams")), F.array(*count_exprs))
    )
    return [(total, counts) for _, total, counts in sorted(histograms_df.collect())]
