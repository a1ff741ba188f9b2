"""Perplexity scoring with a Kneser-Ney model whose sorted hash arrays the workers memory-map."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    to_byte_array,
    splitmix64,
    segment_sums,
    window_hashes,
)
from tillbook.llm.frames import annotate, temp_column_name
from tillbook.llm.hash_arrays import shard_slices
from tillbook.llm.kneser_ney import LanguageModel, Tokens, look_up_tokens, pad_starts
from tillbook.storage.scratch import materialize

# A trigram model trained on this many tokens uses about 16 GB of page cache per machine.
MAX_MAPPED_TOKENS = 2 * 10**9

_BASE_COLUMNS = "n_tokens long, n_known long, base_score double"

Lookup = Callable[[int, np.ndarray], np.ndarray]


def score_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    max_mapped_tokens: int = MAX_MAPPED_TOKENS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the text's log10 probability under the model, and per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and, as a baseline,
    ``base_score``: the log10 probability under a unigram model with add-one smoothing.

    If the model was trained on at most `max_mapped_tokens` tokens, every worker memory-maps all of
    it and no shuffle is needed. For larger models, only the vocabulary is mapped on every worker,
    and n-grams are shuffled to the task that maps their shard. Both paths give identical scores.

    Null or empty text is scored as one end token. Each row is scored in full and independently, and
    existing columns with these names are overwritten. With an empty vocabulary, every score is 0.
    """
    if model.tokens <= max_mapped_tokens:
        scored = _score_locally(docs, model, text_column)
    else:
        scored = _score_with_sharded_model(docs, model, text_column)
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _compute_base_scores(tokens: Tokens, model: LanguageModel) -> dict:
    unigram_probs = (tokens.counts + 1) / (model.tokens + model.vocabulary + 1)
    return {
        "n_tokens": np.diff(tokens.bounds),
        "n_known": segment_sums(tokens.counts > 0, tokens.bounds),
        "base_score": np.add.reduceat(np.log10(unigram_probs), tokens.bounds[:-1]),
    }


def _compute_log_probabilities(
    ids: np.ndarray, bounds: np.ndarray, model: LanguageModel, lookup: Lookup
) -> np.ndarray:
    """Return each text's log10 probability. `lookup` fetches n-gram statistics by order and key."""
    padded_ids, token_positions = pad_starts(ids, bounds, model.order)
    hashes = splitmix64(padded_ids)
    # Scoring the padding between texts too is cheaper than filtering it out at every order.
    context_size = model.order - 1
    # Unigrams back off to a uniform distribution over the vocabulary plus the unknown word.
    probs = np.full(len(padded_ids) - context_size, 1 / (model.vocabulary + 1))
    context_stats = np.array([model.empty_context], np.float64)
    for order, discounts in enumerate(model.discounts, 1):
        ngram_stats = lookup(order, window_hashes(hashes, order))
        counts = ngram_stats[context_size - order + 1 :, 0]
        discounted_counts = counts - np.array([0, *discounts]).take(counts, mode="clip")
        total = context_stats[:, 0]
        backoff_mass = context_stats[:, 1:] @ np.array(discounts)
        np.divide(
            discounted_counts + backoff_mass * probs, total, out=probs, where=total > 0
        )
        if order < model.order:
            context_stats = ngram_stats.astype(np.float64)[
                context_size - order : -1, 1:
            ]
    return np.add.reduceat(
        np.log10(probs.take(token_positions - context_size)), bounds[:-1]
    )


def _score_locally(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> DataFrame:
    vocabulary = model.words()
    ngram_tables = {order: model.grams(order) for order in range(1, model.order + 1)}

    def score_batch(texts: pa.Array) -> dict:
        tokens = look_up_tokens(texts, vocabulary, model.version)
        scores = _compute_log_probabilities(
            tokens.ids, tokens.bounds, model, lambda n, keys: ngram_tables[n].find(keys)
        )
        return {**_compute_base_scores(tokens, model), "score": scores}

    return annotate(docs, text_column, f"{_BASE_COLUMNS}, score double", score_batch)


def _score_with_sharded_model(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> DataFrame:
    """Score texts via shard lookups, deduplicating n-grams per batch to limit hot-key skew."""
    vocabulary = model.words()
    row_id_column, batch_id_column, ids_column = (temp_column_name() for _ in range(3))

    def tokenise_batch(texts: pa.Array) -> dict:
        tokens = look_up_tokens(texts, vocabulary, model.version)
        batch_ids = [uuid.uuid4().bytes] * len(texts)
        return {
            **_compute_base_scores(tokens, model),
            batch_id_column: batch_ids,
            ids_column: to_binary_array(tokens.ids, tokens.bounds),
        }

    def unpack_token_ids(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = to_byte_array(texts["ids"].combine_chunks())
        return data.view(np.int64), bounds // 8

    def build_requests(key: tuple, texts: pa.Table) -> pa.Table:
        hashes = splitmix64(
            pad_starts(*unpack_token_ids(texts.sort_by("row")), model.order)[0]
        )
        return pa.Table.from_pylist(
            [
                {
                    "portion": key[0].as_py(),
                    "n": n,
                    "shard": shard,
                    "data": keys[key_slice].tobytes(),
                }
                for n in range(1, model.order + 1)
                for keys in [np.unique(window_hashes(hashes, n))]
                for shard, key_slice in shard_slices(keys, model.grams(n).shard_bits)
            ]
        )

    def query_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = model.grams(key[0].as_py())
        shard = key[1].as_py()
        for batch in batches:
            data, bounds = to_byte_array(batch["data"])
            ngram_stats = table.find_in(shard, data.view(np.uint64)).astype(np.int64)
            values = to_binary_array(
                ngram_stats.ravel(), bounds // 8 * ngram_stats.shape[1]
            ).cast(pa.binary())
            yield batch.drop_columns("data").append_column("data", values)

    def score_batch(texts: pa.Table, responses: pa.Table) -> pa.Table:
        def look_up_ngrams(order: int, keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
            shard_results = responses.filter(pc.field("n") == order).sort_by("shard")[
                "data"
            ]
            ngram_stats = to_byte_array(shard_results.combine_chunks())[0].view(
                np.int64
            )
            return ngram_stats.reshape(len(unique_keys), -1)[inverse_indices]

        texts = texts.sort_by("row")
        return pa.table(
            {
                row_id_column: texts["row"],
                "score": _compute_log_probabilities(
                    *unpack_token_ids(texts), model, look_up_ngrams
                ),
            }
        )

    token_schema = f"{_BASE_COLUMNS}, {batch_id_column} binary, {ids_column} binary"
    tokenised = annotate(docs, text_column, token_schema, tokenise_batch).drop("score")
    tokenised = materialize(
        tokenised.withColumn(row_id_column, F.monotonically_increasing_id())
    )
    texts = tokenised.select(row_id_column, batch_id_column, ids_column).toDF(
        "row", "portion", "ids"
    )
    message_schema = "portion binary, n long, shard long, data binary"
    requests = texts.groupBy("portion").applyInArrow(build_requests, message_schema)
    responses = requests.groupBy("n", "shard").applyInArrow(query_shard, message_schema)
    cogrouped = texts.groupBy("portion").cogroup(responses.groupBy("portion"))
    scores = cogrouped.applyInArrow(score_batch, f"{row_id_column} long, score double")
    return (
        tokenised.drop(batch_id_column, ids_column)
        .join(scores, row_id_column)
        .drop(row_id_column)
    )
