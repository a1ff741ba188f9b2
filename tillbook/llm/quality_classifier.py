"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    to_binary_array,
    bounds_from_counts,
    to_byte_array,
    in_repeated_window,
    parent_indices,
    is_duplicate_in_list,
    split_lines,
    split_words,
    segment_sums,
    value_counts,
)
from tillbook.llm.chain_crf import ChainCrf, fit_chain_crf
from tillbook.llm.frames import annotate
from tillbook.storage.scratch import ScratchSpace

# The fraction of a line's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>",
    b"\"'()+-/=@[\\]^_`{}~",
    bytes(range(0x80, 0x100)),
)
NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 11

# Ratios are noisy on short lines, so features are down-weighted: by half at this line length.
_HALF_CONFIDENCE_CHARS = 400

# Number of labelled documents concatenated into one training chain.
_DOCUMENTS_PER_CHAIN = 4

# Stops standardisation from amplifying features with near-zero variance in the sample.
_MIN_STDDEV = 0.05


class LineFeatures(NamedTuple):
    """Per-line feature vectors and lengths for a batch of texts, with each text's line bounds."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


class QualityModel(NamedTuple):
    """A trained CRF, with the mean and standard deviation used to standardise line features."""

    crf: ChainCrf
    mean: np.ndarray
    spread: np.ndarray

    def describe(self, texts: pa.Array) -> dict:
        """Return each line's probability of being good, and the length-weighted mean per text."""
        features, lengths, bounds = extract_line_features(texts)
        line_scores = self.crf.marginals(
            _build_context_features(features, bounds, self.mean, self.spread), bounds
        )
        weighted_sums = np.bincount(
            parent_indices(bounds), line_scores * lengths, len(texts)
        )
        return {
            "score": np.minimum(
                weighted_sums / np.maximum(segment_sums(lengths, bounds), 1), 1.0
            ),
            "line_scores": pa.ListArray.from_arrays(bounds, line_scores),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 150_000,
    penalty: float = 0.2,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train on documents that `labels` marks as good (1) or bad (0), using text features only.

    Features are computed on the executors and the model is fitted in a single process. Whole
    documents are sampled in id-hash order, up to `max_documents` documents or `max_lines` lines.
    Each line inherits its document's label, and each chain concatenates several documents so that
    the CRF also sees transitions between good and bad lines and learns their weights.

    Null labels, conflicting labels and labels without an id are dropped, and duplicate rows count
    once. If there are no labelled lines, the model scores every line 0.5.
    """
    label = F.col(label_column).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    texts = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .join(F.broadcast(sampled_labels), "id")
    )
    features_df = annotate(
        texts, "text", "n_lines long, features binary", _extract_training_features
    )
    with ScratchSpace(docs.sparkSession, "quality-sample") as scratch:
        sample = scratch.keep(
            features_df.drop("text").filter(F.col("n_lines").between(1, max_lines))
        )
        return _fit(
            limit_to_line_budget(sample, max_lines).toArrow().sort_by("so_far"), penalty
        )


def limit_to_line_budget(sample: DataFrame, max_lines: int) -> DataFrame:
    """Return the distinct documents that fit in `max_lines`, with a running line total ``so_far``.

    The window excludes the features and covers at most `max_lines` rows, since every document has
    at least one line. It therefore stays small regardless of text length or duplicate ids.
    """
    join_keys = ["id", "digest"]
    sort_keys = [F.xxhash64("id"), *join_keys]
    sample = sample.withColumn("digest", F.xxhash64("features"))
    within_budget = (
        sample.select(*join_keys, "n_lines")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_lines)
        .select(
            *join_keys,
            F.sum("n_lines").over(Window.orderBy(*sort_keys)).alias("so_far"),
        )
        .filter(F.col("so_far") <= max_lines)
    )
    return sample.join(F.broadcast(within_budget), join_keys).drop("digest").distinct()


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``line_scores`` and their length-weighted mean, ``score``, without a shuffle.

    A line's score is the probability that it is good; lines without words are skipped. Null, empty
    and blank texts score 0. Each row is scored independently and in full. Existing columns with
    these names are overwritten.
    """
    return annotate(
        docs, text_column, "score double, line_scores array<double>", model.describe
    )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract language-independent surface features for each line that contains a word.

    The last feature is a confidence weight for the others.
    """
    lines = split_lines(texts)
    trimmed_lines = pc.ascii_trim_whitespace(lines.distinct).take(lines.codes)
    data, byte_bounds = to_byte_array(trimmed_lines)
    words = split_words(trimmed_lines)
    word_lengths = words.spread(pc.utf8_length(words.distinct))
    lengths = pc.utf8_length(trimmed_lines).to_numpy()

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.bounds) / words.counts

    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[words.bounds[:-1]] = False
    distinct_word_lines, _ = value_counts(words.codes, words.bounds)
    # Missing end punctuation suggests a menu entry or similar, but only when the line is short.
    is_unterminated = ~np.isin(data[byte_bounds[1:] - 1], list(b".?!\"'"))
    columns = [
        *np.sqrt(_count_byte_classes(data, byte_bounds) / np.diff(byte_bounds)),
        np.log1p(lengths),
        1 / words.counts,
        np.log(mean_per_line(word_lengths)),
        mean_per_line(word_lengths <= 3),
        mean_per_line(word_lengths >= 15),
        mean_per_line(repeats_previous),
        mean_per_line(in_repeated_window(words.codes, words.bounds[lines.bounds], 4)),
        np.bincount(distinct_word_lines, minlength=len(trimmed_lines)) / words.counts,
        is_duplicate_in_list(lines.codes, lines.bounds),
        is_unterminated / words.counts,
        lengths / (lengths + _HALF_CONFIDENCE_CHARS),
    ]
    return LineFeatures(
        np.column_stack(columns).astype(np.float32), lengths, lines.bounds
    )


def _count_byte_classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix of byte counts with one row per byte class and one column per line."""
    lookup_table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, 1):
        lookup_table[list(members)] = class_id
    class_ids = np.frombuffer(
        data.tobytes().translate(lookup_table.tobytes()), np.uint8
    )
    positions_by_class = (
        np.flatnonzero(class_ids == class_id)
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    )
    return np.array(
        [
            np.diff(np.searchsorted(positions, bounds))
            for positions in positions_by_class
        ]
    )


def _build_context_features(
    features: np.ndarray, bounds: np.ndarray, mean: np.ndarray, stddev: np.ndarray
) -> np.ndarray:
    """Stack the standardised features of the current, previous and next line, plus a bias term.

    At the start and end of a text, the current line replaces the missing neighbour.
    """
    features = (features - mean) / stddev * features[:, -1:]
    line_indices = np.arange(len(features))
    text_indices = parent_indices(bounds)
    prev_features = features[np.maximum(line_indices - 1, bounds[text_indices])]
    next_features = features[np.minimum(line_indices + 1, bounds[text_indices + 1] - 1)]
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


def _extract_training_features(texts: pa.Array) -> dict:
    features, _, bounds = extract_line_features(texts)
    return {
        "n_lines": np.diff(bounds),
        "features": to_binary_array(features.ravel(), bounds * NUM_LINE_FEATURES),
    }


def _fit(sample: pa.Table, penalty: float) -> QualityModel:
    data, _ = to_byte_array(sample["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, NUM_LINE_FEATURES)
    labels = np.repeat(sample["label"].to_numpy(), sample["n_lines"].to_numpy())
    bounds = bounds_from_counts(sample["n_lines"].to_numpy())
    chain_bounds = np.append(bounds[:-1:_DOCUMENTS_PER_CHAIN], len(features))
    scaling_sample = (
        features if len(features) else np.ones((1, NUM_LINE_FEATURES), np.float32)
    )
    mean = np.average(scaling_sample, axis=0, weights=scaling_sample[:, -1])
    variance = np.average(
        (scaling_sample - mean) ** 2, axis=0, weights=scaling_sample[:, -1]
    )
    stddev = np.maximum(np.sqrt(variance), _MIN_STDDEV)
    crf = fit_chain_crf(
        _build_context_features(features, bounds, mean, stddev),
        labels,
        chain_bounds,
        penalty,
    )
    return QualityModel(crf, mean, stddev)
