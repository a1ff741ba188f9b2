"""Heuristic quality rules, applied as a cascade in which cheap and selective rules come first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    EncodedParts,
    in_repeated_window,
    is_duplicate_in_list,
    split_lines,
    split_words,
    segment_sums,
    value_counts,
)
from tillbook.llm.frames import annotate, sanitise_text, chunk_texts

SYMBOLS = "[#*$%&|<>]"
REPEAT_WIDTH = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class TextBatch(NamedTuple):
    """A batch of texts and their words. Metrics are computed on demand."""

    texts: pa.Array
    words: EncodedParts

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        """Build a batch by splitting `texts` into words."""
        return cls(texts, split_words(texts))

    def only(self, mask: np.ndarray) -> TextBatch:
        """Filter the batch by a boolean `mask`."""
        return TextBatch(self.texts.filter(mask), self.words.of_texts(mask))

    def word_chars(self) -> np.ndarray:
        """Count the code points in each text's words."""
        return self._over_words(pc.utf8_length(self.words.distinct))

    def symbols(self) -> np.ndarray:
        """Count the characters typical of markup and spam in each text."""
        return self._over_words(pc.count_substring_regex(self.words.distinct, SYMBOLS))

    def upper_case_words(self) -> np.ndarray:
        """Count the uppercase words in each text."""
        return self._over_words(pc.utf8_is_upper(self.words.distinct))

    def words_like(self, pattern: str) -> np.ndarray:
        """Count the words in each text that contain a match for the regex `pattern`."""
        return self._over_words(pc.match_substring_regex(self.words.distinct, pattern))

    def repeat_words(self) -> np.ndarray:
        """Count the words covered by n-grams repeated within a text, first occurrence included."""
        codes, _, bounds = self.words
        return segment_sums(in_repeated_window(codes, bounds, REPEAT_WIDTH), bounds)

    def top_word(self) -> np.ndarray:
        """Count the occurrences of each text's most frequent word."""
        max_counts = np.zeros(len(self.texts), np.int64)
        np.maximum.at(max_counts, *value_counts(self.words.codes, self.words.bounds))
        return max_counts

    def _over_words(self, distinct_word_values: pa.Array) -> np.ndarray:
        return segment_sums(self.words.spread(distinct_word_values), self.words.bounds)


class Rule(NamedTuple):
    """A named predicate that flags texts to reject. It must evaluate each text independently."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


def _word_percent_exceeds(
    percent: int, metric: Callable[[TextBatch], np.ndarray]
) -> Callable[[TextBatch], np.ndarray]:
    return lambda texts: 100 * metric(texts) > percent * texts.words.counts


def _line_percent_exceeds(
    percent: int, pattern: str
) -> Callable[[TextBatch], np.ndarray]:
    def rejects(texts: TextBatch) -> np.ndarray:
        lines = split_lines(texts.texts)
        match_counts = segment_sums(
            lines.spread(pc.match_substring_regex(lines.distinct, pattern)),
            lines.bounds,
        )
        return (match_counts > 1) & (100 * match_counts > percent * lines.counts)

    return rejects


def _has_abnormal_word_length(texts: TextBatch) -> np.ndarray:
    n_chars = texts.word_chars()
    n_words = texts.words.counts
    return (n_chars < 2 * n_words) | (n_chars > 15 * n_words)


def _has_excess_duplicate_lines(texts: TextBatch) -> np.ndarray:
    lines = split_lines(texts.texts)
    lengths = lines.spread(pc.utf8_length(lines.distinct))
    dup_lengths = lengths * is_duplicate_in_list(lines.codes, lines.bounds)
    return 100 * segment_sums(dup_lengths, lines.bounds) > 30 * segment_sums(
        lengths, lines.bounds
    )


# Rules for languages with space-delimited words. None requires a word list.
RULES = (
    Rule("too_few_words", lambda texts: texts.words.counts < MIN_WORDS),
    Rule(
        "repeated_passages",
        _word_percent_exceeds(MAX_REPEAT_PERCENT, TextBatch.repeat_words),
    ),
    Rule("repeated_lines", _has_excess_duplicate_lines),
    Rule("one_word_dominates", _word_percent_exceeds(40, TextBatch.top_word)),
    Rule("many_symbols", _word_percent_exceeds(25, TextBatch.symbols)),
    Rule("shouting", _word_percent_exceeds(50, TextBatch.upper_case_words)),
    Rule(
        "few_letters",
        _word_percent_exceeds(40, lambda texts: texts.words_like(r"^\PL+$")),
    ),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("bullet_list", _line_percent_exceeds(90, r"^\s*[-*•]\s")),
    Rule("teaser_lines", _line_percent_exceeds(30, r"(\.\.\.|…)\s*$")),
)


def add_text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A line is a duplicate if it contains a word and equals an earlier line. All five are 0 for null
    or empty text. Each row is measured independently and in full. Existing columns with these
    names are overwritten.
    """

    def compute_statistics(chunk: pa.Array) -> dict:
        texts = TextBatch.of(chunk)
        lines = split_lines(chunk)
        return {
            "n_words": texts.words.counts,
            "word_chars": texts.word_chars(),
            "n_symbols": texts.symbols(),
            "n_dup_lines": segment_sums(
                is_duplicate_in_list(lines.codes, lines.bounds), lines.bounds
            ),
            "n_repeat_words": texts.repeat_words(),
        }

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return annotate(docs, text_column, schema, compute_statistics)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = 2000,
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule in the cascade to reject the text, if any.

    Rules are ordered by profiling about `sample_rows` rows, and each rule only evaluates texts
    that passed the earlier ones. Sampling and timing affect the order, and so which rule is
    reported when several fail, but never ``kept``. Null and empty texts have too few words. Each
    row is evaluated independently and in full. Existing columns with these names are overwritten.
    """
    cascade = order_rules(docs, rules, sample_rows, text_column)

    def evaluate_rules(chunk: pa.Array) -> dict:
        texts = TextBatch.of(chunk)
        remaining = np.arange(len(chunk))
        rejected_by = np.full(len(chunk), None)
        for rule in cascade:
            if len(remaining) and (rejected := rule.rejects(texts)).any():
                rejected_by[remaining[rejected]] = rule.name
                texts = texts.only(~rejected)
                remaining = remaining[~rejected]
        return {"kept": np.equal(rejected_by, None), "rejected_by": rejected_by}

    return annotate(
        docs, text_column, "kept boolean, rejected_by string", evaluate_rules
    )


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int, text_column: str = "text"
) -> list[Rule]:
    """Order `rules` by rejections per second, measured on the executors over a sample of `docs`."""

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_texts(batch.column(0) for batch in batches):
            texts = TextBatch.of(chunk)
            verdicts = []
            seconds = []
            for rule in rules:
                start_time = time.thread_time()
                verdicts.append(rule.rejects(texts))
                seconds.append((time.thread_time() - start_time) / len(chunk))
            rows = np.reshape(verdicts, (len(rules), len(chunk))).T.tolist()
            yield pa.record_batch(
                {
                    "verdicts": pa.array(rows, pa.list_(pa.bool_())),
                    "seconds": pa.array([seconds] * len(rows), pa.list_(pa.float64())),
                }
            )

    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample = docs.sample(fraction=fraction, seed=0).select(sanitise_text(text_column))
    profile_df = sample.mapInArrow(
        profile_rules, "verdicts array<boolean>, seconds array<double>"
    )
    costs = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    outcomes = profile_df.groupBy("verdicts").agg(F.count("*"), costs).collect()
    seconds = [sum(timings[i] for *_, timings in outcomes) for i in range(len(rules))]
    counts = {tuple(verdicts): count for verdicts, count, _ in outcomes}
    return [rules[i] for i in rank_by_rejections_per_cost(counts, seconds)]


def rank_by_rejections_per_cost(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices in cascade order, given the count of each combination of verdicts.

    Ranking is greedy: a rule is credited only for texts that no earlier rule rejects. Ties go to
    the cheaper rule.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)

    def rejections_per_cost(i: int) -> float:
        return sum(n for verdicts, n in outcomes.items() if verdicts[i]) / max(
            costs[i], 1e-9
        )

    while remaining:
        order.append(best := max(remaining, key=rejections_per_cost))
        remaining.remove(best)
        outcomes = {
            verdicts: n for verdicts, n in outcomes.items() if not verdicts[best]
        }
    return order
