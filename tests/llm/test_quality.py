"""Test the line-level quality classifier and the quality rule cascade."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_text,
    tokenize_words,
)
from tillbook.llm.chain_crf import ChainCrf, log_loss
from tillbook.llm.quality_classifier import (
    limit_to_line_budget,
    score_quality,
    train_quality_model,
)
from tillbook.llm.quality_rules import (
    RULES,
    Rule,
    TextBatch,
    apply_rules,
    rank_by_rejections_per_cost,
    order_rules,
    add_text_statistics,
)

# Synthetic corruptions of clean text, each keyed by a rule it violates.
TEXT_CORRUPTIONS = {
    "many_symbols": lambda text: text.replace(" ", "$$ "),
    "shouting": str.upper,
    "few_letters": lambda text: text.replace(" ", " 42 "),
    "one_word_dominates": lambda text: text.replace(" ", " buy "),
    "odd_word_length": lambda text: text.replace(" ", "_" * 14 + " "),
    "repeated_passages": lambda text: f"{text} {text}".replace("\n", " "),
    "repeated_lines": lambda text: f"{text}\n{text}",
    "bullet_list": lambda text: re.sub("(?m)^", "- ", text),
    "teaser_lines": lambda text: text.replace(".", "..."),
    "too_few_words": lambda text: text[:20],
}
JUNK_CORRUPTIONS = list(TEXT_CORRUPTIONS.values())[:4]


def make_random_crf_case():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    return (
        crf,
        rng.normal(size=(9, 3)),
        rng.integers(0, 2, 9),
        np.array([0, 1, 1, 6, 9]),
    )


def test_crf_marginals_and_likelihood_match_brute_force():
    crf, features, labels, bounds = make_random_crf_case()

    def compute_weight(labelling):
        transitions = [labelling[i - 1 : i + 1] for i in range(9) if i not in bounds]
        return np.exp(
            features @ crf.weights @ labelling
            + sum(crf.transitions[t] for t in transitions)
        )

    labellings = list(itertools.product((0, 1), repeat=9))
    weights = np.array([compute_weight(labelling) for labelling in labellings])
    assert crf.marginals(features, bounds) == pytest.approx(
        weights @ labellings / weights.sum()
    )
    loss, _ = log_loss(crf, features, labels, bounds)
    assert loss == pytest.approx(-np.log(compute_weight(tuple(labels)) / weights.sum()))


def test_crf_gradient_matches_finite_differences():
    crf, *data = make_random_crf_case()
    loss, gradient = log_loss(crf, *data)
    for derivative, delta in zip(gradient, 1e-7 * np.eye(7), strict=True):
        perturbed = ChainCrf(
            crf.weights + delta[:3], crf.transitions + delta[3:].reshape(2, 2)
        )
        assert (log_loss(perturbed, *data)[0] - loss) / 1e-7 == pytest.approx(
            derivative, abs=1e-4
        )


@pytest.fixture(scope="module")
def examples():
    """Generate (doc_id, text, quality) rows, one third of which are low quality."""
    texts = enumerate((generate_text(seed, 30 + seed % 50) for seed in range(300)), 100)
    return [
        (n, text, 1) if n % 3 else (n, JUNK_CORRUPTIONS[n % 4](text), 0)
        for n, text in texts
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels = [(doc_id, quality) for doc_id, _, quality in examples[:200]]
    edge_case_labels = [
        (None, 1),
        (4, None),
        (8, 0),
        (8, 1),
        (0, 1),
        (999, 0),
        labels[0],
    ]
    docs = documents(
        spark,
        [row[:2] for row in examples] + EDGE_CASE_ROWS,
        "quality",
        "id",
        "features",
    )
    labels_df = spark.createDataFrame(
        labels + edge_case_labels, "doc_id long, quality int"
    )
    return train_quality_model(docs, labels_df, max_documents=180, max_lines=800)


def test_classifies_held_out_documents_correctly(model, examples):
    _, texts, quality = zip(*examples[200:])
    assert (model.describe(pa.array(texts))["score"] >= 0.7).tolist() == list(
        map(bool, quality)
    )


def test_score_is_fraction_of_text_in_high_quality_lines(model):
    good_text = generate_text(1, 180)
    bad_text = generate_text(2, 60).upper()
    predictions = model.describe(pa.array([f"{good_text}\n{bad_text}"]))
    line_scores = np.array(predictions["line_scores"][0].as_py())
    assert (line_scores[:14] > 0.9).all() and (line_scores[-4:] < 0.1).all()
    assert predictions["score"][0] == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.05
    )


def test_scores_all_edge_case_rows(spark, model):
    scored = score_quality(documents(spark, EDGE_CASE_ROWS, "score"), model).collect()
    assert sorted_rows(row[:2] for row in scored) == sorted_rows(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if not tokenize_words(row.text)} == {0}
    assert all(row.score > 0.9 for row in scored if row.text == LONG_TEXT)
    assert score_quality(documents(spark, []), model).isEmpty()


def test_model_trained_without_labels_returns_neutral_score(spark):
    empty_labels_df = spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    model = train_quality_model(documents(spark, []), empty_labels_df)
    assert model.describe(pa.array(["Any text.\nAt all."]))["score"].tolist() == [0.5]


def test_text_statistics_match_reference_implementation(spark):
    def compute_statistics(text):
        words = tokenize_words(text)
        lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
        ngrams = list(zip(*(words[offset:] for offset in range(5))))
        ngram_counts = Counter(ngrams)
        starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        repeated = {start + offset for start in starts for offset in range(5)}
        num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        return (
            len(words),
            len("".join(words)),
            num_symbols,
            len(lines) - len(set(lines)),
            len(repeated),
        )

    rows = [
        *EDGE_CASE_ROWS,
        (9, "a a a a a a"),
        (10, "a a a a a"),
        (11, "a b c d e x a b c d E"),
    ]
    actual = (
        add_text_statistics(documents(spark, rows, "n_words")).drop("text").collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *compute_statistics(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_corrupted_text_and_accepts_clean_text(rule):
    batch = TextBatch.of(
        pa.array(
            [
                generate_text(1, 100),
                TEXT_CORRUPTIONS[rule.name](generate_text(1, 100)),
                LONG_TEXT,
            ]
        )
    )
    assert rule.rejects(batch).tolist() == [False, True, False]


def test_ranking_ignores_rows_rejected_by_earlier_rules():
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert rank_by_rejections_per_cost(outcomes, [2.0, 1.0, 1.0]) == [1, 2, 0]
    assert rank_by_rejections_per_cost(outcomes, [6.0, 9.0, 1.0]) == [2, 0, 1]
    assert rank_by_rejections_per_cost({}, [3.0, 0.0, 1.0]) == [1, 2, 0]


def test_order_rules_puts_cheap_selective_rule_first(spark):
    def slow_predicate(batch):
        sum(range(3_000_000))
        return batch.words.counts < 10

    rules = [
        Rule("idle", lambda batch: batch.words.counts < 0),
        Rule("slow", slow_predicate),
        RULES[0],
    ]
    ordered = order_rules(documents(spark, EDGE_CASE_ROWS), rules, sample_rows=100)
    assert [rule.name for rule in ordered] == ["too_few_words", "idle", "slow"]


def test_cascade_matches_evaluating_every_rule(spark):
    rows = EDGE_CASE_ROWS + [
        (20, corrupt(generate_text(20, 100))) for corrupt in TEXT_CORRUPTIONS.values()
    ]
    actual = apply_rules(documents(spark, rows, "kept", "verdicts")).collect()
    assert sorted_rows(row[:2] for row in actual) == sorted_rows(rows)
    for row in actual:
        batch = TextBatch.of(pa.array([row.text or ""]))
        failed_rules = [rule.name for rule in RULES if rule.rejects(batch)[0]]
        assert row.kept == (not failed_rules)
        assert row.rejected_by in (failed_rules or [None])
    assert sum(row.kept for row in actual) == 5
    assert apply_rules(documents(spark, [])).isEmpty()


def test_training_sample_fills_line_budget_with_distinct_documents(spark):
    same_id_rows = [(1, 3, bytes([i])) for i in range(50)]
    sample_df = spark.createDataFrame(
        same_id_rows * 2, "id long, n_lines long, features binary"
    )
    selected = limit_to_line_budget(sample_df, max_lines=20).collect()
    assert sorted(row.so_far for row in selected) == [3, 6, 9, 12, 15, 18]
    assert len({row.features for row in selected}) == 6
    assert sorted(
        limit_to_line_budget(sample_df.coalesce(1), max_lines=20).collect()
    ) == sorted(selected)
