"""Test the persisted language model against an in-memory Kneser-Ney reference implementation."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, tokenize_words
from tillbook.llm import arrays, files, kneser_ney, tallies
from tillbook.llm.hash_arrays import HashTable, shard_of
from tillbook.llm.kneser_ney import (
    LanguageModel,
    estimate_discounts,
    train_language_model,
)
from tillbook.llm.perplexity import score_perplexity

START, END = "<start >", "<end >"
BOUNDARY_VALUES = [
    0,
    1,
    255,
    256,
    2**16 - 1,
    2**16,
    2**32 - 1,
    2**32,
    2**64 - 2,
    2**64 - 1,
]
WORD_PARTS = [
    *" \t\n\v\f\r\0\x08\x0e\x1f\x85\u00a0ab中",
    "a" * 7,
    "a" * 8,
    "a" * 15,
    "a" * 16,
]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.kept = {}
        self.total = defaultdict(int)
        self.set_aside = defaultdict(float)
        for _ in range(order):
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.set_aside[ngram[:-1]] += count - self.kept[ngram]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenize_words(text, lower=True) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.chance(ngram[1:])
        context = ngram[:-1]
        if context not in self.total:
            return backoff_prob
        return (
            self.kept.get(ngram, 0) + self.set_aside[context] * backoff_prob
        ) / self.total[context]

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def assert_scores(scored_df, reference, rows):
    metric_columns = ("n_tokens", "n_known", "base_score", "score", "perplexity")
    actual = scored_df.select("text", *metric_columns).collect()
    assert Counter(row.text for row in actual) == Counter(text for _, text in rows)
    for text, *scores in actual:
        assert scores == pytest.approx(reference.scores(text), rel=1e-9)


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(5, 1, 90, 0)
        == (0.5, 1.0, 1.5)
    )


def test_reference_probabilities_sum_to_one_in_any_context():
    reference = ReferenceModel([generate_text(1, 3000), None], 3)
    for context in ((START, START), ("ba", "ke"), ("unseen", "li"), ("ba", "unseen")):
        probabilities = [
            reference.chance((*context, word)) for word in (*reference.words, "unknown")
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_edge_case_scores_match_with_and_without_memory_mapping(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tallies, "ITEMS_HELD", 100)
    monkeypatch.setattr(tallies, "BITS_PER_SHUFFLE", 2)
    conflicting_columns = ("score", "n_tokens", "shard", "row", "ids")
    train_language_model(
        documents(spark, EDGE_CASE_ROWS, *conflicting_columns), str(tmp_path), 3, 10_000
    )
    model = LanguageModel.load(str(tmp_path))
    reference = ReferenceModel([t for _, t in EDGE_CASE_ROWS], 3)
    assert (model.tokens, model.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )
    assert model.gram_shard_bits > model.unigram_shard_bits > 0

    rows = [*EDGE_CASE_ROWS, (20, generate_text(20, 500)), (21, "never seen before")]
    docs = documents(spark, rows, *conflicting_columns)
    assert_scores(score_perplexity(docs, model), reference, rows)
    assert_scores(score_perplexity(docs, model, max_mapped_tokens=0), reference, rows)
    assert score_perplexity(documents(spark, []), model).isEmpty()
    with pytest.raises(FileExistsError):
        train_language_model(docs, str(tmp_path))


def test_word_table_scales_with_vocabulary_not_corpus_size(spark, tmp_path):
    texts = [" ".join(f"w{i}" for i in range(250))] * 30
    model = train_language_model(
        documents(spark, list(enumerate(texts))), str(tmp_path), 2, 100
    )
    assert len(list((tmp_path / "words").iterdir())) == 4 < 2**model.unigram_shard_bits
    rows = [(1, texts[0]), (2, "w7 w3 unseen")]
    assert_scores(
        score_perplexity(documents(spark, rows), model), ReferenceModel(texts, 2), rows
    )


@pytest.mark.parametrize(
    "order, texts", [(1, ["a b a"]), (4, ["a b c a b c a", "b"]), (2, [])]
)
def test_supports_other_ngram_orders_and_empty_corpus(spark, tmp_path, order, texts):
    model = train_language_model(
        documents(spark, list(enumerate(texts))), str(tmp_path), order
    )
    rows = [(1, "a b c a x"), (2, None)]
    assert_scores(
        score_perplexity(documents(spark, rows), model),
        ReferenceModel(texts, order),
        rows,
    )


@settings(max_examples=25)
@given(st.integers(0, 3000), st.integers(0, 3), st.sampled_from([4, 8]))
def test_hash_table_finds_only_stored_keys(
    tmp_path_factory, size, shard_bits, key_bytes
):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size + 50, np.uint64)
    values = rng.integers(0, 2 ** (size % 40 + 1), (len(keys), 2))
    values[size:] = 0
    table = HashTable(str(tmp_path_factory.mktemp("table")), shard_bits, key_bytes)
    order = np.argsort(keys[:size])
    for shard in range(2**shard_bits):
        shard_indices = order[shard_of(keys[order], shard_bits) == shard]
        table.write(shard, keys[shard_indices], values[shard_indices].T)
    assert table.find(keys).tolist() == values.tolist()


def test_hash_table_deduplicates_keys_before_lookup(tmp_path, monkeypatch):
    table = HashTable(str(tmp_path), 0, key_bytes=8)
    lookups = []
    table.write(0, np.array([5, 9], np.uint64), np.array([[50, 90]]))
    find_in = table.find_in
    monkeypatch.setattr(
        table,
        "find_in",
        lambda shard, keys: lookups.extend(keys) or find_in(shard, keys),
    )
    assert (
        table.find(np.array([9, 7, 5] * 100, np.uint64)).tolist()
        == [[90], [0], [50]] * 100
    )
    assert lookups == [5, 7, 9]


def test_merged_blocks_use_smallest_integer_dtypes():
    words = np.arange(1000, dtype=np.uint64)
    item_counts = tallies.ItemCounts(
        np.array([words, words % 7]), np.ones((5, 1000), np.uint64)
    )
    blocks = tallies.to_blocks([item_counts, item_counts], shard_bits=2)
    _, merged = tallies.merge_counts(list(tallies._iter_block_counts(blocks, (2, 5))))
    assert [column.itemsize for column in (*merged.items, *merged.counts)] == [
        2,
        1,
        1,
        1,
        1,
        1,
        1,
    ]


@given(
    st.lists(
        st.tuples(
            *[st.sampled_from(BOUNDARY_VALUES)] * 2,
            st.sampled_from(BOUNDARY_VALUES[:-2]),
        ),
        min_size=1,
    )
)
def test_merged_counts_are_exact_at_integer_dtype_boundaries(rows):
    expected, per_row_counts = Counter(), []
    for row in rows:
        expected[row[:2]] += row[2]
        *items, count = (np.array([value], np.min_scalar_type(value)) for value in row)
        per_row_counts.append(tallies.ItemCounts(items, [count]))
    for shard_bits in (0, 1, 10):
        blocks = [
            *tallies.to_blocks(per_row_counts[::2], shard_bits),
            *tallies.to_blocks(per_row_counts[1::2], 0),
        ]
        _, (items, (counts,)) = tallies.merge_counts(
            list(tallies._iter_block_counts(blocks, (2, 1)))
        )
        actual = zip(zip(*(column.tolist() for column in items)), counts.tolist())
        assert sorted(actual) == sorted(expected.items())


@given(st.lists(st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 2**64 - 1)))
def test_sort_hashes_is_stable_and_compares_all_64_bits(values):
    hashes = np.array(values, np.uint64)
    sorted_hashes, order = arrays.sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(values)
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()


@given(st.lists(st.lists(st.sampled_from(WORD_PARTS)).map("".join)))
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    hashes, bounds = arrays.hash_words(pa.array(["sliced off", *texts])[1:])
    assert np.diff(bounds).tolist() == [len(tokenize_words(text)) for text in texts]
    words = [word for text in texts for word in tokenize_words(text)]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_legacy_model_without_version_scores_correctly(spark, tmp_path, monkeypatch):
    rows = [(1, generate_text(1, 200)), (2, None)]
    with monkeypatch.context() as patch:
        patch.setattr(kneser_ney, "_VERSION", 1)
        metadata = train_language_model(
            documents(spark, rows), str(tmp_path), 2
        )._asdict()
    del metadata["version"]
    (tmp_path / "model.json").write_text(json.dumps(metadata))
    scored_df = score_perplexity(
        documents(spark, rows), LanguageModel.load(str(tmp_path))
    )
    assert_scores(scored_df, ReferenceModel([text for _, text in rows], 2), rows)


def test_map_file_downloads_remote_file_once(tmp_path, monkeypatch):
    (tmp_path / "shard").write_bytes(b"stored")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    locate = files.locate
    remote_locations = {"far": (remote_fs, "shard")}
    monkeypatch.setattr(
        files, "locate", lambda path: remote_locations.get(path) or locate(path)
    )
    monkeypatch.setattr(
        files.SparkFiles, "getRootDirectory", lambda: str(tmp_path / "executor")
    )
    assert files.map_file("far") == files.map_file("far") == b"stored"
    assert len(list((tmp_path / "executor").iterdir())) == 1
