"""Test near-duplicate components against a brute-force pairwise comparison."""

import itertools
import random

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
from tillbook.llm import frames, near_duplicates
from tillbook.llm.minhash import NUM_PERMUTATIONS, SimilarityConfig
from tillbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_components


def shingles(text, width):
    words = tokenize_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_components(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    for (doc_id, _), doc_shingles, members in zip(rows, shingle_sets, components):
        yield doc_id, len(doc_shingles), min(
            {rows[i][0] for i in members} - {None}, default=None
        )


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def edge_case_texts():
    rng = random.Random(1)
    original = tokenize_words(generate_text(1, 120))
    for variant in range(60):
        edited = list(original)
        for pos in rng.sample(range(0, 120, 8), rng.randint(0, 5)):
            edited[pos] = rng.choice(["this", "that", f"own{variant}"])
        yield " ".join(edited)
    # A transitive chain where only adjacent texts are similar, then texts that only share a passage.
    yield from (numbered_words(1000 + 9 * step, 1100 + 9 * step) for step in range(20))
    yield from (
        f"{generate_text(2, 100)} {generate_text(100 + n, 10 + n)}" for n in range(20)
    )
    # One pair exactly at the Jaccard threshold (80 of 100 shingles) and one just below it.
    yield from (
        numbered_words(0, 103),
        numbered_words(0, 83),
        numbered_words(500, 603),
        numbered_words(500, 582),
    )
    yield from (
        "two Words",
        "TWO\twords",
        "two words more",
        "É",
        "é",
        LONG_TEXT + " and more",
    )


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 12)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    texts = list(edge_case_texts())
    random.Random(2).shuffle(texts)
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 2**40))
    docs = documents(spark, rows, "row", "node", "kept", "n_shingles")
    actual = near_duplicate_components(
        docs, SimilarityConfig(shingle_words=4)
    ).collect()
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(
        brute_force_components(rows, 4)
    )
    # Two of the three rows with doc_id 8 are exact duplicates.
    assert sorted(row.kept for row in actual if row.doc_id == 8) == [False, True, True]
    assert all(
        row.kept == (row.doc_id == row.component_id)
        for row in actual
        if row.doc_id != 8
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    duplicates = [
        (30, generate_text(8, 60) + " more"),
        (None, generate_text(9, 60)),
        (None, generate_text(10, 60)),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + duplicates, "kept", "row")
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "row"]
    assert sorted_rows(deduped_df.collect()) == sorted_rows(
        (*row, None, None) for row in set(EDGE_CASE_ROWS)
    )


def test_minhash_collision_rate_is_consistent_with_match_threshold():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        numbered_words(100 * pair, 100 * pair + size)
        for pair in range(2000)
        for size in (80, 100)
    ]
    postings = np.array(config.sketch(pa.array(texts))["postings"])
    collisions = (postings[::2] == postings[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * NUM_PERMUTATIONS, rel=0.005)
    assert collisions.var() == pytest.approx(0.8 * 0.2 * NUM_PERMUTATIONS, rel=0.15)
    assert collisions.min() >= config.matches == 79
    assert SimilarityConfig(percent=100).matches == NUM_PERMUTATIONS
