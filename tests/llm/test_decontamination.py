"""Test benchmark contamination detection against a brute-force edit distance search."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    generate_text,
)
from tillbook.llm.cgk import closest_match
from tillbook.llm.decontamination import BenchmarkIndex, MatchTolerance, find_leaks

ITEM_COLUMNS = "item_id long, text string"


def generate_words(seed, count):
    return generate_text(seed, count).lower().replace(".", "").split()


def edit_distances_by_end(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_vector_distance_matches_dynamic_programming(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert closest_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_search_meets_recall_target_without_false_positives():
    rng = random.Random(0)
    tolerance = MatchTolerance()
    items = [generate_words(size, size) for size in (6, 10, 15, 25, 40, 64, 65, 150)]
    index = BenchmarkIndex(range(len(items)), pa.array(map(" ".join, items)), tolerance)
    trials = []
    for trial in range(600):
        words = list(items[item_id := trial % len(items)])
        for _ in range(tolerance.edits(len(words)) + (trial % 5 == 0) * 3):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["changed"], ["added", words[pos]]])
        prefix, suffix = (
            generate_words(-trial - offset, rng.choice([0, 40]))
            for offset in (1000, 2000)
        )
        trials.append((item_id, prefix + words + suffix))

    results = index.search(pa.array(" ".join(words) for _, words in trials))
    num_expected = num_detected = 0
    for (item_id, words), leaks in zip(trials, results):
        edits = min(edit_distances_by_end(items[item_id], words))
        within_tolerance = edits <= tolerance.edits(len(items[item_id]))
        reported = [(leak["item_id"], leak["edits"]) for leak in leaks]
        assert reported in ([], [(item_id, edits)] * within_tolerance)
        num_expected = num_expected + within_tolerance
        num_detected = num_detected + len(leaks)
    assert 450 < num_expected < 600
    assert num_detected >= 0.98 * num_expected


@pytest.mark.parametrize("bytes_per_pass", [10**6, 250])
def test_find_leaks_handles_edge_case_documents_and_items(spark, bytes_per_pass):
    # The Chinese question is synthetic, like the rest of the test data.
    first = generate_text(50, 20)
    second = generate_text(51, 30)
    chinese = "这条河的源头在哪座山上"
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, chinese),
        (4, None),
        (5, ""),
        (6, "One"),
    ]
    halves = first.split("\n")
    leak_cases = [
        (20, first, [(1, 0, 20)]),
        (
            21,
            f"“{first.upper().replace(' ', ',  ')}” {second}",
            [(None, 0, 50), (1, 0, 20)],
        ),
        (22, f"{LONG_TEXT} {halves[0]} aside {halves[1]}", [(1, 1, 40_021)]),
        (23, f"问：{chinese}？", [(3, 0, 12)]),
        (24, halves[0], []),
        (25, halves[1], []),
    ]
    expected = leak_cases + [(*row, []) for row in EDGE_CASE_ROWS]
    docs = documents(
        spark, [row[:2] for row in expected], "leaks", "item_id", partitions=1
    )
    benchmark = spark.createDataFrame(items, ITEM_COLUMNS)
    results = find_leaks(docs, benchmark, bytes_per_pass=bytes_per_pass).collect()
    assert all(row.contaminated == bool(row.leaks) for row in results)
    actual = [(*row[:2], list(map(tuple, row.leaks))) for row in results]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_find_leaks_handles_empty_inputs_and_rejects_invalid_tolerance(spark):
    empty_df, one_row_df = (
        spark.createDataFrame(rows, ITEM_COLUMNS)
        for rows in ([], [(1, generate_text(1, 9))])
    )
    assert [row.contaminated for row in find_leaks(one_row_df, empty_df).collect()] == [
        False
    ]
    assert find_leaks(empty_df, one_row_df).isEmpty()
    with pytest.raises(ValueError, match="can't search"):
        find_leaks(one_row_df, one_row_df, MatchTolerance(edit_percent=50))
