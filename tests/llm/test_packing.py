"""Test that sequence packing places every token exactly once and keeps padding low."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows
from tillbook.llm import packing
from tillbook.llm.packing import (
    Span,
    balance_windows,
    pack_windows,
    list_pieces,
    pack_documents,
    fill_window_gaps,
)
from tillbook.llm.queries import WORD_TOKENIZER
from tillbook.llm.tokenizing import get_tokenizer_path


def test_balance_windows_matches_known_karmarkar_karp_results():
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


@given(st.integers(0, 1000), st.integers(2, 6))
def test_balance_windows_matches_naive_karmarkar_karp(seed, num_windows):
    lengths = random.Random(seed).sample(range(1, 10**12), 25)
    partitions = [[0] * (num_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(map(sum, zip(left, reversed(right)))))
    assert [load for load, _ in balance_windows(lengths, num_windows)] == partitions[0]


@given(st.lists(st.integers(1, 20), max_size=80))
def test_pack_windows_assigns_every_piece_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(i for window in windows for i in window) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in window) <= 20 for window in windows)


def test_padding_is_low_for_realistic_length_distribution():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 3000).astype(int) % 4096 + 1
    ).tolist()
    # Karmarkar-Karp balances loads to within about one short piece, which bounds padding per window.
    num_windows = len(pack_windows(lengths, 4096))
    assert 4096 - sum(lengths) / num_windows < np.quantile(lengths, 0.05) < 0.04 * 4096


def test_edge_case_pieces_stay_intact_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 400)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    capacity = 256
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            expected.append((doc_id, start, len(piece), len(ids), piece.tobytes()))

    def pack(docs):
        return list_pieces(
            pack_documents(docs, tokenizer_path, 2, capacity, max_padding=1)
        ).collect()

    pieces = pack(
        documents(spark, EDGE_CASE_ROWS, "ids", "start", "group", "sequence_id")
    )
    assert sorted_rows((*piece[:4], piece.ids) for piece in pieces) == sorted_rows(
        expected
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == capacity
    reordered_df = documents(spark, EDGE_CASE_ROWS[::-1], partitions=1)
    assert sorted_rows(pack(reordered_df)) == sorted_rows(pieces)
    assert pack(documents(spark, [])) == []


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(0, 20))
def test_gap_filling_preserves_tokens_with_at_most_one_underfilled_window(
    lengths, max_gap
):
    balanced = [
        [Span(i, 0, lengths[i]) for i in window] for window in pack_windows(lengths, 20)
    ]
    windows = fill_window_gaps(balanced, 20, max_gap)
    spans = [span for window in windows for span in window]
    token_positions = sorted(
        (i, start + n) for i, start, length in spans for n in range(length)
    )
    assert token_positions == [
        (i, n) for i, length in enumerate(lengths) for n in range(length)
    ]
    gaps = [20 - sum(span.length for span in window) for window in windows]
    assert all(0 <= gap < 20 for gap in gaps) and all(span.length for span in spans)
    assert sum(gap > max_gap for gap in gaps) <= 1
    assert len(spans) - len(lengths) <= gaps.count(0)


def test_documents_just_over_half_capacity_are_split_to_fill_sequences(spark):
    docs = documents(spark, [(doc_id, "word " * 128) for doc_id in range(100)])
    sequences = pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), 2, capacity=256
    )
    assert sequences.count() == 51


def test_splitting_edge_case_rows_to_fill_sequences_preserves_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 400)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    capacity = 256
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    min_pieces = 0
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
        min_pieces += -(-len(ids) // capacity)

    def pack(docs):
        return list_pieces(pack_documents(docs, tokenizer_path, 2, capacity)).collect()

    pieces = pack(
        documents(spark, EDGE_CASE_ROWS, "ids", "start", "group", "sequence_id")
    )
    actual, sequence_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    assert actual == expected and len(pieces) > min_pieces
    assert max(sequence_lengths.values()) == capacity
    reordered_df = documents(spark, EDGE_CASE_ROWS[::-1], partitions=1)
    assert sorted_rows(pack(reordered_df)) == sorted_rows(pieces)
    assert pack(documents(spark, [])) == []
