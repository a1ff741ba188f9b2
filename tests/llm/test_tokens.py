"""Tests for token count and ID parity with the tokenizers library, and token file round trips."""

import heapq
import itertools
import json
import tracemalloc
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows
from tillbook.llm import arrays, tokenizing
from tillbook.llm.huffman import HuffmanCode, code_lengths
from tillbook.llm.queries import BYTE_TOKENIZER
from tillbook.llm.token_counts import TokenCounter, count_merges, count_tokens
from tillbook.llm.token_files import TokenFile, read_token_files, write_token_files
from tillbook.llm.tokenizing import Encoder, get_tokenizer_path
from tillbook.storage.files import open_file

FRAGMENTS = [*" \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000'.*1aZ\u0301Σ中🙂"]
FRAGMENTS += [" ", "'s", "the", "\0 a\1", "<|endoftext|>"]
library, counter, encoder = map(cache, (Tokenizer.from_file, TokenCounter, Encoder))


def reference_token_ids(tokenizer_path, text):
    return library(tokenizer_path).encode(text or "", add_special_tokens=False).ids


def write_modified_tokenizer(output_dir, **overrides):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    for section, override in overrides.items():
        config[section] |= override
    (path := output_dir / "altered.json").write_text(json.dumps(config))
    return str(path)


def test_merges_apply_by_lowest_rank_then_leftmost_position():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges([], {}) == 0


@settings(max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_counts_and_ids_match_reference_for_arbitrary_text(tokenizer_file, texts):
    counts = counter(tokenizer_file).describe(pa.array(texts))["n_tokens"]
    assert counts.tolist() == [
        len(reference_token_ids(tokenizer_file, text)) for text in texts
    ]
    encoded = encoder(tokenizer_file, 2).describe(pa.array(texts))["ids"].to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        [*reference_token_ids(tokenizer_file, text), 2] for text in texts
    ]


def test_count_tokens_handles_edge_cases_without_shuffle(spark, plan_of):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS, "n_tokens", "other"), tokenizer_path
    )
    assert counts_df.columns == ["doc_id", "text", "n_tokens", "other", "n_bytes"]
    assert sorted_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sorted_rows(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(tokenizer_path, text)),
        )
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_tokens(documents(spark, []), tokenizer_path).isEmpty()
    assert "Exchange" not in plan_of(
        count_tokens(spark.range(1).toDF("text"), tokenizer_path)
    )


def test_counts_are_correct_with_hash_collisions_and_full_cache(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 500)
    monkeypatch.setattr(arrays, "xxh3_64_intdigest", len)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    token_counter = TokenCounter(tokenizer_path)
    for _, text in EDGE_CASE_ROWS[1:]:
        assert token_counter.describe(pa.array([text]))["n_tokens"] == len(
            reference_token_ids(tokenizer_path, text)
        )


@pytest.mark.parametrize("hash_of", [len, zlib.crc32])
def test_ids_are_correct_with_slot_collisions_and_high_load_factor(
    monkeypatch, hash_of
):
    monkeypatch.setattr(tokenizing, "_SLOTS", 64)
    monkeypatch.setattr(arrays, "xxh3_64_intdigest", hash_of)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    token_encoder = Encoder(tokenizer_path, 2)
    for start in range(0, 300, 10):
        text = " ".join(f"the {number}" for number in range(start, start + 20))
        (ids,) = token_encoder.describe(pa.array([text]))["ids"].to_pylist()
        assert np.frombuffer(ids, "<u2").tolist() == [
            *reference_token_ids(tokenizer_path, text),
            2,
        ]


def test_cache_lookup_does_not_copy_or_recompute_entries():
    chunk_cache = tokenizing.ChunkCache(
        library(get_tokenizer_path(BYTE_TOKENIZER)), pa.int64()
    )
    chunk_cache.look_up(pa.array(["7"]), lambda misses: [-7])
    for numbers in (range(200_000), range(200_000, 200_010)):
        chunk_cache.look_up(
            pa.array(map(str, numbers)), lambda misses: [1] * len(misses)
        )
    tracemalloc.start()
    try:
        _, values = chunk_cache.look_up(
            pa.array(["7", "new"]), lambda misses: [0] * len(misses)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert values.to_pylist() == [-7, 0]
    assert peak_bytes < 100_000


def test_plain_words_use_tokenizer_model_fast_path(monkeypatch):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    text = "Plain wörds í łódź λόγος слово"
    monkeypatch.delattr(Encoder, "_ids_of")
    (ids,) = Encoder(tokenizer_path, 2).describe(pa.array([text]))["ids"].to_pylist()
    assert np.frombuffer(ids, "<u2").tolist() == [
        *reference_token_ids(tokenizer_path, text),
        2,
    ]


def test_ids_match_reference_for_letters_and_symbols_inside_words(tokenizer_file):
    text = " ".join(
        f"a{chr(code_point)}b {chr(code_point) * 2}" for code_point in range(0x600)
    )
    (ids,) = encoder(tokenizer_file, 2).describe(pa.array([text]))["ids"].to_pylist()
    assert np.frombuffer(ids, "<u2").tolist() == [
        *reference_token_ids(tokenizer_file, text),
        2,
    ]


def test_added_token_is_matched_inside_plain_word(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    tokenizer_path = f"{tmp_path}/added.json"
    tokenizer.add_tokens(["illboo"])
    tokenizer.save(tokenizer_path)
    (ids,) = (
        Encoder(tokenizer_path, 2).describe(pa.array(["a tillbook"]))["ids"].to_pylist()
    )
    assert np.frombuffer(ids, "<u2").tolist() == [
        *reference_token_ids(tokenizer_path, "a tillbook"),
        2,
    ]


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        TokenCounter(write_modified_tokenizer(tmp_path, model={"dropout": 0.5}))


def test_prefix_space_tokenizer_encodes_text_without_chunking(spark, tmp_path):
    tokenizer_path = write_modified_tokenizer(
        tmp_path, pre_tokenizer={"add_prefix_space": True}
    )
    docs_df = documents(spark, [(1, "two\nlines here")])
    encoded = Encoder(tokenizer_path, end_id=70_000).encode(docs_df).first()
    assert np.frombuffer(encoded.ids, "<u4").tolist() == [
        *reference_token_ids(tokenizer_path, encoded.text),
        70_000,
    ]


@given(st.lists(st.integers(1, 50), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    candidates = (
        lengths
        for lengths in itertools.combinations_with_replacement(
            range(1, max_length + 1), len(counts)
        )
        if sum(2.0**-length for length in lengths) <= 1
    )
    min_cost = min(
        np.dot(lengths, sorted(counts, reverse=True)) for lengths in candidates
    )
    lengths = code_lengths(np.array([0, *counts]), max_length)
    assert (lengths[0], np.dot(lengths[1:], counts)) == (0, min_cost)
    assert lengths.max() <= max_length and (0.5 ** lengths[1:]).sum() == 1


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1000, 500)
    weights, cost = sorted(counts.tolist()), 0
    while len(weights) > 1:
        heapq.heappush(
            weights, merged := heapq.heappop(weights) + heapq.heappop(weights)
        )
        cost += merged
    assert np.dot(code_lengths(counts, 24), counts) == cost
    with pytest.raises(ValueError, match="can't code 500 ids"):
        code_lengths(counts, 8)


def test_codes_are_canonical():
    data, checkpoints = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.arange(4), 2
    )
    assert f"{int.from_bytes(data):032b}" == "10" + "0" + "110" + "111" + "0" * 23
    assert checkpoints.tolist() == [0, 3]


@given(st.lists(st.integers(0, 39), min_size=1, max_size=300), st.integers(1, 20))
def test_blocks_decode_independently(ids, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 12))
    data, checkpoints = code.encode(np.array(ids), block_size)
    reversed_blocks = code.decode(data, checkpoints[::-1], block_size).reshape(
        -1, block_size
    )
    assert reversed_blocks[::-1].ravel()[: len(ids)].tolist() == ids


def test_token_files_round_trip_edge_case_rows_in_order(spark, tmp_path):
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    output_dir = tmp_path / "token files"
    docs_df = documents(spark, EDGE_CASE_ROWS, "ids", "n_tokens", "start")
    write_token_files(docs_df, str(output_dir), tokenizer_path, end_id=2)

    def sort_key(row):
        doc_id, ids = row
        return doc_id is not None, doc_id or 0, zlib.crc32(ids.astype("<u2").tobytes())

    rows = [
        (doc_id, np.array([*reference_token_ids(tokenizer_path, text), 2], "<u4"))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    rows.sort(key=sort_key)
    offsets = itertools.accumulate((len(ids) for _, ids in rows), initial=0)
    assert sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    ) == [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, ids), offset in zip(rows, offsets)
    ]

    files = sorted(output_dir.glob("*.huff"), key=lambda path: path.stat().st_size)
    assert len(files) > 1
    with open_file(str(files[-1])) as stream:
        token_file = TokenFile(stream)
        all_id_bytes = b"".join(
            ids for batch in token_file.documents() for ids in batch["ids"].to_pylist()
        )
        assert (
            token_file.ids(65_000, 66_001).tobytes()
            == all_id_bytes[4 * 65_000 : 4 * 66_001]
        )
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(files[-1].read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), tokenizer_path, end_id=2)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_token_files_round_trip_corpus_without_text(spark, tmp_path, rows):
    write_token_files(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), 2
    )
    actual = sorted(read_token_files(spark, str(tmp_path)).collect())
    assert actual == [(doc_id, doc_id - 1, 1, b"\2\0\0\0") for doc_id, _ in rows]
