"""Tests for round-tripping pages through WARC files and grouping records into captures."""

import gzip
import re
from datetime import UTC, datetime

import pytest

from tests.llm.corpus import LONG_TEXT, sorted_rows
from tillbook.llm.captures import assemble_captures
from tillbook.llm.warc import read_records, write_archives

NOON = datetime(2025, 6, 24, 12, tzinfo=UTC)
PAGE_COLUMNS = "page_id long, url string, html string, payload int, digest int"

# Synthetic data: a page body that resembles a WARC record, and URLs that could corrupt a header.
FAKE_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\né"
)
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://example.org/a?b#c", LARGE),
    (2, "http://example.org/ü b\r\nWARC-Type: metadata", LARGE),
    (3, "http://[broken", LARGE),
    (3, "http://[broken", LARGE),
    (None, "http://example.org/", LARGE),
    (4, None, SMALL),
    (5, "", SMALL),
    (6, "http://example.org/", None),
    (7, "http://example.org/", FAKE_WARC_RECORD),
    (7, "http://example.org/", LONG_TEXT),
]


def record(record_type, record_id, *concurrent_ids, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"Content-Length:\r\n {len(block)}",
    ]
    lines += [f"WARC-Record-ID: {record_id}"] * bool(record_id)
    lines += [
        f"WARC-Concurrent-To: {concurrent_id}" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path
):
    output_dir = tmp_path / "web archive"
    pages_df = spark.createDataFrame([(*page, 0, 0) for page in PAGES], PAGE_COLUMNS)
    write_archives(pages_df, str(output_dir), NOON)
    records_df = read_records(spark, str(output_dir))
    captures = {row.capture_id: row for row in assemble_captures(records_df).collect()}

    def get_page_id(capture):
        (metadata,) = capture.metadata
        return int(metadata.payload.split()[1]) if metadata.payload else None

    def summarize_capture(capture):
        original = captures[capture.response.refers_to or capture.capture_id]
        record_type = capture.response.record_type
        html = original.response.payload.decode()
        return get_page_id(capture), record_type, get_page_id(original), html

    assert sorted_rows(map(summarize_capture, captures.values())) == sorted_rows(
        (
            (page_id, "revisit", 3, html)
            if html == LARGE and page_id != 3
            else (page_id, "response", page_id, html or "")
        )
        for page_id, _, html in set(PAGES)
    )
    captures_by_page = {get_page_id(capture): capture for capture in captures.values()}
    (request,) = captures_by_page[1].requests
    assert request.http_head == "GET /a?b HTTP/1.1\r\nHost: example.org"
    assert request.date == "2025-06-24T12:00:00Z"
    assert captures_by_page[2].response.target_uri.endswith(
        ".org/%C3%BC%20b%0D%0AWARC-Type:%20metadata"
    )
    assert captures_by_page[4].response.target_uri == "about:blank"

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert archive_bytes.count(LARGE.encode()) == 1
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", archive_bytes)
    assert len(record_ids) == len(set(record_ids)) == 3 * len(captures)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir), NOON)


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_COLUMNS), str(tmp_path), NOON)
    assert assemble_captures(read_records(spark, str(tmp_path))).isEmpty()


def test_concurrent_to_links_resolve_in_both_directions_and_across_files(
    spark, tmp_path
):
    hot_key_records = [record("metadata", f"crowd{n}", "popular") for n in range(40)]
    first_file_records = [
        record("warcinfo", "info"),
        record("request", "a-request"),
        record("metadata", "a-note", "a-request"),
        record("request", "b-request", "b", "lost"),
        record("request", "b-request", "b", "lost"),
        record("metadata", "shared-note", "b", "a"),
        record("metadata", "failure-note", "unanswered"),
        record("metadata", "stray-note", "lost"),
    ]
    second_file_records = [
        record("response", "a", "a-request"),
        record("revisit", "b"),
        record("request", "unanswered"),
        record("resource", None),
        record("response", "popular"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(first_file_records + hot_key_records))
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_file_records))
    )
    records_df = read_records(spark, str(tmp_path)).selectExpr(
        "*", "1 id", "2 record", "3 capture_id"
    )
    captures = assemble_captures(records_df, records_per_row=10).collect()

    def summarize_capture(capture):
        linked_ids = [
            linked.record_id for linked in capture.requests + capture.metadata
        ]
        return capture.response and capture.response.record_type, *linked_ids

    hot_key_parts = [capture for capture in captures if capture.capture_id == "popular"]
    other_summaries = [
        summarize_capture(capture)
        for capture in captures
        if capture not in hot_key_parts
    ]
    assert sorted_rows(other_summaries) == sorted_rows(
        [
            ("response", "a-request", "a-note", "shared-note"),
            ("revisit", "b-request"),
            (None, "unanswered", "failure-note"),
            (None, "stray-note"),
            ("resource",),
        ]
    )
    assert [part.part for part in hot_key_parts if part.response] == [0]
    assert (len(hot_key_parts), sum(len(part.metadata) for part in hot_key_parts)) == (
        5,
        40,
    )


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("response", "a", block=b"0123456789")[:-8]
    )
    with pytest.raises(Exception, match="cut.warc can't be read"):
        read_records(spark, str(tmp_path)).collect()
