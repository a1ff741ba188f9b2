"""Write pages to WARC 1.1 archives with payload deduplication, and read archives as records."""

from __future__ import annotations

import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.files import create
from tillbook.llm.frames import PORTION_BYTES, sanitise_text
from tillbook.storage import paths
from tillbook.storage.files import locate
from tillbook.storage.scratch import ScratchSpace

RECORD_COLUMNS = (
    "record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, warc_head string, http_head string, "
    "payload binary, file string"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?/?([^#]*)")
_HEADER = re.compile(r"^([\w-]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_WBITS = 31


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    gzip_level: int = 1,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write a request, a response and a metadata record for each page to a new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets
    the response, and the others get a revisit record referencing it. Ties are broken by row hash,
    and null ids sort lowest. The metadata record contains the ``page-id`` unless it is null.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. Rows are deduplicated on id, URL and HTML; other columns are
    ignored. Empty input produces an empty folder. Each task streams one file, with one gzip
    member per record, and a retried task rewrites the same file.
    """
    spark = pages_df.sparkSession
    if paths.list_folder(spark, folder):
        raise FileExistsError(folder)
    paths.make_folder(spark, folder)
    folder = paths.qualify_path(spark, folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages_df = (
        pages_df.select(
            id_column,
            sanitise_text(url_column),
            sanitise_text(html_column).cast("binary"),
        )
        .toDF("page_id", "url", "payload")
        .withColumn("digest", F.sha1("payload"))
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            path = f"{folder}/pages-{TaskContext.get().partitionId():08d}.warc.gz"
            with create(path) as file:
                for batch in chain([first_batch], batches):
                    for page in batch.to_pylist():
                        for record in _build_capture_records(page, warc_date):
                            file.write(zlib.compress(record, gzip_level, _GZIP_WBITS))
            yield pa.record_batch({"file": [path]})

    with ScratchSpace(spark, "revisits") as scratch:
        large_pages_df = pages_df.where(F.octet_length("payload") >= min_revisit_bytes)
        revisits_df = _find_revisits(scratch, large_pages_df.drop("payload"))
        captures_df = pages_df.dropDuplicates(["capture"]).join(
            revisits_df, "capture", "left"
        )
        files_df = captures_df.sortWithinPartitions("capture").mapInArrow(
            write_partition, "file string"
        )
        files_df.write.format("noop").mode("overwrite").save()


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under `folder`, returning one row per record.

    ``payload`` is the raw content block without its ``http_head``, if any. Each task streams whole
    files and buffers a few records at a time. A corrupt file fails the job with an error naming it.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        for records in _batch_records(
            chain.from_iterable(map(_iter_records, file_paths))
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    files_df = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    return files_df.select("path").mapInArrow(read_partition, RECORD_COLUMNS)


def _find_revisits(scratch: ScratchSpace, digests_df: DataFrame) -> DataFrame:
    """Map each duplicate-payload ``capture`` to its ``original``, without shuffling payloads."""
    digests_df = scratch.keep(digests_df)
    original = F.max(F.struct("page_id", "capture", "url")).alias("original")
    by_digest_df = digests_df.groupBy("digest").agg(original, F.count("*").alias("n"))
    originals_df = scratch.keep(by_digest_df.where("n > 1"))
    duplicates_df = digests_df.join(originals_df, "digest").where(
        "capture != original.capture"
    )
    return duplicates_df.select("capture", "original").distinct()


def _build_capture_records(page: Mapping, warc_date: str) -> Iterator[bytes]:
    """Yield a page's request, response (or revisit) and metadata, linked by WARC-Concurrent-To."""
    uri = _encode_uri(page["url"])
    response_id = _make_record_id(page["capture"], "answer")

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: Mapping,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": warc_date,
            "WARC-Target-URI": uri,
            **extra_headers,
            "Content-Type": content_type,
            "Content-Length": len(block),
        }
        header_text = "".join(
            [f"{name}: {value}\r\n" for name, value in headers.items()]
        )
        return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"

    def build_concurrent_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        headers = {"WARC-Concurrent-To": response_id}
        return build_record(
            record_type,
            _make_record_id(page["capture"], record_type),
            content_type,
            block.encode(),
            headers,
        )

    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_concurrent_record(
        "request", "application/http;msgtype=request", request
    )

    record_type, payload = "response", page["payload"]
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    extra_headers = {
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}"
    }
    if original := page["original"]:
        record_type, payload = "revisit", b""
        extra_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original["capture"], "answer"),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    yield build_record(
        record_type,
        response_id,
        "application/http;msgtype=response",
        http_head + payload,
        extra_headers,
    )

    fields = (
        "" if page["page_id"] is None else f"page-id: {quote(str(page['page_id']))}\r\n"
    )
    yield build_concurrent_record("metadata", "application/warc-fields", fields)


def _encode_uri(url: str) -> str:
    return quote(url, _URI_SAFE_CHARS) or "about:blank"


def _make_record_id(capture_id: str, role: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_id}/{role}').urn}>"


def _iter_records(path: str) -> Iterator[dict]:
    filesystem, fs_path = locate(path)
    with io.BufferedReader(filesystem.open_input_stream(fs_path), 2**20) as stream:
        try:
            for line in stream:
                if line.strip():
                    yield {**_read_record(line, stream), "file": path}
        except (OSError, ValueError) as error:
            raise ValueError(f"{path} can't be read as WARC: {error}") from error


def _read_record(first_line: bytes, stream: io.BufferedReader) -> dict:
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {first_line[:20]!r}")
    lines = [first_line]
    while (line := stream.readline()).strip():
        lines.append(line)
    warc_head = b"".join(lines).decode(errors="replace")
    header_pairs = [
        (name.lower(), " ".join(value.split()))
        for name, value in _HEADER.findall(warc_head)
    ]
    headers = dict(header_pairs)
    content_length = int(headers.get("content-length", -1))
    if (
        content_length < 0
        or len(payload := stream.read(content_length)) < content_length
    ):
        raise ValueError("a record lacks its length or is cut short")
    http_head = None
    if headers.get("content-type", "").startswith("application/http"):
        header_bytes, *body_parts = _BLANK_LINE.split(payload, maxsplit=1)
        http_head = header_bytes.decode("latin-1")
        payload = b"".join(body_parts)
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "warc_head": warc_head,
        "http_head": http_head,
        "payload": payload,
    }


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["warc_head"]) + len(record["payload"])
        if batch_bytes >= PORTION_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
