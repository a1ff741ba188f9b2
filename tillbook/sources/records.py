"""Parse the text of incoming files into columns of string values.

Spark's built-in readers are unsuitable here: they apply one delimiter and one field order to a
whole scan, don't number records, and tolerate errors such as an unclosed quote that must cause a
file to be rejected. Tasks therefore parse the text with the C parsers in Python's standard
library, and leave type casting and validation to Spark.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ParsedFile = dict[str, object]

# A task flushes its buffer of parsed files to Spark once the buffer reaches this size.
PORTION_BYTES = 2**20

_SPARK_TYPE = "struct<records: bigint, columns: map<string, array<string>>>"
_ARROW_TYPE = pa.struct(
    [("records", pa.int64()), ("columns", pa.map_(pa.string(), pa.list_(pa.string())))]
)

# Only LF and CRLF are line terminators, so a lone CR is replaced before CSV parsing with a
# surrogate code point, which never occurs in decoded UTF-8.
_LONE_CR = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = "\ud800"


def split_records(text: Column, delimiter: Column) -> Column:
    """Parse `text` into a struct of ``records`` (count) and ``columns`` (ordered values per field).

    `text` is delimited text or, where `delimiter` is null, a JSON array of flat objects. Empty
    and missing values become null. The struct is null if the text is null or malformed.
    """
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in a filter.
    return F.arrow_udf(_parse_batches, _SPARK_TYPE).asNondeterministic()(
        text, delimiter
    )


def _parse_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    csv.field_size_limit(2**31 - 1)
    for texts, delimiters in batches:
        buffer, buffer_bytes = [], 0
        for text, delimiter in zip(texts, delimiters):
            buffer.append(
                pa.array([_split(text.as_py(), delimiter.as_py())], _ARROW_TYPE)
            )
            buffer_bytes += buffer[-1].get_total_buffer_size()
            if buffer_bytes >= PORTION_BYTES:
                yield pa.concat_arrays(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.concat_arrays(buffer)


def _split(text: str | None, delimiter: str | None) -> ParsedFile | None:
    if text is None:
        return None
    try:
        return _parse_delimited(text, delimiter) if delimiter else _parse_json(text)
    except (ValueError, RecursionError, csv.Error):
        return None


def _parse_delimited(text: str, delimiter: str) -> ParsedFile:
    text, lone_cr_count = _LONE_CR.subn(_CR_PLACEHOLDER, text)
    # Append a sentinel blank line, which parses as an empty row unless a quote is unclosed.
    rows = list(
        csv.reader(io.StringIO(text + "\n\n", newline="\n"), delimiter=delimiter)
    )
    if rows[-1]:
        raise ValueError("unclosed quote")
    if lone_cr_count:
        rows = [[value.replace(_CR_PLACEHOLDER, "\r") for value in row] for row in rows]
    header, *records = filter(None, rows)
    if len(set(header)) < len(header) or max(map(len, rows)) > len(header):
        raise ValueError("repeated field name, or a record longer than the header")
    columns = {
        name: [value or None for value in values]
        for name, *values in zip_longest(header, *records)
    }
    return {"records": len(records), "columns": columns}


def _parse_json(text: str) -> ParsedFile:
    records = json.loads(text, parse_int=str, parse_float=str)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise ValueError("not an array of objects")
    fields = dict.fromkeys(name for record in records for name in record)
    columns = {
        name.encode(): [_encode_json_value(record.get(name)) for record in records]
        for name in fields
    }
    return {"records": len(records), "columns": columns}


def _encode_json_value(value: object) -> bytes | None:
    """Encode a scalar JSON value as UTF-8. Encoding also rejects unpaired surrogates."""
    if isinstance(value, str):
        return value.encode() or None
    if isinstance(value, bool):
        return b"true" if value else b"false"
    if value is not None:
        raise ValueError("a nested value, NaN or Infinity")
    return None
