"""Pure-Python reference implementation for parsing and validating landed files."""

import json
import re
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cache

from tests.support.tables import VALID_RECORDS, read_rows
from tillbook import datasets

_CHOICES = {
    "gender": datasets.GENDERS,
    "product_type": datasets.PRODUCT_TYPES,
    "customer_tier": datasets.CUSTOMER_TIERS,
    "complaint_category": datasets.COMPLAINT_CATEGORIES,
    "loan_type": datasets.LOAN_TYPES,
}
_PATTERNS = {
    "ticket_id": "TICKET[0-9]{6}",
    "bill_id": "BILL[0-9]{7}",
    **dict.fromkeys(("customer_id", "sender", "receiver"), "CUST[0-9]{6}"),
}
_PATH = re.compile(r"((?:.*/)?(\d{4}-\d\d-\d\d)/(\d\d))/(\w+)(?:\.(\w+))?")
_RANGES = {"age": range(18, 81), "severity": range(11)}


@dataclass
class LandedFile:
    """A landed data file with its metadata, parsed records and ingestion status."""

    file_path: str
    modified_at: datetime
    folder: str
    dataset: str
    drop_date: date
    drop_hour: str
    is_first: bool = False
    failure: str | None = None
    names: list = field(default_factory=list)
    records: list = field(default_factory=list)

    def inferred_type(self, column):
        values = [record.get(column) for record in self.records]
        if all(parse_int64(value) is not None for value in values):
            return "int"
        is_numeric = all(
            v is None or re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in values
        )
        return "float" if is_numeric else "text"

    def declared_type(self, column):
        return {int: "int", float: "float", str: "text"}[
            type(VALID_RECORDS[self.dataset][column])
        ]

    @property
    def status(self):
        if not self.is_first:
            return "duplicate"
        if self.failure:
            return "unreadable"
        if not self.records:
            return "empty"
        if set(self.names) != set(VALID_RECORDS[self.dataset]) or any(
            self.inferred_type(column) != self.declared_type(column)
            for column in self.names
        ):
            return "bad_header"
        all_valid = all(
            _is_valid(column, row.get(column))
            for row in self.records
            for column in self.names
        )
        return "saved" if all_valid else "bad_rows"

    @property
    def rows_saved(self):
        return len(self.records) if self.status == "saved" else 0

    def show(self, *attribute_names):
        return {name: getattr(self, name) for name in attribute_names}


@cache
def data_files(data_dir):
    """Return the parsed data files from the ``incoming_files`` table, in arrival order."""
    files, seen_keys = [], set()
    rows = read_rows(data_dir, "incoming_files")
    for row in sorted(rows, key=lambda row: (row["modified_at"], row["file_path"])):
        match = _PATH.fullmatch(row["file_path"])
        if (
            not match
            or not day(match[2])
            or int(match[3]) > 23
            or match[4].lower() not in VALID_RECORDS
        ):
            continue
        dedup_key = (match[1], match[4].lower())
        file = LandedFile(
            row["file_path"], row["modified_at"], *dedup_key, day(match[2]), match[3]
        )
        file.is_first = dedup_key not in seen_keys
        file.failure = _parse_file(file, (match[5] or "").lower(), row["content"])
        seen_keys.add(dedup_key)
        files.append(file)
    return files


def day(text):
    """Parse `text` as a date, returning None if it is invalid."""
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_int64(text):
    """Parse `text` as a 64-bit integer, returning None if it is invalid or out of range."""
    is_int64 = re.fullmatch("-?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def split_lines(text, delimiter):
    """The values of each non-empty line; raises ValueError for an unclosed quote."""
    lines, values, value, state = [], [], "", "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            value, state = (value, "closed") if token == '"' else (value + token, state)
        elif token == '"' and state != "plain":
            value = value + token * (state == "closed")
            state = "quoted"
        elif token == delimiter:
            values = [*values, value]
            value = ""
            state = "start"
        elif token in ("\n", "\r\n"):
            if values or state != "start":
                lines.append([*values, value])
            values, value, state = [], "", "start"
        else:
            value, state = value + token, "plain"
    if state == "quoted":
        raise ValueError("unclosed quote")
    return lines


def _parse_file(file, extension, content):
    if extension not in ("csv", "txt", "json"):
        return "unsupported"
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "bad_encoding"
    if not text.strip():
        return "blank"
    try:
        file.names, records = (
            _parse_json(text) if extension == "json" else _parse_delimited(text)
        )
    except (ValueError, RecursionError):
        return "malformed"
    file.records = [
        {column: value or None for column, value in row.items()} for row in records
    ]
    return None


def _parse_delimited(text):
    header_line = next(line for line in re.split(r"\r?\n", text) if line)
    columns, *lines = split_lines(text, max(",|\t;", key=header_line.count))
    if len(set(columns)) != len(columns) or any(
        len(line) > len(columns) for line in lines
    ):
        raise ValueError("malformed")
    return columns, [dict(zip(columns, line)) for line in lines]


def _parse_json(text):
    document = json.loads(text, parse_int=str, parse_float=str)
    if type(document) is not list or any(type(row) is not dict for row in document):
        raise ValueError("not an array of objects")
    if any(
        isinstance(value, list | dict | float)
        for row in document
        for value in row.values()
    ):
        raise ValueError("not flat")
    bool_literals = {True: "true", False: "false"}
    records = [
        {column: bool_literals.get(value, value) for column, value in row.items()}
        for row in document
    ]
    return sorted({column for row in records for column in row}), records


def _is_valid(column, value):
    if column in ("name", "city", "loan_reason"):
        return True
    if value is None:
        return False
    if column in _CHOICES:
        return value in _CHOICES[column]
    if column in _PATTERNS:
        return bool(re.fullmatch(_PATTERNS[column], value))
    if column in _RANGES:
        return int(value) in _RANGES[column]
    if "amount" in column:
        return float(value) >= 0
    return day(value + "-1" if column == "month" else value) is not None
