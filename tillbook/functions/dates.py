"""Strict date parsing and date arithmetic, independent of time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "%Y-%m-%d"
MONTH_FORMAT = "%Y-%m"
STANDARD_FORMATS = (DAY_FORMAT, MONTH_FORMAT)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Spark's cast validates the date but tolerates padding and trailing text; these enforce the format.
# \d is repeated because Java matches counted quantifiers such as \d{4} significantly slower.
_FORMAT_PATTERNS = {
    DAY_FORMAT: r"\A(?!0000)\d\d\d\d-\d\d?+-\d\d?+\z",
    MONTH_FORMAT: r"\A(?!0000)\d\d\d\d-\d\d?+\z",
}

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Regex for each strptime directive in custom formats. Two-digit years map to 1969-2068.
_DIRECTIVES = {
    "Y": r"(?!0000)\d\d\d\d",
    "y": r"\d\d",
    "m": r"1[0-2]|0?[1-9]",
    "b": f"(?i:{'|'.join(name[:3] for name in _MONTH_NAMES)})",
    "B": f"(?i:{'|'.join(_MONTH_NAMES)})",
    "d": r"3[01]|[12]\d|0?[1-9]",
    "H": r"2[0-3]|[01]?\d",
    "I": r"1[0-2]|0?[1-9]",
    "p": r"(?i:am|pm)",
    "M": r"[0-5]?\d",
    "S": r"[0-5]?\d",
    "f": r"\d{1,6}",
}


def parse_date(text: Column, date_format: str = DAY_FORMAT) -> Column:
    """Parse `text` as a date using a ``strptime`` format, returning null if invalid.

    Zero padding is optional, a missing day defaults to 1, and a time is validated but discarded.
    """
    if date_format in STANDARD_FORMATS:
        return F.when(text.rlike(_FORMAT_PATTERNS[date_format]), text.try_cast("date"))
    pattern, directives = _format_to_regex(date_format)

    def extract(directive: str) -> Column:
        return F.regexp_extract(text, pattern, directives.index(directive) + 1)

    def extract_int(directive: str) -> Column:
        return (
            extract(directive).try_cast("int") if directive in directives else F.lit(1)
        )

    year = (
        extract_int("Y") if "Y" in directives else (extract_int("y") + 31) % 100 + 1969
    )
    month = extract_int("m")
    for month_directive in {"b", "B"} & set(directives):
        month_abbrs = F.lit(",".join(name[:3] for name in _MONTH_NAMES))
        month = F.find_in_set(
            F.lower(F.left(extract(month_directive), F.lit(3))), month_abbrs
        )
    return F.format_string("%04d-%d-%d", year, month, extract_int("d")).try_cast("date")


def _format_to_regex(date_format: str) -> tuple[str, list[str]]:
    """Return an anchored regex for `date_format` and the directive for each capture group."""
    pattern, directives = "", []
    for directive, literal in re.findall(r"(?s)%([^%])|%?(.)", date_format):
        if directive and directive not in _DIRECTIVES:
            raise ValueError(
                f"the date format {date_format!r} has the unknown part %{directive}"
            )
        pattern += f"({_DIRECTIVES[directive]})" if directive else re.escape(literal)
        directives += directive
    if not {"Y", "y"} & set(directives):
        raise ValueError(f"the date format {date_format!r} has no year")
    return rf"\A{pattern}\z", directives


def month_start(date_col: Column | str) -> Column:
    """Truncate `date_col` to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for `date_col` that is continuous across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_number_of(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return day.year * 12 + day.month


def month_from_number(month_index: Column) -> Column:
    """Return the first day of the month with the given `month_number`."""
    epoch = date(1970, 1, 1)
    return F.add_months(F.lit(epoch), month_index - month_number_of(epoch))


def utc_midnight_seconds(date_col: Column | str) -> Column:
    """Return the Unix timestamp, in seconds, of midnight UTC on `date_col`."""
    return F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY
