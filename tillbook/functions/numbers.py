"""Number parsing stricter than Spark's casts, and formatting without scientific notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint, returning null if invalid."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse plain decimal notation as a double, returning null if invalid."""
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def plain_text(number: Column) -> Column:
    """Format a double as its shortest string with no exponent and at least one decimal place."""
    magnitude = F.abs(number)
    candidates = [
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    lossless = F.filter(
        F.array(*candidates), lambda text: text.cast("double") == magnitude
    )
    sign = F.when(number < 0, "-").otherwise("")
    default_str = number.cast("string")
    return F.when(
        default_str.contains("E"),
        F.concat(sign, F.transform(lossless, _expand_scientific_notation)[0]),
    ).otherwise(default_str)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    num_int_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    zero = F.lit("0")
    padded = F.concat(
        F.repeat(zero, 1 - num_int_digits),
        digits,
        F.repeat(zero, num_int_digits + 1 - F.length(digits)),
    )
    return F.overlay(padded, F.lit("."), F.greatest(num_int_digits, F.lit(1)) + 1, 0)


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half up to one decimal place."""
    return F.floor((2000 * part + total) / (2 * total)) / 10
