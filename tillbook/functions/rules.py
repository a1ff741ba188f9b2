"""Validation rules, registered by name.

A rule takes a field's column and its declared options and returns a `Requirement`. To add one::

    @rule("is_even")
    def is_even(value, options):
        return Requirement(value % 2 == 0, "is odd")

Then reference it under ``func`` in a field declaration, or attach it with `Schema.with_rules`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date

Options = Mapping[str, Any]


class Requirement(NamedTuple):
    """A value passes only where `holds` is true; false and null both fail with `message`."""

    holds: Column
    message: Column | str


Rule = Callable[[Column, Options], Requirement]

_REGISTRY: dict[str, Rule] = {}


def rule(name: str) -> Callable[[Rule], Rule]:
    """Register the decorated function as a rule under `name`."""

    def register(function: Rule) -> Rule:
        _REGISTRY[name] = function
        return function

    return register


def find_rule(name: str) -> Rule:
    """Return the rule registered under `name`."""
    if name not in _REGISTRY:
        raise ValueError(
            f"unknown rule {name!r}; registered rules are {sorted(_REGISTRY)}"
        )
    return _REGISTRY[name]


def _failure_message(value: Column, message: str) -> Column:
    return F.when(value.isNull(), "is missing").otherwise(message)


@rule("range")
def in_range(value: Column, options: Options) -> Requirement:
    """Require a value within ``range``, inclusive. The error message shows a half-open range."""
    low, high = options["range"]
    return Requirement(
        value.between(low, high), f"is an invalid range({low}, {high + 1})"
    )


@rule("enum")
def is_choice(value: Column, options: Options) -> Requirement:
    """Require an exact match with one of the ``enum`` values."""
    return Requirement(value.isin(*options["enum"]), "is an invalid choice")


@rule("regex")
def matches(value: Column, options: Options) -> Requirement:
    """Require a full match of ``regex``. The error message shows the field's ``format``, if set."""
    pattern = options["regex"]
    message = f"has an invalid format ({options.get('format', pattern)})"
    return Requirement(
        value.rlike(rf"\A(?:{pattern})\z"), _failure_message(value, message)
    )


@rule("check_date")
def is_date(value: Column, options: Options) -> Requirement:
    """Require a valid date or month in the given ``format``."""
    parsed = parse_date(value, options["format"])
    return Requirement(
        parsed.isNotNull(), _failure_message(value, "is an invalid date")
    )


@rule("is_positive")
def is_amount(value: Column, options: Options) -> Requirement:
    """Require a non-negative value. NaN needs its own check: Spark sorts it above every number."""
    is_valid = value >= 0
    if options["type"] == "float":
        is_valid &= ~F.isnan(value)
    return Requirement(is_valid, "is a negative number")
