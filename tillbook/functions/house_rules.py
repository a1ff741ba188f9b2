"""Optional custom validation rules. Importing this module registers them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.rules import Options, Requirement, rule

RESERVED_SUFFIX = "00"

# Stricter validation for loans. The customer_id rule also applies to every field referencing it.
LOAN_RULES = {
    "customer_profiles.customer_id": ["not_reserved"],
    "loans.amount_utilized": ["is_set"],
    "loans.utilization_date": ["not_after_drop"],
    "loans.loan_reason": ["is_set"],
}


@rule("is_set")
def is_set(value: Column, options: Options) -> Requirement:
    """Reject nulls, numeric zeros and empty strings."""
    empty_value = 0 if options["type"] in ("int", "float") else ""
    return Requirement(value != empty_value, "is not set")


@rule("not_after_drop")
def not_after_drop(value: Column, options: Options) -> Requirement:
    """Reject dates after the delivery date. Unparseable values are left to the date rule."""
    parsed = parse_date(value, options["format"])
    return Requirement(
        parsed.isNull() | (parsed <= F.col("drop_date")), "is later than its delivery"
    )


@rule("not_reserved")
def not_reserved(value: Column, options: Options) -> Requirement:
    """Reject IDs reserved for the bank's internal use."""
    return Requirement(value.isNull() | ~value.endswith(RESERVED_SUFFIX), "is reserved")


@rule("is_listed")
def is_listed(value: Column, options: Options) -> Requirement:
    """Require a value from the ``list`` option, which is only a hint without this rule."""
    return Requirement(value.isin(*options["list"]), "is not a listed value")
