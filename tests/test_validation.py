"""Test schema definitions, validation rules and error reporting."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support.tables import make_delivery_df
from tillbook.datasets import BANK, BILLS, LOANS, PROFILES, TRANSACTIONS
from tillbook.functions import house_rules
from tillbook.functions.rules import Requirement, rule
from tillbook.operators import error_reports
from tillbook.operators.validation import row_errors
from tillbook.schema import Schema


def collect_row_errors(df, dataset, *columns):
    return sorted(
        tuple(row) for row in row_errors(df, dataset).select(*columns).collect()
    )


def test_rules_at_boundary_values(spark):
    age_cases = ({"age": age} for age in (17, 18, 80, 81))
    other_cases = (
        {"gender": "male"},
        {"customer_id": "CUST000001\n"},
        {"account_open_date": None},
    )
    df = make_delivery_df(
        spark,
        PROFILES,
        *age_cases,
        *other_cases,
        {"name": None, "account_open_date": "2025-1-5"},
    )
    assert collect_row_errors(df, PROFILES, "row_no", "value", "message") == [
        (1, "17", "is an invalid range(18, 81)"),
        (4, "81", "is an invalid range(18, 81)"),
        (5, "male", "is an invalid choice"),
        (6, "CUST000001\n", "has an invalid format (CUST{i:06d})"),
        (7, None, "is missing"),
    ]


def test_pagination_does_not_change_merged_report(spark):
    overrides = [{}] * 12
    overrides[1] = {"amount_paid": float("nan"), "bill_id": None}
    overrides[9] = {"amount_due": -3.0}
    overrides[11] = {"month": "NaN"}
    paragraphs_df = error_reports.row_paragraphs(
        make_delivery_df(spark, BILLS, *overrides).repartition(3), BILLS
    )
    pages_df = error_reports.paginate_reports(paragraphs_df, rows_per_page=4)
    assert sorted(pages_df.select("page", "invalid_rows").collect()) == [(1, 1), (3, 2)]
    assert error_reports.merge_report_pages(pages_df).first().report == (
        '\nRow (2)\n  - bill_id: "nan" is missing.\n  - amount_paid: "nan" is a negative number.\n'
        '\nRow (10)\n  - amount_due: "-3.0" is a negative number.\n'
        '\nRow (12)\n  - month: "NaN" is an invalid date.'
    )


def test_added_rule_is_inherited_and_takes_precedence(spark):
    @rule("has_check_digit")
    def has_check_digit(value, options):
        check_digit_udf = F.pandas_udf(lambda ids: ids.str.endswith("1"), "boolean")
        return Requirement(check_digit_udf(value), "has a wrong check digit")

    strict_schema = BANK.with_rules(
        {"customer_profiles.customer_id": ["has_check_digit"]}
    )
    df = make_delivery_df(spark, TRANSACTIONS, {"sender": "x1", "receiver": "x2"})
    assert collect_row_errors(
        df, strict_schema[TRANSACTIONS.name], "field", "rule"
    ) == [
        ("receiver", "has_check_digit"),
        ("sender", "regex"),
    ]
    assert collect_row_errors(df, TRANSACTIONS, "rule") == [("regex",), ("regex",)]


def test_errors_redact_sensitive_fields(spark):
    strict_dataset = BANK.with_rules({"loans.loan_reason": ["not_reserved"]})[
        LOANS.name
    ]
    df = make_delivery_df(
        spark, LOANS, {"loan_reason": f"I owe 5{house_rules.RESERVED_SUFFIX}"}
    )
    assert collect_row_errors(df, strict_dataset, "value") == [("(withheld)",)]


def test_value_list_is_enforced_only_with_is_listed_rule(spark):
    schema = Schema(
        {"customer_profiles": {"city": {"type": "str", "list": ["Testville"]}}}
    )
    strict_schema = schema.with_rules({"customer_profiles.city": ["is_listed"]})
    df = make_delivery_df(spark, PROFILES, {}, {"city": "Elsewhere"})
    assert collect_row_errors(df, schema[PROFILES.name], "value") == []
    assert collect_row_errors(df, strict_schema[PROFILES.name], "value") == [
        ("Elsewhere",)
    ]


@pytest.mark.parametrize("extension", ["json", "yaml"])
def test_schema_file_resolves_foreign_fields_transitively(tmp_path, extension):
    if extension == "yaml":
        pytest.importorskip("yaml")
    definition = {
        "payments": {"card": {"foreign": "cards.owner", "func": "is_positive"}},
        "cards": {"owner": {"foreign": "people.id"}},
        "people": {"id": {"type": "int", "range": [1, 9]}},
    }
    path = tmp_path / f"schema.{extension}"
    path.write_text(json.dumps(definition))
    field = Schema.from_file(str(path))["payments"]["card"]
    assert (field.type, [name for name, _ in field.rules]) == (
        "int",
        ["range", "is_positive"],
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"foreign": "a.x"}, "cycle"),
        ({"foreign": "b.y"}, "no field b.y"),
        ({"type": "money"}, "must be one of"),
        ({"type": "str", "func": "is_shiny"}, "unknown rule"),
        (
            {"type": "date", "func": "check_date", "format": "%Y week %W"},
            "unknown part %W",
        ),
        ({"type": "date", "func": "check_date", "format": "%d/%m"}, "has no year"),
    ],
)
def test_invalid_schema_definition_is_rejected(spark, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        spark.range(1).where(Schema({"a": {"x": options}})["a"].is_invalid)
