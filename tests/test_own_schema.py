"""Test that a custom schema file's rules and date formats apply throughout the pipeline."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support.odd_tables import to_delimited_text
from tests.support.tables import VALID_RECORDS, make_delivery_rows, write_tables
from tillbook.datasets import BANK, BILLS, PROFILES, TRANSACTIONS
from tillbook.etl.tables import dataset_table
from tillbook.functions.dates import parse_date
from tillbook.plans import ingest, loads, quality
from tillbook.schema import Schema

CUSTOMER = "cust000001"
PROFILE = {"customer_id": CUSTOMER, "account_open_date": "1/2/2019"}
TRANSFER = {"sender": CUSTOMER, "transaction_date": "01/04/2025"}
BILL = {"customer_id": CUSTOMER, "month": "5/2025", "payment_date": "03/05/2025"}

FORMATS = (
    "%d/%m/%Y",
    "%m/%Y",
    "%Y%m%d",
    "%d.%m.%y",
    "%d %b %Y",
    "%B %d, %Y",
    "%Y-%m-%dT%H:%M:%S",
)
DATE_STRINGS = (
    *(
        "29/02/2024",
        "29/2/2025",
        "1/1/0000",
        "1/1/2025\n",
        "5/2025",
        "13/2025",
        "20250105",
        "",
    ),
    *(
        "5.1.68",
        "05.01.69",
        "5x1x69",
        "5 JAN 2025",
        "March 5, 2025",
        "Mar 5, 2025",
        "2025-01-05",
    ),
    *("2025-01-05T23:59:59", "2025-01-05T24:00:00"),
)


@pytest.fixture
def schema(tmp_path):
    schema_json = (
        BANK.to_json().replace("%Y-%m-%d", "%d/%m/%Y").replace("%Y-%m", "%m/%Y")
    )
    definition = json.loads(schema_json)
    definition[PROFILES.name]["customer_id"]["regex"] = r"(CUST|cust)\d{6}"
    (tmp_path / "schema.json").write_text(json.dumps(definition))
    return Schema.from_file(str(tmp_path / "schema.json"))


def test_parse_date_matches_strptime_for_custom_formats(spark):
    def reference_parse_date(text, date_format):
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            return None

    df = spark.range(1).select(F.explode(F.lit(list(DATE_STRINGS))).alias("text"))
    parsed_df = df.select(
        "text", *(parse_date(df.text, date_format) for date_format in FORMATS)
    )
    for text, *dates in parsed_df.collect():
        assert dates == [
            reference_parse_date(text, date_format) for date_format in FORMATS
        ], text


def test_load_validates_enriches_and_reports_with_custom_schema(
    spark, schema, warehouse, tmp_path
):
    input_dir = write_tables(
        tmp_path / "feed",
        raw_customer_profiles=make_delivery_rows(PROFILES, PROFILE),
        raw_transactions=make_delivery_rows(TRANSACTIONS, TRANSFER, {"file_id": 2}),
        raw_credit_cards_billing=make_delivery_rows(BILLS, BILL),
    )
    (error,) = quality.row_errors(spark, input_dir, schema=schema).collect()
    assert (error.file_id, error.value, error.message) == (
        2,
        "2025-06-10",
        "is an invalid date",
    )

    (segment,) = loads.load_and_analyze(
        spark, input_dir, warehouse.root, schema=schema
    ).collect()
    assert (segment.customer_segment, segment.churned_customers) == ("Loyal", 0)
    assert segment.revenue == pytest.approx(0.6 + 2 * 5.15)


def test_ingest_casts_and_enriches_with_custom_schema(
    spark, schema, warehouse, tmp_path
):
    files = [
        {
            "file_path": f"{branch}/2025-06-24/05/credit_cards_billing.csv",
            "modified_at": datetime(2025, 6, 24, tzinfo=UTC),
            "content": to_delimited_text(
                [VALID_RECORDS[BILLS.name] | overrides]
            ).encode(),
        }
        for branch, overrides in (("a", BILL), ("b", {}))
    ]
    input_dir = write_tables(tmp_path / "feed", incoming_files=files)
    outcomes_df = ingest.ingest_backlog(spark, input_dir, warehouse.root, schema=schema)
    assert [row.status for row in sorted(outcomes_df.collect())] == [
        "saved",
        "bad_rows",
    ]
    (bill,) = dataset_table(warehouse, BILLS).read().collect()
    assert (bill.due_date, bill.payment_date) == (date(2025, 5, 1), date(2025, 5, 3))
    assert (bill.month, bill.late_days) == ("5/2025", 2)
