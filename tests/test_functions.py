"""Edge case tests for column functions and enrichment rules."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.landed import day, split_lines
from tests.support.odd_tables import caesar_shift
from tests.support.tables import make_delivery_df
from tillbook.datasets import (
    BANK,
    BILLS,
    DELIVERY_COLUMNS,
    LOANS,
    PROFILES,
    TRANSACTIONS,
)
from tillbook.functions.cipher import decipher, encipher
from tillbook.functions.dates import parse_date
from tillbook.functions.numbers import percent, plain_text
from tillbook.operators.enrichment import enrich, enriched_columns
from tillbook.sources.records import split_records

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, data_type, values, *columns):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [
        tuple(row) if len(row) > 1 else row[0] for row in df.select(*columns).collect()
    ]


def random_texts(alphabet, count, max_symbols):
    rng = random.Random(5)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_symbols)))
        for _ in range(count)
    ]


def test_tenure_and_segment(spark):
    days_open = (-1, 0, 365, 366, 1461, 2191, 2192)
    overrides = (
        {"account_open_date": str(date(2025, 6, 30) - timedelta(n))} for n in days_open
    )
    rows = enrich(make_delivery_df(spark, PROFILES, *overrides), PROFILES).collect()
    assert [row.tenure for row in rows] == [-1, 0, 0, 1, 4, 5, 6]
    assert [row.customer_segment for row in rows] == ["Newcomer"] * 3 + [
        "Normal"
    ] * 3 + ["Loyal"]


def test_debt_and_fines(spark):
    early_payment = {"payment_date": "2025-4-28", "amount_paid": 200.0}
    late_payment = {"payment_date": "2025-05-03", "amount_paid": 0.5}
    bills_df = enrich(
        make_delivery_df(spark, BILLS, {}, early_payment, late_payment), BILLS
    )
    assert bills_df.select(
        "fully_paid", "debt", "late_days", "fine", "total_amount"
    ).collect() == [
        (True, 0, 0, 0, 100.5),
        (True, 0, -3, 0, 100.5),
        (False, 100, 2, 10.3, 110.8),
    ]


def test_transfer_and_loan_costs(spark):
    transfers_df = enrich(
        make_delivery_df(spark, TRANSACTIONS, {"transaction_amount": 0}, {}),
        TRANSACTIONS,
    )
    assert transfers_df.select("cost", "total_amount").collect() == [
        (0.5, 0.5),
        (0.6, 100.6),
    ]
    assert enrich(make_delivery_df(spark, LOANS, {}), LOANS).select(
        "age", "total_cost"
    ).first() == (20, 3000)


@pytest.mark.parametrize("dataset", list(BANK), ids=BANK.names)
def test_enriched_rows_match_declared_schema(spark, dataset):
    expected_schema = {**DELIVERY_COLUMNS, **enriched_columns(dataset)}
    assert enrich(make_delivery_df(spark, dataset, {}), dataset).dtypes == list(
        expected_schema.items()
    )


def test_parse_date_matches_reference_parser(spark):
    years = (
        "0000",
        "0001",
        "1582",
        "1900",
        "2024",
        "2025",
        "9999",
        "925",
        "12025",
        "+2025",
    )
    suffixes = random_texts(
        ["-", "-", "0", "1", "2", "02", "29", "31", " ", "T", "\n"], 4000, 5
    )
    texts = [
        year + suffix for year in years for suffix in {*suffixes, "-02-29", "-10-10"}
    ]
    assert evaluate(spark, "string", texts, parse_date(F.col("x"))) == [
        day(text) for text in texts
    ]


def test_doubles_format_in_shortest_positional_notation(spark):
    significands = (1, 2, 25, 12345678, 987654321012345)
    numbers = [
        float(f"-{n}e{exponent}")
        for n in significands
        for exponent in (*range(-25, 25), -300, 290)
    ]
    numbers += [0.0, 0.1 + 0.2, 1e7, 1 / 3e5]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(spark, "double", numbers, plain_text(F.col("x"))) == expected


def test_percent_rounds_half_up(spark):
    percentages = evaluate(
        spark, "bigint", [0, 1, 23, 125, 2000], percent(F.col("x"), F.lit(2000))
    )
    assert percentages == [0.0, 0.1, 1.2, 6.3, 100.0]


def test_encipher_matches_known_ciphertext(spark):
    ciphertext_cols = [encipher(F.col("x"), key) for key in (4, 30, -22, 26)]
    assert evaluate(spark, "string", ["Hello, World 9 é"], *ciphertext_cols) == [
        ("Lipps, Asvph 9 é",) * 3 + ("Hello, World 9 é",)
    ]


@batch_settings
@given(st.lists(st.none() | st.text(), min_size=20, max_size=40), st.integers(-60, 60))
def test_cipher_round_trip(spark, texts, key):
    ciphertext_col = encipher(F.col("x"), key)
    expected = [(caesar_shift(text, key), text) for text in texts]
    assert (
        evaluate(spark, "string", texts, ciphertext_col, decipher(ciphertext_col, key))
        == expected
    )


def reference_parse_delimited(text):
    try:
        header, *lines = split_lines(text, ",")
    except ValueError:
        return None
    if any(len(line) > len(header) for line in lines):
        return None
    records = [dict(zip(header, line)) for line in lines]
    return len(lines), {
        column: [record.get(column) or None for record in records] for column in header
    }


def test_split_records_matches_reference_parser(spark):
    bodies = random_texts(
        ["x", "é", ",", '"', '""', "\n", "\r\n", "\r", " ", "\\", "\0"], 5000, 12
    )
    texts = [f"a,b,c\n{body}" for body in bodies]
    actual = evaluate(spark, "string", texts, split_records(F.col("x"), F.lit(",")))
    assert actual == [reference_parse_delimited(text) for text in texts]


def test_json_values_are_preserved_as_strings(spark):
    document = (
        '[{"a": 1.50, "b": -0, "c": 1E3}, {"a": "\\u00e9\\n", "b": "", "c": false}]'
    )
    lone_surrogate_json = json.dumps([{"a": "\ud83d"}])
    parsed_col = split_records(F.col("x"), F.lit(None).cast("string"))
    assert evaluate(spark, "string", [document, lone_surrogate_json], parsed_col) == [
        (2, {"a": ["1.50", "é\n"], "b": ["-0", None], "c": ["1E3", "false"]}),
        None,
    ]


def test_long_value_is_not_truncated(spark):
    value = "word, " * 100_000
    parsed_col = split_records(F.col("x"), F.lit(","))
    assert evaluate(spark, "string", [f'a\n"{value}"'], parsed_col) == [
        (1, {"a": [value]})
    ]
