"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return [row.asDict() for row in df.collect()]


def assert_same_rows(actual_df, expected):
    """Assert that the rows of `actual_df` equal the `expected` dicts, ignoring row order.

    Floats are compared with a tolerance to allow for rounding errors in sums.
    """
    expected = list(expected)
    if expected:
        assert actual_df.columns == list(expected[0]), (
            actual_df.columns,
            list(expected[0]),
        )
    actual_rows = sorted((tuple(row) for row in actual_df.collect()), key=_row_sort_key)
    expected_rows = sorted((tuple(row.values()) for row in expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _row_sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(want) and got == want
