"""Test monthly snapshot window boundaries against a pure Python reference."""

from datetime import date, timedelta
from itertools import product

import pytest

from tests.support.tables import make_delivery_df
from tillbook.datasets import TICKETS, TRANSACTIONS
from tillbook.operators.features import build_monthly_snapshots

MONTH_ENDS = [
    date(2023, 12, 31),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 3, 31),
]
DAYS = [date(2023, 9, 25) + timedelta(offset) for offset in range(290)]


@pytest.mark.parametrize("window_days", [0, 30, 90])
def test_each_day_is_counted_in_correct_snapshot_windows(spark, window_days):
    # One customer per day, plus one customer with duplicate rows on every day.
    active_days = {f"CUST{index:06d}": [day] for index, day in enumerate(DAYS)}
    active_days["CUST999999"] = 2 * DAYS
    rows = [
        (customer, str(day)) for customer, days in active_days.items() for day in days
    ]
    # Synthetic invalid rows, which must be ignored.
    rows += [
        (None, "2024-01-31"),
        ("CUST999999", None),
        ("CUST999999", "2024-02-30"),
        ("", ""),
    ]
    transfers = [
        {"sender": customer, "transaction_date": day} for customer, day in rows
    ]
    transfers.append({"transaction_date": "2024-01-31", "transaction_amount": None})
    complaints = [
        {"customer_id": customer, "complaint_date": day} for customer, day in rows
    ]
    complaints.append({"customer_id": "CUST888888", "complaint_date": "2024-01-31"})

    expected = []
    for (customer, days), month_end in product(active_days.items(), MONTH_ENDS):
        ages = [(month_end - day).days for day in days]
        if lookback_ages := [age for age in ages if 0 <= age <= window_days]:
            churned = not any(-window_days <= age < 0 for age in ages)
            count = len(lookback_ages)
            expected.append(
                (
                    customer,
                    month_end,
                    count,
                    100 * count,
                    min(lookback_ages),
                    count,
                    int(churned),
                )
            )

    input_dfs = make_delivery_df(spark, TRANSACTIONS, *transfers), make_delivery_df(
        spark, TICKETS, *complaints
    )
    snapshots_df = build_monthly_snapshots(
        *input_dfs, date(2023, 12, 15), date(2024, 3, 1), window_days
    )
    assert sorted(snapshots_df.collect()) == sorted(expected)
