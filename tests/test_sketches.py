"""Test that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support.tables import select
from tillbook.plans import behaviour


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request):
    """Use the large dataset instead of the sample, on which the sketches would still be exact."""
    return request.getfixturevalue(f"{request.param}_dir")


def items_by_month(data_dir, column):
    query = f"""SELECT month_start, list({column} ORDER BY {column}) AS items FROM transfers
        WHERE month_start IS NOT NULL AND {column} IS NOT NULL GROUP BY 1"""
    return {row["month_start"]: row["items"] for row in select(data_dir, query)}


def test_active_senders(spark, data_dir):
    senders = items_by_month(data_dir, "v_sender")
    rows = behaviour.approx_active_senders(spark, data_dir).collect()
    assert sorted(row.month_start for row in rows) == sorted(senders)
    for month, count, monthly_estimate, quarterly_estimate in rows:
        window = [
            m
            for m in senders
            if 0 <= (month.year - m.year) * 12 + month.month - m.month <= 2
        ]
        assert count == len(senders[month])
        assert monthly_estimate == pytest.approx(
            len(set(senders[month])), rel=0.05, abs=2
        )
        quarterly_senders = {sender for m in window for sender in senders[m]}
        assert quarterly_estimate == pytest.approx(
            len(quarterly_senders), rel=0.05, abs=2
        )


def test_amount_quantiles(spark, data_dir):
    amounts = items_by_month(data_dir, "v_transaction_amount")
    rows = behaviour.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row.month_start for row in rows) == sorted(amounts)
    for month, count, *estimates in rows:
        assert count == len(amounts[month])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts[month]
            assert (
                bisect_left(amounts[month], estimate) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect_right(amounts[month], estimate) >= (quantile - 0.005) * count - 1
            )


def test_busiest_accounts(spark, data_dir):
    rows = behaviour.approx_busiest_accounts(spark, data_dir).collect()
    for role in ("sender", "receiver"):
        query = f"SELECT {role}, count(*) AS n FROM transfers WHERE v_{role} NOTNULL GROUP BY 1"
        counts = Counter({row[role]: row["n"] for row in select(data_dir, query)})
        total, heavy_hitters = counts.total(), {
            row.customer_id: row for row in rows if row.role == role
        }
        assert {
            account for account in counts if counts[account] >= 0.005 * total
        } <= heavy_hitters.keys()
        for account, row in heavy_hitters.items():
            assert row.role_rows == total
            assert counts[account] >= 0.004 * total
            assert abs(row.estimated_count - counts[account]) <= 0.001 * total
