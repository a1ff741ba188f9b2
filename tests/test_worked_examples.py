"""Test each report against hand-calculated results on a small dataset of boundary cases."""

import math
from datetime import UTC, date, datetime

import pytest

from tests.support.tables import make_delivery_rows, write_tables
from tillbook.cli import discover_jobs
from tillbook.datasets import BILLS, PROFILES, TRANSACTIONS


def make_customer_id(number):
    return f"CUST{number:06d}"


# All data is synthetic. Customers 1 to 5 live in Alby and are in the gold tier.
# As of 2025-06-30, customer 1 has been inactive for exactly 90 days and customer 2 for 91. Of the
# two new customers in Brill, customer 7 has never sent a transfer.
TRANSFER_DATES = {
    1: ["2025-03-31", "2025-04-01"],
    2: ["2024-12-30", "2025-3-31"],
    3: ["2025-06-30"],
    4: ["2025-06-30"],
    5: ["2025-06-30"],
    6: ["2025-05-01"],
}
# Bills paid one day late: four for customer 1 (two streaks of equal length), five for customer 2.
LATE_MONTHS = {1: [1, 2, 4, 5], 2: [1, 2, 3, 3, 5]}
# "b" decrypts to "a" with key 1 and to "i" with key 19; "fdu" decrypts to "car" with key 3.
REASONS = {1: ["b", "fdu fdu b"], 2: ["zzz 1", None], 3: ["car"]}
LANDED_FILES = {
    "a/2025-06-24/05/loans.txt": (5, 59),
    "a/2025-06-24/05/loans.csv": (5, 59),
    "a/2025-06-24/05/Transactions.JSON": (6, 0),
    "a/2025-06-24/05/support_tickets.csv": (5, 0),
    "a/2025-06-24/24/loans.txt": (5, 0),
}
FOLDER = "a/2025-06-24/05"
DROP = (date(2025, 6, 24), "05")
DEC, JAN, FEB, MAR, APR, MAY, JUN = date(2024, 12, 1), *(
    date(2025, m, 1) for m in range(1, 7)
)

EXPECTED = {
    "churn_flags": [
        (make_customer_id(1), "Alby", APR, 90, 0),
        (make_customer_id(2), "Alby", date(2025, 3, 31), 91, 1),
        *(
            (make_customer_id(number), "Alby", date(2025, 6, 30), 0, 0)
            for number in (3, 4, 5)
        ),
        (make_customer_id(6), "Brill", MAY, 60, 0),
        (make_customer_id(7), "Brill", None, None, 1),
    ],
    "high_churn_cities": [("Brill", 1, 2, 0.5)],
    "churn_top_cities_daily": [
        (date(2025, 6, 30), 1, "Brill", 1, 2, 0.5),
        (date(2025, 6, 30), 2, "Alby", 1, 5, 0.2),
        # This report counts delivered rows, so it includes customer 1's outdated profile.
        (date(2025, 6, 30), 3, "Moved from here", 0, 1, 0.0),
    ],
    "churn_report": [
        ("age_group", "18-29", 1, 2, 1, 50.0, 60),
        ("age_group", "30-39", 2, 5, 2, 40.0, 60),
        ("city", "Alby", 2, 5, 2, 40.0, 60),
        ("city", "Brill", 1, 2, 1, 50.0, 60),
    ],
    "churn_by_segment": [("Newcomer", 2, 1, 0.5, 1.75), ("Normal", 5, 1, 0.2, 0.7)],
    "churn_threshold_sweep": [
        (30, 7, 1, 4, 4 / 7),
        (60, 7, 1, 3, 3 / 7),
        (90, 7, 1, 2, 2 / 7),
        *((days, 7, 1, 1, 1 / 7) for days in (120, 180, 365)),
    ],
    "late_payer_churn": [("5_or_more", 1, 1, 5, 1.0), ("under_5", 6, 1, 4, 1 / 6)],
    "late_payment_churn_correlation": [(7, 9 / 7, 2 / 7, 17 / math.sqrt(206 * 10))],
    "late_payment_streaks": [
        (make_customer_id(1), 4, 2, APR),
        (make_customer_id(2), 4, 3, JAN),
    ],
    # Customer 2 churned after 91 days, which exactly equals customer 1's tenure so far.
    "churn_survival_curve": [("Gold", 91, 2, 1, 0.5)],
    "cohort_retention": [
        (DEC, 0, 1, 1, 1.0),
        (DEC, 3, 1, 1, 1.0),
        (MAR, 0, 1, 1, 1.0),
        (MAR, 1, 1, 1, 1.0),
        (MAY, 0, 1, 1, 1.0),
        (JUN, 0, 3, 3, 1.0),
    ],
    "behaviour_trend_monthly": [
        (DEC, 1, 100, 1, None, None, None),
        (MAR, 2, 200, 2, None, None, None),
        (APR, 1, 100, 1, -1, -100, -1),
        (MAY, 1, 100, 1, 0, 0, 0),
        (JUN, 3, 300, 3, 2, 200, 2),
    ],
    "revenue_monthly": [
        (DEC, 0.6, 0.0, 0.6),
        (JAN, 0.0, 10.3, 10.3),
        (FEB, 0.0, 10.3, 10.3),
        (MAR, 1.2, 10.3, 11.5),
        (APR, 0.6, 5.15, 5.75),
        (MAY, 0.6, 10.3, 10.9),
        (JUN, 1.8, 0.0, 1.8),
    ],
    "arpu_by_tier_and_city": [
        ("city", "Alby", 5, 50.55, 10.11),
        ("city", "Brill", 2, 0.6, 0.3),
        ("tier", "Gold", 5, 50.55, 10.11),
        ("tier", "Silver", 2, 0.6, 0.3),
    ],
    "recover_loan_reasons": [
        (1, 1, 1, 1, "a"),
        (1, 2, 3, 2, "car car y"),
        (2, 1, 0, 0, "zzz 1"),
        (2, 2, 0, 0, None),
        (3, 1, 0, 0, "car"),
    ],
    "recover_file_keys": [(1, 2, 1, 2, 2), (2, 2, 0, 0, 0), (3, 1, 0, 1, 0)],
    "build_word_list": [("a", True, 0, 0), ("car", True, 0, 0), ("i", True, 0, 0)],
    "discover_files": [
        (f"{FOLDER}/Transactions.JSON", True, FOLDER, "transactions", *DROP, True, 0),
        (f"{FOLDER}/loans.csv", True, FOLDER, "loans", *DROP, True, 0),
        (f"{FOLDER}/loans.txt", True, FOLDER, "loans", *DROP, False, 0),
        (
            f"{FOLDER}/support_tickets.csv",
            True,
            FOLDER,
            "support_tickets",
            *DROP,
            True,
            0,
        ),
        ("a/2025-06-24/24/loans.txt", False, None, None, None, None, None, 0),
    ],
    "pending_files": [
        (f"{FOLDER}/Transactions.JSON", FOLDER, "transactions", "validate"),
        (f"{FOLDER}/loans.csv", FOLDER, "loans", "save"),
    ],
    "drop_completeness": [
        (FOLDER, *DROP, 3, "credit_cards_billing,customer_profiles", 1, 1)
    ],
}


@pytest.fixture(scope="module")
def small_bank(tmp_path_factory):
    tenured_profile = {"city": "Alby", "age": 30, "account_open_date": "2024-06-29"}
    new_profile = {
        "city": "Brill",
        "age": 29,
        "account_open_date": "2024-06-30",
        "customer_tier": "Silver",
    }
    profiles = [
        {
            "customer_id": make_customer_id(n),
            **(tenured_profile if n < 6 else new_profile),
        }
        for n in range(1, 8)
    ]
    transfers = [
        {"sender": make_customer_id(n), "transaction_date": d}
        for n in TRANSFER_DATES
        for d in TRANSFER_DATES[n]
    ]
    on_time_bill = {"month": "2025-03", "payment_date": "2025-03-01"}
    late_bills = [
        {
            "customer_id": make_customer_id(n),
            "month": f"2025-{month}",
            "payment_date": f"2025-{month}-2",
        }
        for n, months in LATE_MONTHS.items()
        for month in months
    ]
    return write_tables(
        tmp_path_factory.mktemp("small_bank"),
        raw_customer_profiles=make_delivery_rows(
            PROFILES, {"city": "Moved from here"}, *profiles
        ),
        raw_transactions=make_delivery_rows(TRANSACTIONS, *transfers),
        raw_credit_cards_billing=make_delivery_rows(BILLS, on_time_bill, *late_bills),
        archived_loans=[
            {"file_id": file_id, "row_no": row_no, "loan_reason": reason}
            for file_id, reasons in REASONS.items()
            for row_no, reason in enumerate(reasons, 1)
        ],
        english_words=[{"word": word} for word in ("a", "i", "car", "car", "Yyy", "1")],
        incoming_files=[
            dict(
                file_path=path,
                modified_at=datetime(2025, 6, 24, *hour_minute, tzinfo=UTC),
                content=b"",
            )
            for path, hour_minute in LANDED_FILES.items()
        ],
        folder_status=[
            {"folder": FOLDER, "dataset": "loans", "valid": True, "saved": False},
            {
                "folder": FOLDER,
                "dataset": "support_tickets",
                "valid": False,
                "saved": False,
            },
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, small_bank, name):
    rows = sorted(map(tuple, discover_jobs()[name](spark, small_bank).collect()))
    assert rows == [pytest.approx(row) for row in EXPECTED[name]]


def test_sender_churns_at_first_month_end_after_90_inactive_days(spark, small_bank):
    history = sorted(
        discover_jobs()["churn_monthly_history"](spark, small_bank).collect()
    )
    since_march = [row[1:] for row in history[-4:]]
    assert since_march == [(2, 0, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (5, 1, 1, 0)]


def test_feature_drift_compares_distributions_over_baseline_deciles(spark, small_bank):
    # Both March senders were active on March 31, so by the end of April both move from bin 0 to 9.
    drift_df = discover_jobs()["churn_feature_drift"](spark, small_bank, MAR, APR)
    (april_row,) = drift_df.filter("feature = 'days_inactive'").collect()
    assert april_row[1:] == (
        date(2025, 4, 30),
        2,
        pytest.approx(2 * 2 / 7 * math.log(5)),
    )
