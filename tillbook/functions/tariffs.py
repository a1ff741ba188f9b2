"""Column expressions for the bank's fees and customer segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fee schedule.
FINE_PER_LATE_DAY = 5.15
TRANSFER_BASE_FEE = 0.5
TRANSFER_FEE_RATE = 0.001
LOAN_INTEREST_RATE = 0.2
LOAN_BASE_FEE = 1000

# Customer segments are based on tenure in whole years.
DAYS_PER_YEAR = 365.25
LOYAL_ABOVE_YEARS = 5
NEWCOMER_BELOW_YEARS = 1


def tenure(open_date: Column, as_of: Column) -> Column:
    """Return the account age in whole years, negative if it was opened after `as_of`."""
    return F.floor(F.datediff(as_of, open_date) / DAYS_PER_YEAR).cast("int")


def tenure_segment(years: Column) -> Column:
    """Classify tenure as Loyal, Normal or Newcomer, or as Unknown if it is null."""
    return (
        F.when(years.isNull(), "Unknown")
        .when(years > LOYAL_ABOVE_YEARS, "Loyal")
        .when(years < NEWCOMER_BELOW_YEARS, "Newcomer")
        .otherwise("Normal")
    )


def debt(amount_due: Column, amount_paid: Column) -> Column:
    """Return the outstanding balance of a bill, or 0 if it was overpaid."""
    return F.when(amount_paid < amount_due, amount_due - amount_paid).otherwise(0.0)


def fine(late_days: Column) -> Column:
    """Return the late payment fine, or 0 if `late_days` is not positive."""
    return F.greatest(late_days, F.lit(0)) * FINE_PER_LATE_DAY


def transfer_cost(amount: Column) -> Column:
    """Return the transfer fee charged to the sender."""
    return amount * TRANSFER_FEE_RATE + TRANSFER_BASE_FEE


def loan_cost(amount: Column) -> Column:
    """Return the interest plus the base fee on a loan."""
    return amount * LOAN_INTEREST_RATE + LOAN_BASE_FEE
