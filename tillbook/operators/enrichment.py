"""Derived columns added to each dataset before it is loaded into the warehouse.

Ages are computed relative to the row's ``drop_date``, so reloads are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import tariffs
from tillbook.functions.cipher import encipher
from tillbook.functions.dates import month_start
from tillbook.schema import Dataset
from tillbook.storage.columns import Columns


def _profile_columns(dataset: Dataset) -> dict[str, Column]:
    tenure = tariffs.tenure(dataset["account_open_date"].typed, F.col("drop_date"))
    return {"tenure": tenure, "customer_segment": tariffs.tenure_segment(tenure)}


def _ticket_columns(dataset: Dataset) -> dict[str, Column]:
    return {"age": F.datediff("drop_date", dataset["complaint_date"].typed)}


def _bill_columns(dataset: Dataset) -> dict[str, Column]:
    amount_due = F.col("amount_due")
    amount_paid = F.col("amount_paid")
    due_date = month_start(dataset["month"].typed)
    payment_date = dataset["payment_date"].typed
    late_days = F.datediff(payment_date, due_date)
    fine = tariffs.fine(late_days)
    return {
        "payment_date": payment_date,
        "fully_paid": amount_paid >= amount_due,
        "debt": tariffs.debt(amount_due, amount_paid),
        "due_date": due_date,
        "late_days": late_days,
        "fine": fine,
        "total_amount": amount_due + fine,
    }


def _transaction_columns(dataset: Dataset) -> dict[str, Column]:
    amount = F.col("transaction_amount")
    cost = tariffs.transfer_cost(amount)
    return {"cost": cost, "total_amount": amount + cost}


def _loan_columns(dataset: Dataset) -> dict[str, Column]:
    return {
        "age": F.datediff("drop_date", dataset["utilization_date"].typed),
        "total_cost": tariffs.loan_cost(F.col("amount_utilized")),
    }


class _Enrichment(NamedTuple):
    derive: Callable[[Dataset], dict[str, Column]]
    types: Columns


_NO_ENRICHMENT = _Enrichment(lambda dataset: {}, {})
_ENRICHMENTS = {
    "customer_profiles": _Enrichment(
        _profile_columns, {"tenure": "int", "customer_segment": "string"}
    ),
    "support_tickets": _Enrichment(_ticket_columns, {"age": "int"}),
    "credit_cards_billing": _Enrichment(
        _bill_columns,
        {
            "payment_date": "date",
            "fully_paid": "boolean",
            "debt": "double",
            "due_date": "date",
            "late_days": "int",
            "fine": "double",
            "total_amount": "double",
        },
    ),
    "transactions": _Enrichment(
        _transaction_columns, {"cost": "double", "total_amount": "double"}
    ),
    "loans": _Enrichment(_loan_columns, {"age": "int", "total_cost": "double"}),
}


def enrich(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the dataset's derived columns.

    The values are only meaningful for valid rows, but invalid rows never raise an error.
    """
    return df.withColumns(
        _ENRICHMENTS.get(dataset.name, _NO_ENRICHMENT).derive(dataset)
    )


def enriched_columns(dataset: Dataset) -> Columns:
    """Return the names and types of the dataset's source and derived columns after `enrich`."""
    return {**dataset.columns, **_ENRICHMENTS.get(dataset.name, _NO_ENRICHMENT).types}


def mask_sensitive(
    df: DataFrame, dataset: Dataset, key: Column | int | None
) -> DataFrame:
    """Encrypt the dataset's sensitive fields. This is a no-op if `key` is None."""
    fields = dataset.sensitive_fields if key is not None else []
    return df.withColumns(
        {field.name: encipher(F.col(field.name), key) for field in fields}
    )


def with_standard_dates(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Normalise date strings stored in a custom format to the format that reports expect."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    date_fields = [
        f for f in dataset.fields if f.name in string_cols and f.has_own_date_format
    ]
    return df.withColumns(
        {field.name: field.typed.cast("string") for field in date_fields}
    )
