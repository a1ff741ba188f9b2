"""Helpers for writing test input tables and reading them without Spark."""

import uuid
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.datasets import BANK
from tillbook.plans.sql import with_shared_ctes
from tillbook.sources import tables
from tillbook.storage.columns import to_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_AUXILIARY_TABLES = (
    tables.INCOMING_FILES,
    tables.FOLDER_STATUS,
    tables.ARCHIVED_LOANS,
    tables.ENGLISH_WORDS,
)
TABLES = {
    table.name: table for table in map(tables.table_of, (*BANK, *_AUXILIARY_TABLES))
}

# One valid synthetic record per dataset.
VALID_RECORDS = {
    "customer_profiles": {
        "customer_id": "CUST000001",
        "name": "Test Person",
        "gender": "Female",
        "age": 40,
        "city": "Testville",
        "account_open_date": "2020-01-15",
        "product_type": "Savings",
        "customer_tier": "Gold",
    },
    "support_tickets": {
        "ticket_id": "TICKET000001",
        "customer_id": "CUST000001",
        "complaint_category": "Unauthorized Transaction",
        "complaint_date": "2025-06-10",
        "severity": 5,
    },
    "credit_cards_billing": {
        "bill_id": "BILL0000001",
        "customer_id": "CUST000001",
        "month": "2025-05",
        "amount_due": 100.5,
        "amount_paid": 100.5,
        "payment_date": "2025-05-01",
    },
    "transactions": {
        "sender": "CUST000001",
        "receiver": "CUST000002",
        "transaction_amount": 100,
        "transaction_date": "2025-06-10",
    },
    "loans": {
        "customer_id": "CUST000001",
        "loan_type": "Auto Loan",
        "amount_utilized": 10000,
        "utilization_date": "2025-06-10",
        "loan_reason": "Hello, World 9",
    },
}


def make_delivery_rows(dataset, *overrides):
    """Build one row per dict of overrides to the valid record. `file_id` defaults to 1."""
    delivery_metadata = {
        "file_id": 1,
        "drop_date": date(2025, 6, 30),
        "drop_hour": "05",
    }
    return [
        {
            **delivery_metadata,
            "row_no": row_no,
            **VALID_RECORDS[dataset.name],
            **override,
        }
        for row_no, override in enumerate(overrides, start=1)
    ]


def make_delivery_df(spark, dataset, *overrides):
    """Return the rows from `make_delivery_rows` as a DataFrame."""
    table = tables.table_of(dataset)
    return spark.createDataFrame(
        _to_arrow_table(table, make_delivery_rows(dataset, *overrides)),
        to_ddl(table.columns),
    )


def add_rows(data_dir, table_name, rows):
    """Append `rows` to a table as a new Parquet file, simulating a new delivery."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLES[table_name], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir, **rows_by_table):
    """Write every table and return `data_dir`. Tables not in `rows_by_table` get an empty file."""
    for table_name in TABLES:
        add_rows(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a table's rows as dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a self-contained SQL statement on the tables in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.register(
                table_name, pq.read_table(Path(data_dir) / f"{table_name}.parquet")
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def select(data_dir, statement):
    """Add the shared CTEs to `statement` and execute it with `run_sql`."""
    return run_sql(data_dir, with_shared_ctes(statement))


def parquet_file_mtimes(root_dir):
    """Map each Parquet file under `root_dir` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(root_dir).rglob("*.parquet")}


def _to_arrow_table(table, rows):
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in table.columns.items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)
