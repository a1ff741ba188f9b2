"""Tests for branch file ingestion: statuses, idempotency, crash recovery and write failures."""

import os
import time
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.landed import data_files, day
from tests.support.odd_tables import to_delimited_text
from tests.support.tables import VALID_RECORDS, add_rows, parquet_file_mtimes, read_rows
from tillbook.datasets import BILLS, LOANS
from tillbook.etl import tables
from tillbook.etl.ingest import Ingest
from tillbook.etl.insights import CityInsights
from tillbook.etl.notifications import build_outbox
from tillbook.etl.retry import WriteOutcome, RetryPolicy, write_parts
from tillbook.plans import ingest as jobs
from tillbook.plans.landing import pack_folder
from tillbook.schema import Schema
from tillbook.sources import folders
from tillbook.sources.landing import LandingFolder, LandingTable
from tillbook.storage.partitioned import PartitionedTable
from tillbook.storage.paths import OwnedFolder
from tillbook.storage.status_log import StatusLog
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.ingest import ingest_from_folder

OUTCOME_COLUMNS = (
    "file_path",
    "dataset",
    "drop_date",
    "drop_hour",
    "status",
    "rows_saved",
)
REJECTED_STATUSES = ("unreadable", "bad_header", "bad_rows")

LOAN = VALID_RECORDS["loans"]
TWO_LOANS = to_delimited_text([LOAN, LOAN], "|")
# Synthetic test data: the second amount is invalid.
BAD_LOANS = to_delimited_text([LOAN, {**LOAN, "amount_utilized": -1}], "|")


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing zone"
    root.mkdir()
    return root


def write_landing_file(root, path, text, minute=0):
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text)
    mtime = datetime(2025, 6, 24, 5, minute, tzinfo=UTC).timestamp()
    os.utime(file, (mtime, mtime))


def make_file_row(path, text, minute=0):
    modified_at = datetime(2025, 6, 24, 5, minute, tzinfo=UTC)
    return {"file_path": path, "modified_at": modified_at, "content": text.encode()}


def outcomes_by_path(outcomes_df):
    return {
        row.file_path: (row.status, row.rows_saved) for row in outcomes_df.collect()
    }


def test_backlog_records_every_file_and_is_idempotent(spark, data_dir, warehouse):
    files = data_files(data_dir)
    expected = [file.show(*OUTCOME_COLUMNS) for file in files]
    assert_same_rows(jobs.ingest_backlog(spark, data_dir, warehouse.root), expected)

    messages = collect_dicts(jobs.ingest_notifications(spark, data_dir, warehouse.root))
    assert_same_rows(Ingest(warehouse).outcomes().select(*OUTCOME_COLUMNS), expected)
    assert sorted(message["subject"] for message in messages) == sorted(
        [
            f"Rejected: {file.file_path}"
            for file in files
            if file.status in REJECTED_STATUSES
        ]
        + [f"Ingest of {drop_date}" for drop_date in {file.drop_date for file in files}]
    )
    assert all(message["body"] for message in messages)


def test_resume_processes_only_pending_files(spark, data_dir):
    flags = {
        (row["folder"], row["dataset"]): row
        for row in read_rows(data_dir, "folder_status")
    }
    earliest = {
        (file.folder, file.dataset): file
        for file in data_files(data_dir)
        if file.is_first
    }
    expected = []
    for key in flags.keys() | earliest.keys():
        entry, file = flags.get(key, {"valid": None, "saved": False}), earliest.get(key)
        if entry["valid"] is False or entry["saved"]:
            result = ("skipped", entry["valid"], entry["saved"], 0)
        elif file is None:
            result = ("no_file", entry["valid"], entry["saved"], 0)
        else:
            valid = file.status not in REJECTED_STATUSES
            saved = file.status == "saved"
            result = ("processed", valid, saved, file.rows_saved)
        columns = ("folder", "dataset", "action", "valid", "saved", "rows_saved")
        expected.append(dict(zip(columns, (*key, *result))))
    assert_same_rows(jobs.ingest_resume_from_status(spark, data_dir), expected)


def control_value(file, record):
    match file.dataset:
        case "customer_profiles":
            return (file.drop_date - day(record["account_open_date"])).days // 365.25
        case "support_tickets":
            return (file.drop_date - day(record["complaint_date"])).days
        case "credit_cards_billing":
            return 5.15 * max(
                (day(record["payment_date"]) - day(record["month"] + "-1")).days, 0
            )
        case "transactions":
            return 0.5 + 0.001 * int(record["transaction_amount"])
    return 0.2 * int(record["amount_utilized"]) + 1000


def test_stream_writes_enriched_rows_per_drop(spark, data_dir):
    files_by_drop = defaultdict(list)
    for file in data_files(data_dir):
        if file.status == "saved":
            files_by_drop[file.dataset, file.drop_date, file.drop_hour].append(file)
    expected = [
        {
            **files[0].show("dataset", "drop_date", "drop_hour"),
            "files": len(files),
            "row_count": sum(file.rows_saved for file in files),
            "derived_total": float(
                sum(control_value(f, r) for f in files for r in f.records)
            ),
        }
        for files in files_by_drop.values()
    ]
    assert_same_rows(jobs.ingest_stream(spark, data_dir), expected)


def test_watcher_recovers_from_crash_before_status_update(
    spark, landing, warehouse, monkeypatch
):
    def run_watcher():
        return jobs.watch_folder(spark, str(landing), warehouse.root)

    def simulate_crash(*_):
        raise RuntimeError("stopped before the flags")

    write_landing_file(landing, "a/2025-06-24/05/loans.txt", TWO_LOANS)
    write_landing_file(landing, "b/2025-06-24/05/loans.txt", BAD_LOANS)
    write_landing_file(landing, "c/2025-06-24/05/loans.json", "[]")
    write_landing_file(landing, "far/d é%20/2025-06-24/05/Loans.CSV.tmp", TWO_LOANS)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(StatusLog, "record", simulate_crash)
        run_watcher()
    assert tables.dataset_table(warehouse, LOANS).read().count() == 2
    assert tables.folder_status(warehouse).read().isEmpty()
    (alert,) = build_outbox(Ingest(warehouse)).filter("kind = 'failure'").collect()
    assert alert.body == "RuntimeError: stopped before the flags"

    write_landing_file(landing, "c/2025-06-24/05/loans.txt", TWO_LOANS, minute=1)
    (temp_file,) = landing.rglob("*.tmp")
    temp_file.rename(temp_file.with_suffix(""))
    assert outcomes_by_path(run_watcher()) == {
        "a/2025-06-24/05/loans.txt": ("saved", 2),
        "b/2025-06-24/05/loans.txt": ("bad_rows", 0),
        "c/2025-06-24/05/loans.json": ("empty", 0),
        "c/2025-06-24/05/loans.txt": ("duplicate", 0),
        "far/d é%20/2025-06-24/05/Loans.CSV": ("saved", 2),
    }
    (rejection,) = tables.rejected_files(warehouse).read().collect()
    assert (
        rejection.report == '\nRow (2)\n  - amount_utilized: "-1" is a negative number.'
    )

    mtimes_before = parquet_file_mtimes(warehouse.root)
    run_watcher()
    assert parquet_file_mtimes(warehouse.root) == mtimes_before


def test_skips_files_removed_or_modified_after_listing(spark, landing):
    for name in ("loans.txt", "loans.tmp", "loans.json"):
        write_landing_file(landing, name, TWO_LOANS)
    files_df = pack_folder(spark, str(landing))
    write_landing_file(landing, "loans.json", "[]")
    (landing / "loans.tmp").rename(landing / "loans.csv")
    assert [file.file_path for file in files_df.collect()] == ["loans.txt"]


def test_rejection_persists_until_cleared(spark, landing, warehouse):
    path = "2025-06-24/05/loans.txt"

    def run_ingest():
        return outcomes_by_path(
            jobs.ingest_folder(spark, str(landing), warehouse.root, cipher_key=30)
        )[path]

    write_landing_file(landing, path, BAD_LOANS)
    assert run_ingest() == ("bad_rows", 0)
    write_landing_file(landing, path, TWO_LOANS)
    assert run_ingest() == ("bad_rows", 0)
    Ingest(warehouse).clear_rejections(F.col("file_path") == path)
    assert run_ingest() == ("saved", 2)

    loan = tables.dataset_table(warehouse, LOANS).read().first()
    assert (loan.loan_reason, loan.age, loan.total_cost) == (
        "Lipps, Asvph 9",
        14,
        3000.0,
    )
    assert Path(
        warehouse.path("loans", "drop_date=2025-06-24", "drop_hour=05")
    ).is_dir()


def test_persistent_write_failure_alerts_without_blocking_other_partitions(
    spark, landing, warehouse, monkeypatch
):
    original_append = PartitionedTable.append

    def fail_on_hour_nine(table, df):
        if table.path.endswith("loans"):
            error_expr = F.when(
                F.col("drop_hour") == "09", F.raise_error("quota exceeded")
            )
            df = df.withColumn("age", error_expr.otherwise(F.col("age")))
        original_append(table, df)

    for hour in ("05", "09"):
        write_landing_file(landing, f"2025-06-24/{hour}/loans.txt", TWO_LOANS)
    ingest = Ingest(warehouse, retry=RetryPolicy(attempts=2, pause_seconds=0))
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "append", fail_on_hour_nine)
        ingest.run(LandingFolder(spark, str(landing)))

    status_df = ingest.outcomes().select(
        "drop_hour", "status", "valid", "saved", "write_attempts"
    )
    assert sorted(status_df.collect()) == [
        ("05", "saved", True, True, 3),
        ("09", "write_failed", True, False, 3),
    ]
    (alert,) = build_outbox(ingest).filter("kind = 'failure'").collect()
    assert alert.subject == "Not stored: 2025-06-24/09/loans.txt"
    assert "quota exceeded" in alert.body

    ingest.run(LandingFolder(spark, str(landing)))
    assert set(outcomes_by_path(ingest.outcomes()).values()) == {("saved", 2)}
    assert build_outbox(ingest).filter("kind = 'failure'").isEmpty()


def test_retries_isolate_failing_partitions():
    write_calls = []

    def write(partitions):
        write_calls.append(partitions)
        if len(write_calls) == 1 or 700 in partitions:
            raise OSError("disk full")

    policy = RetryPolicy(attempts=3, pause_seconds=0)
    assert write_parts(write, [1, 2], policy) == dict.fromkeys(
        [1, 2], WriteOutcome(2, None)
    )

    outcomes = write_parts(write, range(1024), policy)
    assert len(outcomes) == 1024
    assert {part: o.error for part, o in outcomes.items() if o.error} == {
        700: "OSError: disk full"
    }
    assert len(write_calls) == 2 + 3 + 1 + 2 * 10


def test_full_outage_retries_with_backoff_without_bisecting(monkeypatch):
    batch_sizes, delays = [], []
    monkeypatch.setattr(time, "sleep", delays.append)

    def write(partitions):
        batch_sizes.append(len(partitions))
        raise OSError("no route to host")

    outcomes = write_parts(write, range(42), RetryPolicy())
    assert outcomes == dict.fromkeys(
        range(42), WriteOutcome(3, "OSError: no route to host")
    )
    assert (batch_sizes, delays) == ([42, 42, 42, 0, 0, 0], [1, 2, 1, 2])


def test_lenient_types_accept_integer_amounts(spark, landing, warehouse):
    bill = {**VALID_RECORDS[BILLS.name], "amount_due": 100, "amount_paid": 40}
    write_landing_file(
        landing, "2025-06-24/05/credit_cards_billing.csv", to_delimited_text([bill])
    )
    Ingest(warehouse, strict_types=False).run(LandingFolder(spark, str(landing)))
    stored_bill = tables.dataset_table(warehouse, BILLS).read().first()
    assert (stored_bill.debt, stored_bill.payment_date) == (60.0, date(2025, 5, 1))


def test_custom_schema_defines_ingested_datasets(spark, landing, warehouse):
    card_fields = {"card no": {"type": "int", "range": (1, 9)}}
    loss_fields = {"card no": {"type": "str", "regex": "X+"}, "report": {"type": "str"}}
    schema = Schema({"cards": card_fields, "losses": loss_fields})
    write_landing_file(
        landing, "a/2025-06-24/05/losses.csv", "card no,report\nXX,stolen\n"
    )
    write_landing_file(landing, "a/2025-06-24/05/cards.csv", "card no\n1\n9\n")
    write_landing_file(landing, "b/2025-06-24/05/cards.csv", "card no\n10\n")
    write_landing_file(landing, "b/2025-06-24/05/loans.txt", TWO_LOANS)
    assert outcomes_by_path(
        jobs.ingest_folder(spark, str(landing), warehouse.root, schema)
    ) == {
        "a/2025-06-24/05/cards.csv": ("saved", 2),
        "a/2025-06-24/05/losses.csv": ("saved", 1),
        "b/2025-06-24/05/cards.csv": ("bad_rows", 0),
    }
    with pytest.raises(ValueError, match="no sensitive field"):
        Ingest(warehouse, schema, cipher_key=3)


def test_folder_and_table_sources_match_regardless_of_batch_size(
    spark, odd_dir, landing, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "FOLDERS_PER_START", 5)
    ignored_by_spark = [
        make_file_row("first empty/2025-06-24/05/loans.txt", ""),
        make_file_row("_branch/.2/2025-06-24/05/loans.txt", TWO_LOANS),
        make_file_row("tie/2025-06-24/05/loans.txt", TWO_LOANS),
    ]
    conflicting_files = [
        make_file_row("first empty/2025-06-24/05/loans.csv", TWO_LOANS, minute=1),
        make_file_row("tie/2025-06-24/05/loans.csv", TWO_LOANS),
    ]
    source_dir = str(tmp_path / "the feed%20")
    for files in (
        read_rows(odd_dir, "incoming_files") + ignored_by_spark,
        conflicting_files,
    ):
        add_rows(source_dir, "incoming_files", files)
        for path, modified_at, content in (file.values() for file in files):
            (landing / path).parent.mkdir(parents=True, exist_ok=True)
            (landing / path).write_bytes(content)
            os.utime(landing / path, (0, modified_at.timestamp()))
    expected = [file.show(*OUTCOME_COLUMNS) for file in data_files(source_dir)]

    batched_sources = (
        LandingFolder(spark, str(landing), lot_files=len(expected) * 2 // 3),
        LandingTable(spark, source_dir, lot_bytes=1),
    )
    for source in batched_sources:
        ingest = Ingest(Warehouse.at(spark))
        assert_same_rows(
            ingest.outcomes(ingest.run(source)).select(*OUTCOME_COLUMNS), expected
        )
        assert ingest.status.version() > 1


def test_watcher_ingests_file_only_once_stable(spark, landing, warehouse):
    path = "2025-06-24/05/loans.txt"
    ingest = Ingest(warehouse)
    batch_outcomes = []
    write_landing_file(landing, path, TWO_LOANS[:-30])
    os.utime(landing / path)

    def after_batch():
        batch_outcomes.append(outcomes_by_path(ingest.outcomes()))
        write_landing_file(landing, path, TWO_LOANS)
        assert len(batch_outcomes) < 2, "seen enough"

    with pytest.raises(StreamingQueryException, match="seen enough"):
        ingest_from_folder(
            LandingFolder(spark, str(landing), 600), ingest, "1 second", after_batch
        )
    assert batch_outcomes == [{}, {path: ("saved", 2)}]
    assert tables.rejected_files(warehouse).read().isEmpty()


def test_single_hour_ingest_does_not_read_other_partitions(spark, warehouse, tmp_path):
    for partition in (
        "drop_date=2025-06-23/drop_hour=05",
        "drop_date=2025-06-24/drop_hour=01",
    ):
        # Deliberately corrupt file, so any read of this partition fails.
        write_landing_file(
            Path(warehouse.path("loans")), f"{partition}/damaged.parquet", "no Parquet"
        )
    add_rows(
        tmp_path,
        "incoming_files",
        [make_file_row("2025-06-24/05/loans.txt", TWO_LOANS)],
    )
    outcomes_df = jobs.ingest_backlog(spark, str(tmp_path), warehouse.root)
    assert outcomes_by_path(outcomes_df) == {"2025-06-24/05/loans.txt": ("saved", 2)}


def test_restart_retries_failed_writes_without_new_input(
    spark, warehouse, tmp_path, monkeypatch
):
    original_append = PartitionedTable.append

    def fail_on_loans(table, df):
        if table.path.endswith("loans"):
            raise OSError("no route to host")
        original_append(table, df)

    def run_stream():
        drops_df = jobs.ingest_stream(spark, str(tmp_path), warehouse.root)
        return drops_df.select("row_count").collect()

    add_rows(
        tmp_path,
        "incoming_files",
        [make_file_row("2025-06-24/05/loans.txt", TWO_LOANS)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "append", fail_on_loans)
        patch.setattr(RetryPolicy, "pause_after", lambda *_: None)
        assert run_stream() == run_stream() == []
    assert run_stream() == [(2,)]
    assert tables.write_alerts(warehouse).read().count() == 1


def test_encrypted_ingest_never_writes_plaintext_reason(
    spark, landing, warehouse, monkeypatch
):
    file_contents = []
    original_remove = OwnedFolder.remove

    def capture_contents(folder):
        file_contents.extend(
            str(pq.ParquetFile(file).read().to_pylist())
            for file in parquet_file_mtimes(folder)
        )

    monkeypatch.setattr(
        OwnedFolder,
        "remove",
        lambda self: (capture_contents(self.path), original_remove(self)),
    )
    write_landing_file(landing, "a/2025-06-24/05/loans.txt", TWO_LOANS)
    write_landing_file(landing, "b/2025-06-24/05/loans.txt", BAD_LOANS)
    write_landing_file(
        landing, "no header/2025-06-24/05/loans.txt", TWO_LOANS.partition("\n")[2]
    )
    jobs.ingest_folder(spark, str(landing), warehouse.root, cipher_key=30)
    assert "Lipps, Asvph 9" in str(file_contents)
    capture_contents(warehouse.root)
    assert "Hello" not in str(file_contents)
    with pytest.raises(ValueError, match="enciphered"):
        jobs.ingest_folder(spark, str(landing), warehouse.root)


def expected_insights(data_dir):
    city_by_customer = {}
    revenue = defaultdict(float)
    active_customers = set()
    saved_files = [file for file in data_files(data_dir) if file.status == "saved"]
    for file in sorted(
        saved_files, key=lambda f: (f.drop_date, f.drop_hour, f.file_path)
    ):
        for record in file.records:
            if file.dataset == "customer_profiles":
                city_by_customer[record["customer_id"]] = record.get("city")
            elif file.dataset == "credit_cards_billing":
                revenue[record["customer_id"]] += control_value(file, record)
            elif file.dataset == "transactions":
                revenue[record["sender"]] += control_value(file, record)
                if day(record["transaction_date"]) >= date(2025, 6, 30) - timedelta(90):
                    active_customers.add(record["sender"])
    for city in set(city_by_customer.values()) - {None}:
        customers = {
            cid for cid, home_city in city_by_customer.items() if home_city == city
        }
        total = sum(revenue[cid] for cid in customers)
        churned = len(customers - active_customers)
        yield {
            "city": city,
            "customers": len(customers),
            "churned_customers": churned,
            "churn_rate": churned / len(customers),
            "revenue": total,
            "arpu": total / len(customers),
        }


def test_incremental_insights_recover_from_crash_after_update(
    spark, sample_dir, warehouse, tmp_path, monkeypatch
):
    files = sorted(
        read_rows(sample_dir, "incoming_files"), key=lambda file: file["modified_at"]
    )
    original_update = CityInsights.update

    def update_then_crash(insights):
        original_update(insights)
        raise RuntimeError("stopped")

    add_rows(tmp_path, "incoming_files", files[:100])
    with (
        monkeypatch.context() as patch,
        pytest.raises(StreamingQueryException, match="stopped"),
    ):
        patch.setattr(CityInsights, "update", update_then_crash)
        jobs.stream_files_to_insights(spark, str(tmp_path), warehouse.root)
    add_rows(tmp_path, "incoming_files", files[100:])
    report_df = jobs.stream_files_to_insights(spark, str(tmp_path), warehouse.root)
    assert_same_rows(report_df, expected_insights(sample_dir))


def test_empty_folder_produces_no_insights(spark, landing, warehouse):
    assert jobs.watch_folder_for_insights(spark, str(landing), warehouse.root).isEmpty()
