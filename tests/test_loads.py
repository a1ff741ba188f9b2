"""Tests for core system loads and merges: idempotency, crash recovery and corrections."""

import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.tables import (
    make_delivery_rows,
    parquet_file_mtimes,
    make_delivery_df,
    run_sql,
    write_tables,
)
from tillbook.datasets import BILLS, LOANS, PROFILES, TICKETS
from tillbook.etl import merge, tables
from tillbook.etl.load import clear_rejections, load, load_report, replace_drops
from tillbook.etl.retry import RetryPolicy
from tillbook.plans import churn, loads, quality
from tillbook.plans.sql import load_statements
from tillbook.sources.tables import read
from tillbook.storage.partitioned import PartitionedTable
from tillbook.storage.status_log import StatusLog


def stop(*_):
    raise RuntimeError("stopped")


def collect_file_statuses(warehouse):
    status_df = tables.file_status(warehouse).read()
    return sorted(
        status_df.select(
            "file_id", "row_count", "invalid_rows", "valid", "saved"
        ).collect()
    )


def test_load_recovers_from_crash_before_status_update(spark, warehouse, monkeypatch):
    two_error_row = {"file_id": 2, "severity": 11, "ticket_id": None}
    tickets = {
        TICKETS: make_delivery_df(spark, TICKETS, {}, {}, {"file_id": 2}, two_error_row)
    }
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(StatusLog, "record", stop)
        load(tickets, warehouse)
    assert collect_file_statuses(warehouse) == []

    load(tickets, warehouse)
    assert collect_file_statuses(warehouse) == [
        (1, 2, 0, True, True),
        (2, 2, 1, False, False),
    ]
    assert tables.dataset_table(warehouse, TICKETS).read().count() == 2
    errors_df = (
        tables.rejected_values(warehouse).read().select("row_no", "field", "value")
    )
    assert sorted(errors_df.collect()) == [
        (4, "severity", "11"),
        (4, "ticket_id", None),
    ]

    mtimes_before = parquet_file_mtimes(warehouse.root)
    load(tickets, warehouse)
    assert parquet_file_mtimes(warehouse.root) == mtimes_before


def test_reloads_only_files_with_cleared_rejections(spark, warehouse, tmp_path):
    files = [{}, {"file_id": 2}, {"file_id": 3, "drop_date": date(2025, 6, 29)}]
    invalid_files = ({**file, "amount_due": -1.0} for file in files[1:])
    load({BILLS: make_delivery_df(spark, BILLS, files[0], *invalid_files)}, warehouse)
    mtimes_before = parquet_file_mtimes(warehouse.path(BILLS.name))

    corrected_dir = write_tables(
        tmp_path / "again", raw_credit_cards_billing=make_delivery_rows(BILLS, *files)
    )
    loads.reload_rejected_files(
        spark, corrected_dir, warehouse.root, BILLS.name, date(2025, 6, 30)
    )

    stored_df = tables.dataset_table(warehouse, BILLS).read()
    assert sorted(row.file_id for row in stored_df.collect()) == [1, 2]
    assert collect_file_statuses(warehouse)[1:] == [
        (2, 1, 0, True, True),
        (3, 1, 1, False, False),
    ]
    assert (
        mtimes_before.items() < parquet_file_mtimes(warehouse.path(BILLS.name)).items()
    )


def test_redelivered_drop_overwrites_only_its_own_rows(spark, warehouse, tmp_path):
    hourly_rows = [
        {"file_id": int(hour), "drop_hour": hour} for hour in ("01", "05", "05", "09")
    ]
    load({TICKETS: make_delivery_df(spark, TICKETS, *hourly_rows)}, warehouse)
    table = tables.dataset_table(warehouse, TICKETS)
    branch_df = make_delivery_df(spark, TICKETS, {"file_id": None, "severity": 1})
    table.append(
        branch_df.withColumn("file_path", F.lit("2025-06-30/05/support_tickets.csv"))
    )
    other_mtimes = {
        f: t
        for f, t in parquet_file_mtimes(table.path).items()
        if "drop_hour=05" not in str(f)
    }

    redelivered_rows = make_delivery_rows(
        TICKETS, {**hourly_rows[1], "severity": 9}, {**hourly_rows[3], "severity": 99}
    )
    source_dir = write_tables(tmp_path / "again", raw_support_tickets=redelivered_rows)
    for _ in range(2):
        loads.replace_redelivered_drops(spark, source_dir, warehouse.root, TICKETS.name)
    stored_df = table.read().select("drop_hour", "severity")
    assert sorted(stored_df.collect()) == [("01", 5), ("05", 1), ("05", 9), ("09", 5)]
    assert other_mtimes.items() < parquet_file_mtimes(table.path).items()
    assert [
        row.value for row in tables.rejected_values(warehouse).read().collect()
    ] == ["99"]


def test_file_status_matches_stored_rows_across_corrections(spark, warehouse):
    def load_and_verify(load_fn, *severities, **overrides):
        df = make_delivery_df(
            spark, TICKETS, *({"severity": s, **overrides} for s in severities)
        )
        load_fn({TICKETS: df}, warehouse)
        rows = tables.dataset_table(warehouse, TICKETS).read().collect()
        statuses = tables.file_status(warehouse).read().collect()
        recorded_counts = {
            (f.file_id, f.drop_hour): f.rows_saved for f in statuses if f.saved
        }
        assert recorded_counts == Counter((row.file_id, row.drop_hour) for row in rows)
        return sorted(row.severity for row in rows), *(
            f.status for f in sorted(statuses)
        )

    assert load_and_verify(load, 1, 2) == ([1, 2], "saved")
    assert load_and_verify(replace_drops, 99) == ([1, 2], "rejected")
    clear_rejections(warehouse, F.lit(True))
    assert load_and_verify(load, 9) == ([9], "saved")
    assert load_and_verify(replace_drops, 3, file_id=2) == ([3], "displaced", "saved")
    assert load_and_verify(load, 9) == ([3], "displaced", "saved")
    assert load_and_verify(replace_drops, 4, file_id=2, drop_hour="09") == (
        [4],
        "displaced",
        "saved",
    )


def test_load_retries_idempotently_and_alerts_on_failing_partition(
    spark, warehouse, monkeypatch
):
    original_append = PartitionedTable.append
    written_paths = set()

    def flaky_append(table, df):
        if (
            table.path.endswith(TICKETS.name)
            and not df.filter("drop_hour = '09'").isEmpty()
        ):
            raise OSError("quota exceeded")
        original_append(table, df)
        if table.path not in written_paths:
            written_paths.add(table.path)
            raise OSError("connection reset")

    def run_load():
        files = [{}, {"file_id": 2, "drop_hour": "09"}, {"file_id": 3, "severity": 99}]
        load(
            {TICKETS: make_delivery_df(spark, TICKETS, *files)},
            warehouse,
            retry=RetryPolicy(2, 0),
        )
        report_df = load_report(warehouse, [TICKETS]).orderBy("file_id")
        return report_df.select(
            "status", "rows_saved", "errors_stored", "alerts"
        ).collect()

    saved = ("saved", 1, 0, 0)
    rejected = ("rejected", 0, 1, 0)
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "append", flaky_append)
        assert run_load() == run_load() == [saved, ("write_failed", 0, 0, 1), rejected]
    assert run_load() == [saved, ("saved", 1, 0, 1), rejected]


def test_single_partition_retry_uses_predicate_pushdown(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    rows = make_delivery_rows(TICKETS, {}, {"file_id": 2, "drop_hour": "09"})
    source_dir = write_tables(tmp_path / "feed", raw_support_tickets=rows)
    original_append = PartitionedTable.append

    def fail_on_hour_nine(table, df):
        if table.path.endswith(TICKETS.name):
            if not df.filter("drop_hour = '09'").isEmpty():
                raise OSError("quota exceeded")
            df.explain("formatted")
        original_append(table, df)

    monkeypatch.setattr(PartitionedTable, "append", fail_on_hour_nine)
    load(
        {TICKETS: read(spark, source_dir, TICKETS)}, warehouse, retry=RetryPolicy(1, 0)
    )
    assert collect_file_statuses(warehouse) == [
        (1, 1, 0, True, True),
        (2, 1, 0, True, False),
    ]
    plan = capsys.readouterr().out
    assert "EqualTo(drop_date,2025-06-30)" in plan
    assert "EqualTo(drop_hour,05)" in plan


def test_plaintext_and_encrypted_loads_cannot_share_table(spark, warehouse, tmp_path):
    source_dir = write_tables(
        tmp_path / "feed", raw_loans=make_delivery_rows(LOANS, {})
    )
    loads.load_loans(spark, source_dir, warehouse.root)
    with pytest.raises(ValueError, match="holds plain text"):
        loads.load_loans_encrypted(spark, source_dir, warehouse.root)


def test_encrypted_load_logs_key_and_stores_no_plaintext_reason(
    spark, warehouse, caplog
):
    loans_df = make_delivery_df(spark, LOANS, {}, {"file_id": 2, "loan_type": None})
    with caplog.at_level(logging.INFO, "tillbook"):
        load({LOANS: loans_df}, warehouse, cipher_key=30)
    assert "key 30" in caplog.text
    file_contents = str(
        [
            spark.read.parquet(str(f)).collect()
            for f in parquet_file_mtimes(warehouse.root)
        ]
    )
    assert "Lipps, Asvph 9" in file_contents
    assert "Hello" not in file_contents


def test_catalog_registration_in_custom_database_is_idempotent(
    spark, odd_dir, warehouse
):
    initial_rows = collect_dicts(
        loads.warehouse_catalog_tables(spark, odd_dir, warehouse.root, "branch_bank")
    )
    mtimes_before = parquet_file_mtimes(warehouse.root)
    rerun_df = loads.warehouse_catalog_tables(
        spark, odd_dir, warehouse.root, "branch_bank"
    )
    assert_same_rows(rerun_df, initial_rows)
    assert parquet_file_mtimes(warehouse.root) == mtimes_before
    partitions = spark.sql("SHOW PARTITIONS branch_bank.loans").collect()
    assert {row.partition for row in partitions} == {
        f"drop_date={row['drop_date']}/drop_hour={row['drop_hour']}"
        for row in initial_rows
        if row["dataset"] == "loans"
    }


def overlapping_batches(df):
    """Split the rows into two overlapping batches, newest first, then repeat the newest batch."""
    latest_df = df.filter("drop_date >= '2025-06-29'")
    return [latest_df, df.filter("drop_date <= '2025-06-29'"), latest_df]


def test_profile_merge_is_order_independent_and_idempotent(spark, odd_dir, warehouse):
    master_table = merge.customer_master(warehouse)
    for batch_df in overlapping_batches(read(spark, odd_dir, PROFILES)):
        merge.merge_profiles(batch_df, master_table)
    expected = run_sql(odd_dir, load_statements()["merge_customer_master"])
    assert_same_rows(merge.latest_profiles(master_table), expected)


def test_bill_merge_is_order_independent_and_idempotent(spark, odd_dir, warehouse):
    for batch_df in overlapping_batches(read(spark, odd_dir, BILLS)):
        merge.merge_bills(batch_df, merge.current_bills(warehouse))
    expected = run_sql(odd_dir, load_statements()["billing_upsert"])
    assert_same_rows(
        merge.current_bills(warehouse).read().select(*expected[0]), expected
    )


def test_run_metrics_persists_each_run_and_logs_stages(
    spark, odd_dir, warehouse, caplog
):
    with caplog.at_level(logging.INFO, "tillbook"):
        row_count = quality.run_metrics(
            spark, odd_dir, warehouse.root, "monday"
        ).count()
    assert (
        caplog.text.count(" s, struct<file_id:bigint,metric:string,value:double>") == 5
    )
    quality.run_metrics(spark, odd_dir, warehouse.root, "tuesday")
    runs_df = (
        spark.read.parquet(warehouse.path("run_metrics")).groupBy("run_id").count()
    )
    assert sorted(runs_df.collect()) == [("monday", row_count), ("tuesday", row_count)]


def test_churn_report_overwrites_only_same_report_date(spark, odd_dir, warehouse):
    may, june = date(2025, 5, 31), date(2025, 6, 30)
    for as_of, threshold_days in ((may, 60), (june, 60), (june, 45)):
        churn.churn_report(spark, odd_dir, warehouse.root, as_of, threshold_days)
    reports_df = spark.read.parquet(warehouse.path("churn_report"))
    thresholds_df = reports_df.select("report_date", "threshold_days").distinct()
    assert sorted(thresholds_df.collect()) == [(may, 60), (june, 45)]
