"""Test that streaming results are independent of batch boundaries, input order and restarts."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.tables import (
    TABLES,
    add_rows,
    make_delivery_rows,
    parquet_file_mtimes,
    read_rows,
    run_sql,
    select,
    write_tables,
)
from tillbook.datasets import TICKETS, TRANSACTIONS
from tillbook.plans import live
from tillbook.plans.sql import load_statements
from tillbook.storage import keyed
from tillbook.storage.keyed import KeyedTable
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming import disputes, totals

STREAMED_TABLES = (
    "raw_transactions",
    "raw_support_tickets",
    "raw_credit_cards_billing",
)
WRITE_METHODS = (
    (KeyedTable, "upsert"),
    (KeyedTable, "replace"),
    (Warehouse, "publish"),
)
TICKET_COLUMNS = (
    "ticket_id",
    "customer_id",
    "complaint_category",
    "complaint_date",
    "severity",
)


@pytest.fixture
def run_in_pieces(spark, odd_dir, warehouse, tmp_path, monkeypatch):
    """Return a function that runs a job on each of three shuffled chunks of the edge-case tables.

    The second run fails after writing its results but before Spark commits the batch. Tables are
    compacted after every other batch, so compaction is also exercised during streaming.
    """
    monkeypatch.setattr(disputes, "BATCHES_PER_ERA", 2)
    monkeypatch.setattr(keyed, "MAX_DELTAS", 1)
    static_tables = {
        name: read_rows(odd_dir, name) for name in TABLES if name not in STREAMED_TABLES
    }
    input_dir = write_tables(tmp_path / "feed", **static_tables)
    rows_by_table = {name: read_rows(odd_dir, name) for name in STREAMED_TABLES}
    for rows in rows_by_table.values():
        random.Random(3).shuffle(rows)

    def inject_failure(write):
        def write_then_fail(*args, **kwargs):
            result = write(*args, **kwargs)
            if spark.streams.active:
                raise RuntimeError("stopped after the write")
            return result

        return write_then_fail

    def append_chunk(chunk_index):
        for name, rows in rows_by_table.items():
            add_rows(input_dir, name, rows[chunk_index::3])

    def run(job):
        append_chunk(0)
        job(spark, input_dir, warehouse.root)
        append_chunk(1)
        with monkeypatch.context() as patch:
            for cls, method_name in WRITE_METHODS:
                patch.setattr(
                    cls, method_name, inject_failure(getattr(cls, method_name))
                )
            with pytest.raises(
                StreamingQueryException, match="stopped after the write"
            ):
                job(spark, input_dir, warehouse.root)
        append_chunk(2)
        return job(spark, input_dir, warehouse.root)

    return run


@pytest.mark.parametrize(
    "name", [name for name in load_statements() if name.startswith("stream_")]
)
def test_restarts_and_replays_are_idempotent(run_in_pieces, odd_dir, name):
    assert_same_rows(
        run_in_pieces(getattr(live, name)), run_sql(odd_dir, load_statements()[name])
    )


def assert_one_copy_of_each_ticket(result_df, data_dir):
    valid_rows = select(
        data_dir,
        """SELECT ticket_id, customer_id, complaint_category, v_complaint_date AS complaint_date,
            severity, file_id, row_no FROM tickets WHERE ok""",
    )
    actual = collect_dicts(result_df)
    assert {tuple(row.items()) for row in actual} <= {
        tuple(row.items()) for row in valid_rows
    }
    expected = {tuple(row[name] for name in TICKET_COLUMNS) for row in valid_rows}
    assert sorted(
        tuple(row[name] for name in TICKET_COLUMNS) for row in actual
    ) == sorted(expected)


def test_tickets_are_deduplicated(spark, data_dir):
    assert_one_copy_of_each_ticket(
        live.stream_unique_tickets(spark, data_dir), data_dir
    )


def test_tickets_are_deduplicated_across_restarts(run_in_pieces, odd_dir):
    assert_one_copy_of_each_ticket(run_in_pieces(live.stream_unique_tickets), odd_dir)


def assert_scores_match_features(result_df, data_dir):
    features_query = """SELECT sender, count(*) AS recent_transactions,
            DATE '2025-06-30' - max(v_transaction_date) AS days_inactive
        FROM transfers
        WHERE v_sender IS NOT NULL AND v_transaction_date BETWEEN '2025-04-01' AND '2025-06-30'
        GROUP BY sender"""
    assert_same_rows(
        result_df.drop("churn_probability"), select(data_dir, features_query)
    )
    scores = result_df.drop("sender").distinct().collect()
    assert len(scores) == len({row[:2] for row in scores})
    assert all(0 <= row.churn_probability <= 1 for row in scores)


def test_identical_features_get_identical_scores(spark, data_dir):
    assert_scores_match_features(live.stream_churn_scoring(spark, data_dir), data_dir)


def test_scoring_reuses_model_across_restarts(run_in_pieces, odd_dir):
    assert_scores_match_features(run_in_pieces(live.stream_churn_scoring), odd_dir)


def test_inactive_senders_have_higher_churn_probability(spark, sample_dir):
    scores_df = live.stream_churn_scoring(spark, sample_dir)
    means = dict(
        scores_df.groupBy(scores_df.days_inactive > 30)
        .avg("churn_probability")
        .collect()
    )
    assert means[True] > 2 * means[False]


def test_late_row_merges_two_sessions(spark, warehouse, tmp_path):
    def append_and_get_sessions(*days):
        rows = make_delivery_rows(
            TRANSACTIONS, *({"transaction_date": day} for day in days)
        )
        add_rows(tmp_path, "raw_transactions", rows)
        result = live.stream_activity_spells(
            spark, str(tmp_path), warehouse.root
        ).collect()
        return sorted((str(row.first_date), row.transaction_count) for row in result)

    assert append_and_get_sessions("2025-01-01", "2025-06-30") == [
        ("2025-01-01", 1),
        ("2025-06-30", 1),
    ]
    assert append_and_get_sessions("2025-04-02") == [
        ("2025-01-01", 1),
        ("2025-04-02", 2),
    ]
    assert append_and_get_sessions("2025-04-01") == [("2025-01-01", 4)]


def test_later_as_of_date_flags_inactive_senders(spark, warehouse, tmp_path):
    add_rows(tmp_path, "raw_transactions", make_delivery_rows(TRANSACTIONS, {}))
    flags = [
        live.stream_churn_flags(spark, str(tmp_path), warehouse.root, as_of=day)
        .first()
        .churned
        for day in (date(2025, 6, 30), date(2025, 12, 31))
    ]
    assert flags == [0, 1]


def test_city_lookup_too_large_to_broadcast_uses_salted_join(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(totals, "MAX_BROADCAST_BYTES", 0)
    expected = run_sql(odd_dir, load_statements()["stream_fines_by_city"])
    assert_same_rows(live.stream_fines_by_city(spark, odd_dir), expected)


def test_batch_writes_sessions_only_for_affected_senders(spark, warehouse, tmp_path):
    def append_and_list_files(*senders):
        rows = make_delivery_rows(
            TRANSACTIONS, *({"sender": sender} for sender in senders)
        )
        add_rows(tmp_path, "raw_transactions", rows)
        live.stream_activity_spells(spark, str(tmp_path), warehouse.root)
        return parquet_file_mtimes(warehouse.root).keys()

    existing_files = append_and_list_files("CUST000001", "CUST000002", "CUST000003")
    written_rows = pq.read_table(
        list(append_and_list_files("CUST000002") - existing_files)
    )
    assert written_rows["sender"].to_pylist() == ["CUST000002"]


def test_complaint_join_reads_only_relevant_transfer_partitions(
    spark, warehouse, tmp_path
):
    days = ("2025-06-10", "2025-06-03", "2025-06-02", "2025-01-01", "2025-09-01")
    transfers = make_delivery_rows(
        TRANSACTIONS, *({"transaction_date": day} for day in days)
    )
    input_dir = write_tables(tmp_path / "feed", raw_transactions=transfers)
    live.stream_disputed_transfers(spark, input_dir, warehouse.root)

    history_files = parquet_file_mtimes(warehouse.path("dispute_candidates"))
    out_of_range_files = [
        file
        for file in history_files
        if min(pq.read_table(file)["row_no"].to_pylist()) > 3
    ]
    assert len(out_of_range_files) == 2
    for file in out_of_range_files:
        # Deliberately corrupt the file, so any attempt to read it fails.
        file.write_text("no Parquet")
    add_rows(input_dir, "raw_support_tickets", make_delivery_rows(TICKETS, {}))
    disputes_df = live.stream_disputed_transfers(spark, input_dir, warehouse.root)
    assert sorted(row.days_before for row in disputes_df.collect()) == [0, 7]


def test_state_store_uses_requested_partition_count(spark, warehouse, tmp_path):
    add_rows(tmp_path, "raw_transactions", make_delivery_rows(TRANSACTIONS, {}))
    live.stream_daily_transfer_totals(
        spark, str(tmp_path), warehouse.root, state_partitions=3
    )
    assert len(list(Path(warehouse.root).glob("_checkpoints/*/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
