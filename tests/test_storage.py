"""Test table consistency across retries, partial writes and long version histories."""

import shutil
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support.tables import parquet_file_mtimes, make_delivery_df
from tillbook.datasets import TICKETS
from tillbook.etl.tables import dataset_table
from tillbook.plans.loads import compact_warehouse
from tillbook.storage import compaction, keyed, paths
from tillbook.storage.columns import to_ddl
from tillbook.storage.compaction import compact, file_counts
from tillbook.storage.partitioned import PartitionedTable, partition_name
from tillbook.storage.scratch import ScratchSpace, materialize, get_checkpoint_root

COUNTER_COLUMNS = {"name": "string", "count": "int"}
LINE_COLUMNS = {"file_id": "bigint", "row_no": "bigint", "drop_date": "date"}


def counters(spark, **counts):
    values = ", ".join(f"('{name}', {count})" for name, count in counts.items())
    return spark.sql(f"SELECT * FROM VALUES {values} AS counters(name, count)")


def lines(spark, *row_numbers):
    rows = [(1, row_no, date(2025, 6, 24)) for row_no in row_numbers]
    return spark.createDataFrame(rows, list(LINE_COLUMNS))


def test_upsert_compacts_deltas_and_deletes_only_own_versions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_DELTAS", 2)
    warehouse.keyed("counters", COUNTER_COLUMNS, ["name"]).upsert(
        counters(spark, kept=0, changing=0)
    )
    (previous_run_dir,) = Path(warehouse.path("counters")).iterdir()

    table = warehouse.keyed("counters", COUNTER_COLUMNS, ["name"])
    for step in range(1, 8):
        before_df = table.read()
        table.upsert(counters(spark, changing=step))
        assert dict(before_df.collect()) == {"kept": 0, "changing": step - 1}
    assert dict(table.read().collect()) == {"kept": 0, "changing": 7}
    versions = sorted(
        version_dir.name.split("-") for version_dir in Path(table.path).iterdir()
    )
    assert [(int(version), kind) for version, kind, _ in versions[1:]] == [
        (7, "full"),
        (8, "delta"),
    ]
    assert previous_run_dir.is_dir()


def test_failed_upsert_leaves_rows_and_inputs_unchanged(spark, warehouse):
    table = warehouse.keyed("counters", COUNTER_COLUMNS, ["name"])
    table.upsert(counters(spark, a=1), inputs=spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "'a' AS name", "int(raise_error('lost ' || id)) AS count"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, inputs=spark.range(2))
    assert dict(table.read().collect()) == {"a": 1}
    assert table.inputs({"id": "bigint"}).count() == 1

    table.upsert(counters(spark, b=2), inputs=spark.range(3))
    assert dict(table.read().collect()) == {"a": 1, "b": 2}
    assert table.inputs({"id": "bigint"}).count() == 3


def test_append_once_completes_partially_written_file(spark, warehouse):
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    table.append(lines(spark, 1, 3))
    full_df = lines(spark, 1, 2, 3, 4)
    table.append_once(
        full_df, full_df.select("file_id", "drop_date").distinct(), ["row_no"]
    )
    assert sorted(row.row_no for row in table.read().collect()) == [1, 2, 3, 4]


def test_append_once_skips_row_comparison_for_complete_files(
    spark, warehouse, monkeypatch
):
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    df = spark.range(300).selectExpr(
        "id % 3 file_id", "id row_no", "date'2025-06-24' drop_date"
    )
    table.append(df.filter("file_id = 0 OR row_no IN (1, 4)"))
    compared_counts = []
    original_except_all = type(df).exceptAll

    def spy_except_all(stored_df, incoming_df):
        compared_counts.append((stored_df.count(), incoming_df.count()))
        return original_except_all(stored_df, incoming_df)

    monkeypatch.setattr(type(df), "exceptAll", spy_except_all)
    for _ in range(2):
        table.append_once(df, df.select("file_id", "drop_date").distinct(), ["row_no"])
        assert sorted(table.read().collect()) == sorted(df.collect())
    assert compared_counts == [(2, 100)]


def test_append_once_rescans_only_incomplete_partitions(
    spark, warehouse, monkeypatch, capsys
):
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    date_expr = "date_add(date'2025-06-24', int(id % 3)) AS drop_date"
    df = materialize(
        spark.range(30).selectExpr("id % 3 AS file_id", "id AS row_no", date_expr)
    )
    table.append(df.filter("file_id < 2"))
    plans = []
    original_append = PartitionedTable.append

    def spy_append(table, missing_df):
        missing_df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_append(table, missing_df)

    monkeypatch.setattr(PartitionedTable, "append", spy_append)
    for _ in range(2):
        table.append_once(df, df.select("file_id", "drop_date").distinct(), ["row_no"])
        assert sorted(table.read().collect()) == sorted(df.collect())
    assert ["EqualTo(drop_date,2025-06-26)" in plan for plan in plans] == [True]


def test_append_once_preserves_duplicates_and_null_keys(spark, warehouse):
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    day = date(2025, 6, 24)
    rows = [
        (1, 1, day),
        (1, 1, day),
        (2, 1, day),
        (2, 1, day),
        (None, 1, day),
        (3, 1, None),
    ]
    df = spark.createDataFrame(rows, to_ddl(LINE_COLUMNS))
    table.append(df.filter("file_id = 1"))
    table.append_once(df, df.select("file_id", "drop_date").distinct(), ["row_no"])
    assert Counter(table.read().collect()) == Counter(rows)


def test_in_partitions_matches_filtering_by_partition_name(spark, warehouse):
    columns = {"drop_date": "date", "drop_hour": "string"}
    table = warehouse.partitioned("drops", columns, list(columns))
    partitions = product(
        [date(2025, 6, 24), date(2025, 6, 25), None], ["05", "5", "09", "", None]
    )
    df = materialize(spark.createDataFrame(list(partitions), to_ddl(columns)))
    name_col = partition_name(*columns)
    edge_cases = ["2025-06-24", "2025-06-24/", "05", ""]
    for names in (
        [],
        ["2025-06-24/09", "2025-06-25/05"],
        *([n, "2025-06-25/09"] for n in edge_cases),
    ):
        filtered_df = df.filter(table.in_partitions(names))
        assert Counter(filtered_df.collect()) == Counter(
            df.filter(name_col.isin(names)).collect()
        )


def test_append_once_detects_value_moved_to_adjacent_column(spark, warehouse):
    table = warehouse.partitioned(
        "lines", {**LINE_COLUMNS, "a": "string", "b": "string"}, ["drop_date"]
    )
    for column in "ab":
        df = lines(spark, 1).withColumn(column, F.lit("x"))
        table.append_once(df, df.select("file_id", "drop_date"), ["row_no"])
    assert table.read().select("a", "b").collect() == [(None, "x")]


def test_task_output_of_killed_write_is_never_committed(spark, warehouse):
    killed_table = warehouse.partitioned("killed", LINE_COLUMNS, ["drop_date"])
    killed_table.append(lines(spark, 1))
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    shutil.copytree(
        killed_table.path,
        Path(table.path, "_temporary/0/task_202506240500_0001_m_000000"),
    )
    table.append(lines(spark, 1))
    assert table.read().count() == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark, "test") as scratch:
        (file,) = scratch.keep(spark.range(3).coalesce(1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
        assert paths.exists(spark, file)
    assert not paths.exists(spark, file)


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        paths.OwnedFolder(spark, str(tmp_path))


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_sets_default_checkpoint_dir():
    context = Mock(
        master="local[2]", **{"getCheckpointDir.side_effect": [None, "file:/own"]}
    )
    assert (
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
        == "file:/own"
    )
    context.setCheckpointDir.assert_called_once()


def test_status_log_reads_latest_status_with_snapshot_isolation(spark, warehouse):
    log = warehouse.status_log("counters", COUNTER_COLUMNS, ["name"])
    log.record(counters(spark, a=5, b=5))
    before_df = log.read()
    log.record(counters(spark, a=1))
    assert (dict(before_df.collect()), dict(log.read().collect())) == (
        {"a": 5, "b": 5},
        {"a": 1, "b": 5},
    )


def test_status_log_version_increments_by_one_regardless_of_clock(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(PartitionedTable, "append", lambda *_: None)
    log = warehouse.status_log("counters", COUNTER_COLUMNS, ["name"])
    status_df = counters(spark, a=1)
    for version in range(20):
        assert log.version() == version
        log.record(status_df)


def test_large_files_are_counted_without_being_opened(spark, warehouse):
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    table.append(lines(spark, 1, 2))
    (small_file,) = parquet_file_mtimes(table.path)
    # Deliberately invalid Parquet, so any attempt to read it fails.
    small_file.with_name("large.parquet").write_bytes(bytes(2**20))
    assert file_counts(table).collect() == [
        (date(2025, 6, 24), 2, 2**20 + small_file.stat().st_size)
    ]


def test_empty_files_are_not_counted_or_compacted(spark, warehouse):
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    df = lines(spark, 1)
    assert compact(table, F.lit(True)).collect() == []
    table.append(df.limit(0))
    assert compact(table, F.lit(True)).collect() == []
    table.append(df)
    table.remove(df.select("file_id", "drop_date"))
    assert compact(table, F.lit(True)).collect() == []
    table.append(df)
    assert [row.files for row in compact(table, F.lit(True)).collect()] == [1]
    assert len(parquet_file_mtimes(table.path)) == 2


def test_compact_warehouse_counts_files_once_before_and_once_after(
    spark, warehouse, monkeypatch
):
    table = dataset_table(warehouse, TICKETS)
    closed_partition = {"drop_date": date(2025, 6, 29)}
    for _ in range(2):
        table.append(
            make_delivery_df(
                spark,
                TICKETS,
                closed_partition,
                {},
                {"drop_date": None, "file_id": None},
            )
        )
    rows_before = Counter(table.read().collect())
    file_counts_spy = Mock(wraps=file_counts)
    monkeypatch.setattr(compaction, "file_counts", file_counts_spy)
    report_df = compact_warehouse(
        spark, warehouse.root, TICKETS.name, date(2025, 6, 30)
    )
    assert sorted(report_df.drop("bytes_after").collect()) == [
        (date(2025, 6, 29), "05", 2, True, 1),
        (date(2025, 6, 30), "05", 2, False, 2),
    ]
    assert Counter(table.read().collect()) == rows_before
    assert file_counts_spy.call_count == 2


def test_compaction_recovers_from_crash_and_skips_open_partitions(
    spark, warehouse, monkeypatch
):
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    for row_numbers in ((1, 1), (2,), (3,)):
        df = lines(spark, *row_numbers)
        table.append(df.union(df.withColumn("drop_date", F.date_add("drop_date", 1))))
    is_closed = F.col("drop_date") < "2025-06-25"
    open_partition = f"{table.path}/drop_date=2025-06-25"
    rows_before = sorted(table.read().collect())
    open_mtimes = parquet_file_mtimes(open_partition)

    def fail_between_delete_and_move(*_):
        shutil.rmtree(f"{table.path}/drop_date=2025-06-24")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(PartitionedTable, "_apply", fail_between_delete_and_move)
        compact(table, is_closed)
    compact(table, is_closed)
    assert sorted(table.read().collect()) == rows_before

    table.append(lines(spark, 4))
    compact(table, is_closed)
    assert [row.files for row in sorted(file_counts(table).collect())] == [1, 3]
    assert (table.read().count(), parquet_file_mtimes(open_partition)) == (
        9,
        open_mtimes,
    )
    compacted_mtimes = parquet_file_mtimes(table.path)
    compact(table, is_closed)
    assert parquet_file_mtimes(table.path) == compacted_mtimes


def test_compaction_uses_concurrent_writers_and_one_task_per_file(
    spark, warehouse, monkeypatch
):
    table = warehouse.partitioned("lines", LINE_COLUMNS, ["drop_date"])
    date_expr = "date_add(date'2025-06-01', int(id % 12)) AS drop_date"
    for _ in range(2):
        table.append(
            spark.range(120).selectExpr("1L AS file_id", "id AS row_no", date_expr)
        )
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_apply = PartitionedTable._apply

    def check_and_apply(self, staging, arrange):
        repartitioned_df = arrange(spark.read.parquet(staging))
        partition_counts = (
            repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
        )
        assert [row_count for _, row_count in partition_counts] == [20] * 12
        assert int(spark.conf.get(max_writers_key)) > 1
        original_apply(self, staging, arrange)

    monkeypatch.setattr(PartitionedTable, "_apply", check_and_apply)
    compact(table, F.lit(True))
    assert [row.files for row in file_counts(table).collect()] == [1] * 12
    assert spark.conf.get(max_writers_key) == "0"
