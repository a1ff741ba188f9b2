"""Test the physical plan properties that the jobs rely on to scale."""

import inspect
import re
from datetime import date

import pytest

from tillbook.cli import discover_jobs
from tillbook.operators import conformance, extraction
from tillbook.operators.discovery import filter_data_files, with_path_metadata
from tillbook.plans import churn, finance, landing, predictions
from tillbook.sources.landing import LandingTable

# These jobs only build a lazy plan, so they can be explained without triggering an action.
REPORTS = [
    name
    for name, job in discover_jobs().items()
    if job.__module__.rpartition(".")[2] in ("churn", "finance", "behaviour", "quality")
    and "warehouse_root" not in inspect.signature(job).parameters
    and not re.search("network|from_files", name)
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Yield a function that explains a job, with auto-broadcast off to simulate large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")

    def explain(job, **options):
        job(spark, sample_dir, **options).explain("formatted")
        return capsys.readouterr().out

    yield explain
    spark.conf.unset(conf_key)


@pytest.mark.parametrize(
    "name", [*REPORTS, "recover_loan_reasons", "recover_file_keys"]
)
def test_reports_avoid_python_udfs_cross_joins_and_broadcasts(plan_of, name):
    assert not re.search("Python|Cartesian|Broadcast", plan_of(discover_jobs()[name]))


def test_churn_reads_two_columns_and_shuffles_each_side_once(plan_of):
    plan = plan_of(churn.churn_flags)
    assert "ReadSchema: struct<sender:string,transaction_date:string>" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert "partial_max(" in plan
    assert "RLIKE(sender" not in plan


def test_date_filter_is_pushed_down_to_every_scan(plan_of):
    plan = plan_of(churn.churn_top_cities_daily, day=date(2025, 6, 25))
    assert plan.count("EqualTo(drop_date,2025-06-25)") == plan.count("ReadSchema")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of(churn.churn_top_cities)
    assert "row_number(), 10, Partial" in plan_of(churn.retention_call_list)


def test_supported_rules_are_pushed_down_to_parquet_scan(plan_of):
    assert "GreaterThanOrEqual(amount_utilized,0)" in plan_of(finance.loan_portfolio)


def test_metadata_jobs_do_not_read_file_contents(plan_of):
    assert "content" not in plan_of(landing.pending_files) + plan_of(
        landing.drop_completeness
    )


@pytest.mark.parametrize("job", [landing.extract_loans, landing.column_type_check])
def test_files_are_parsed_once_and_never_shuffled(plan_of, job):
    plan = plan_of(job)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "Exchange" not in plan


def test_forecast_aggregates_transfers_before_join(plan_of):
    tree = plan_of(predictions.transaction_volume_forecast).partition("\n\n")[0]
    join_subtree = re.search(r"(?s)SortMergeJoin(.*?)Scan parquet", tree)[1]
    assert re.findall("HashAggregate|Exchange", join_subtree)[-2:] == [
        "Exchange",
        "HashAggregate",
    ]


def test_snapshots_aggregate_before_first_shuffle_and_explode_after_last(plan_of):
    tree = plan_of(predictions.customer_monthly_snapshots).partition("\n\n")[0]
    operators = re.findall("HashAggregate|Exchange|Generate", tree)[::-1]
    assert operators[0] == "HashAggregate"
    assert "Exchange" not in operators[operators.index("Generate") :]


def test_batch_is_parsed_and_validated_without_shuffle_or_cache(plan_of):
    def validate_batch(spark, data_dir):
        source = LandingTable(spark, data_dir)
        (batch_df,) = source.lots(filter_data_files(source.listing(scratch=None)))
        return conformance.validate_files(
            extraction.parse_files(with_path_metadata(batch_df))
        )

    plan = plan_of(validate_batch)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert not re.search(r"\) Exchange|InMemoryTableScan", plan)
