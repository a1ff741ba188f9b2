"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql
from tillbook import cli
from tillbook.plans.sql import load_statements


def test_runs_job_with_typed_options_and_writes_output(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_dir = str(tmp_path / "result")
    options = ["--day", "2025-06-28", "--cities", "3", "--output", output_dir]
    cli.main(["churn_top_cities_daily", odd_dir, *options])

    reference_rows = run_sql(odd_dir, load_statements()["churn_top_cities_daily"])
    expected = [
        r
        for r in reference_rows
        if r["drop_date"] == date(2025, 6, 28) and r["city_rank"] <= 3
    ]
    assert len(expected) == 3
    assert_same_rows(spark.read.parquet(output_dir), expected)


def test_parses_list_options_and_applies_defaults():
    args = cli.build_parser().parse_args(
        "churn_threshold_sweep data --thresholds 7 9".split()
    )
    assert (args.thresholds, args.as_of) == ([7, 9], date(2025, 6, 30))


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
