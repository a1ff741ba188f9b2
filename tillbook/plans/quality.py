"""Data quality jobs that validate the core system's delivered files against dataset rules."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.datasets import BANK, LOANS, PROFILES
from tillbook.functions.house_rules import LOAN_RULES
from tillbook.operators import error_reports, validation
from tillbook.operators.frames import union_all
from tillbook.operators.load_metrics import compute_file_metrics
from tillbook.runtime import run_concurrently
from tillbook.schema import Dataset, Schema
from tillbook.sources.tables import read, read_datasets
from tillbook.storage.warehouse import Warehouse


def row_errors(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Write every invalid value in the five datasets, with its error message, to ``row_errors``."""
    errors = _check_all_datasets(validation.row_errors, spark, data_dir, schema)
    stored_df = Warehouse.at(spark, warehouse_root).publish("row_errors", errors)
    return stored_df.select("dataset", "file_id", "row_no", "field", "value", "message")


def file_verdicts(
    spark: SparkSession, data_dir: str, schema: Schema = BANK
) -> DataFrame:
    """Report whether a load would accept or reject each file, without writing anything."""
    return _check_all_datasets(validation.file_verdicts, spark, data_dir, schema)


def rule_failure_summary(
    spark: SparkSession, data_dir: str, schema: Schema = BANK
) -> DataFrame:
    """Count invalid values and rejected files per day and field, to help prioritise fixes."""
    return _check_all_datasets(validation.rule_failures, spark, data_dir, schema)


def custom_rule_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate loans against schema and custom rules, reporting each value's last failed rule."""
    extended_dataset = BANK.with_rules(LOAN_RULES)[LOANS.name]
    errors = validation.row_errors(
        read(spark, data_dir, extended_dataset), extended_dataset
    )
    return errors.select("file_id", "row_no", "field", "rule")


def orphan_customer_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-formed customer ids with no matching profile. These never cause a rejection."""
    return validation.find_orphan_keys(
        read_datasets(spark, data_dir), PROFILES, "customer_id"
    )


def rejection_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Write the full error report of each rejected file to ``rejection_reports``, for alerting."""
    reports = error_reports.merge_report_pages(
        _build_report_pages(spark, data_dir, schema)
    )
    return Warehouse.at(spark, warehouse_root).publish("rejection_reports", reports)


def rejection_report_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    schema: Schema = BANK,
) -> DataFrame:
    """Write error reports in size-limited pages, for files with too many errors for one string."""
    pages = _build_report_pages(spark, data_dir, schema)
    return Warehouse.at(spark, warehouse_root).publish("rejection_report_pages", pages)


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Add each file's row counts and summary statistics to ``run_metrics`` under a new run id.

    Logs the duration and schema of each dataset's stage.
    """
    warehouse = Warehouse.at(spark, warehouse_root)
    run_id = run_id or uuid.uuid4().hex
    publish = partial(warehouse.publish, "run_metrics", run_id=run_id)
    stages = {
        dataset.name: partial(
            publish, compute_file_metrics(df, dataset), dataset=dataset.name
        )
        for dataset, df in read_datasets(spark, data_dir).items()
    }
    results = zip(stages, run_concurrently(spark, list(stages.values())))
    return union_all(
        df.select(F.lit(name).alias("dataset"), "*") for name, df in results
    )


def _build_report_pages(
    spark: SparkSession, data_dir: str, schema: Schema
) -> DataFrame:
    paragraphs = _check_all_datasets(
        error_reports.row_paragraphs, spark, data_dir, schema
    )
    return error_reports.paginate_reports(paragraphs)


def _check_all_datasets(
    check: Callable[[DataFrame, Dataset], DataFrame],
    spark: SparkSession,
    data_dir: str,
    schema: Schema,
) -> DataFrame:
    return union_all(
        check(read(spark, data_dir, dataset), dataset) for dataset in schema
    )
