"""Validate rows against all of their dataset's rules in a single pass."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import DROP_COLUMNS
from tillbook.functions.numbers import plain_text
from tillbook.operators.frames import union_all
from tillbook.schema import Dataset, Field, all_of

REDACTED = "(withheld)"

_VALIDATION_ERROR_TYPE = "struct<field: string, value: string, failure: struct<rule: string, message: string>>"


def filter_valid_rows(
    rows: DataFrame, dataset: Dataset, *field_names: str
) -> DataFrame:
    """Keep rows where the given fields (default: all) are valid, parsing any dates among them."""
    fields = [dataset[name] for name in field_names] or dataset.checked_fields
    date_cols = {field.name: field.typed for field in fields if field.type == "date"}
    return rows.filter(all_of(field.is_valid for field in fields)).withColumns(
        date_cols
    )


def filter_date_range(
    rows: DataFrame, field: Field, start: date, end: date = date.max
) -> DataFrame:
    """Keep rows where `field` is a valid date from `start` to `end` inclusive, and parse it."""
    if not field.has_own_date_format:
        # The string starts with the year, so Parquet predicate pushdown can skip earlier years.
        rows = rows.filter(F.col(field.name) >= f"{start.year:04d}")
    in_range_df = rows.filter(field.typed.between(start, end) & field.is_valid)
    return in_range_df.withColumn(field.name, field.typed)


@cache
def last_failure(field: Field) -> Column:
    """Return a ``rule`` and ``message`` struct for the last failed rule, or null if all pass."""
    failures = [
        F.when(requirement.holds, None).otherwise(
            F.struct(
                F.lit(name).alias("rule"), F.lit(requirement.message).alias("message")
            )
        )
        for name, requirement in reversed(field.requirements)
    ]
    return F.coalesce(*failures)


@cache
def value_text(field: Field) -> Column:
    """Format the field's value for error reports, redacting sensitive values."""
    value = F.col(field.name)
    if field.sensitive:
        return F.when(value.isNotNull(), REDACTED)
    return plain_text(value) if field.type == "float" else value.cast("string")


def row_errors(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per invalid value, with its location, failed rule and error message."""
    field_results = [
        F.struct(
            F.lit(field.name).alias("field"),
            value_text(field).alias("value"),
            last_failure(field).alias("failure"),
        )
        for field in dataset.checked_fields
    ]
    location_cols = ["file_id", "row_no", *DROP_COLUMNS]
    return (
        rows.filter(dataset.is_invalid)
        .select(
            *location_cols,
            F.inline(F.array(*field_results).cast(f"array<{_VALIDATION_ERROR_TYPE}>")),
        )
        .filter("failure IS NOT NULL")
        .select(
            F.lit(dataset.name).alias("dataset"),
            *location_cols,
            "field",
            "value",
            "failure.*",
        )
    )


def file_verdicts(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one validation result per file, accepting only files with no invalid rows."""
    return (
        rows.withColumn("invalid_row", F.when(dataset.is_invalid, F.col("row_no")))
        .groupBy(F.lit(dataset.name).alias("dataset"), "file_id", *DROP_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count("invalid_row").alias("invalid_rows"),
            F.min("invalid_row").alias("first_invalid_row"),
        )
        .withColumn("accepted", F.col("invalid_rows") == 0)
    )


def rule_failures(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Count checked values, failures and affected files per drop date and checked field."""
    fields = dataset.checked_fields
    file_aggs, daily_aggs = [], []
    for index, field in enumerate(fields):
        failed_col = f"failed_{index}"
        null_col = f"null_{index}"
        is_invalid = ~field.is_valid.eqNullSafe(True)
        file_aggs += [
            F.count_if(is_invalid).alias(failed_col),
            F.count_if(F.isnull(field.name) & is_invalid).alias(null_col),
        ]
        daily_aggs.append(
            F.struct(
                F.lit(field.name).alias("field"),
                F.sum("row_count").alias("checked"),
                F.sum(null_col).alias("null_failures"),
                (F.sum(failed_col) - F.sum(null_col)).alias("other_failures"),
                F.count_if(F.col(failed_col) > 0).alias("files_hit"),
            )
        )
    return (
        rows.groupBy("drop_date", "file_id")
        .agg(F.count("*").alias("row_count"), *file_aggs)
        .groupBy("drop_date")
        .agg(F.array(*daily_aggs).alias("fields"))
        .select(F.lit(dataset.name).alias("dataset"), "drop_date", F.inline("fields"))
    )


def find_orphan_keys(
    tables: Mapping[Dataset, DataFrame], parent: Dataset, key: str
) -> DataFrame:
    """Find valid foreign key values that have no matching `key` in `parent`.

    Returns one row per dataset, field and value. Rows are aggregated by value before the anti
    join to avoid skew from hot keys.
    """
    reference_dfs = []
    for dataset, rows in tables.items():
        foreign_keys = [
            F.struct(F.lit(field.name).alias("field"), field.valid_value.alias(key))
            for field in dataset.fields
            if field.refers_to == f"{parent.name}.{key}"
        ]
        if foreign_keys:
            dataset_col = F.lit(dataset.name).alias("dataset")
            reference_dfs.append(
                rows.select(dataset_col, "drop_date", F.inline(F.array(*foreign_keys)))
            )
    return (
        union_all(reference_dfs)
        .filter(F.col(key).isNotNull())
        .groupBy("dataset", "field", key)
        .agg(
            F.count("*").alias("row_count"), F.min("drop_date").alias("first_drop_date")
        )
        .join(tables[parent].select(key).distinct(), key, "left_anti")
        .select("dataset", "field", key, "row_count", "first_drop_date")
    )
