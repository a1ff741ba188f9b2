"""Parses the dataset and drop from landed file paths, and selects which files to process."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import BANK, DROP_COLUMNS
from tillbook.functions.dates import SECONDS_PER_HOUR, parse_date, utc_midnight_seconds
from tillbook.schema import Schema

# A slot is one dataset in one landing folder. It is loaded from one file and has one status.
SLOT_KEY = ["folder", "dataset"]


def _path_segment(position: int) -> Column:
    return F.expr(f"split_part(file_path, '/', {position})")


def is_data_file(schema: Schema = BANK) -> Column:
    """Check whether ``file_path`` ends in ``YYYY-MM-DD/HH/NAME`` with a valid date and hour.

    NAME, without its last extension, must match a dataset name (case-insensitive).
    """
    names = "|".join(map(re.escape, schema.names))
    pattern = rf"(\A|/)\d{{4}}-\d\d-\d\d/([01]\d|2[0-3])/(?i:{names})(\.[^./]+)?\z"
    return F.col("file_path").rlike(pattern) & parse_date(_path_segment(-3)).isNotNull()


def filter_data_files(files: DataFrame, schema: Schema = BANK) -> DataFrame:
    """Filter `files` to data files and add their path metadata."""
    return with_path_metadata(files.filter(is_data_file(schema)))


def with_path_metadata(files: DataFrame) -> DataFrame:
    """Add the folder, dataset, drop and extension columns parsed from each data file's path."""
    file_name_sql = "lower(substring_index(file_path, '/', -1))"
    return files.withColumns(
        {
            "folder": F.regexp_replace("file_path", r"/[^/]*\z", ""),
            "dataset": F.expr(f"split_part({file_name_sql}, '.', 1)"),
            "drop_date": _path_segment(-3).try_cast("date"),
            "drop_hour": _path_segment(-2),
            "extension": F.expr(f"split_part({file_name_sql}, '.', 2)"),
        }
    )


def folder_date() -> Column:
    """Parse the drop date from ``folder``; null if it isn't a landing folder."""
    return parse_date(F.expr("split_part(folder, '/', -2)"))


def get_earliest_files(data_files: DataFrame) -> DataFrame:
    """Return each slot's file count and the path and landing time of its earliest file."""
    earliest = F.min(F.struct("modified_at", "file_path"))
    return (
        data_files.groupBy(*SLOT_KEY, *DROP_COLUMNS)
        .agg(earliest.alias("first"), F.count("*").alias("files"))
        .select(*SLOT_KEY, *DROP_COLUMNS, "first.*", "files")
    )


def flag_earliest_files(data_files: DataFrame) -> DataFrame:
    """Add ``is_first``, which marks the earliest data file in each slot."""
    earliest = get_earliest_files(data_files).select(
        *SLOT_KEY, F.col("file_path").alias("first_path")
    )
    return (
        data_files.join(earliest, SLOT_KEY)
        .withColumn("is_first", F.col("file_path") == F.col("first_path"))
        .drop("first_path")
    )


def build_inventory(files: DataFrame, schema: Schema = BANK) -> DataFrame:
    """List every landed file, including non-data files, with its size and path metadata."""
    sizes = files.selectExpr("file_path", "bigint(length(content)) AS size_bytes")
    return sizes.join(
        flag_earliest_files(filter_data_files(files, schema)), "file_path", "left"
    ).selectExpr(
        "file_path",
        "dataset IS NOT NULL AS is_data",
        *SLOT_KEY,
        *DROP_COLUMNS,
        "is_first",
        "size_bytes",
    )


def get_pending_files(
    files: DataFrame, statuses: DataFrame, schema: Schema = BANK
) -> DataFrame:
    """Return the earliest file of each slot that is neither rejected nor saved in `statuses`."""
    return (
        get_earliest_files(filter_data_files(files, schema))
        .join(statuses.select(*SLOT_KEY, "valid", "saved"), SLOT_KEY, "left")
        .filter("valid IS NOT FALSE AND saved IS NOT TRUE")
        .select(
            "file_path", *SLOT_KEY, F.expr("if(valid, 'save', 'validate') AS next_step")
        )
    )


def check_completeness(files: DataFrame, schema: Schema = BANK) -> DataFrame:
    """Report missing datasets, late datasets and duplicate deliveries per landing folder.

    A dataset is late if its first file landed after the drop hour (in UTC) had ended.
    """
    end_hour = F.col("drop_hour").cast("int") + 1
    deadline = utc_midnight_seconds("drop_date") + end_hour * SECONDS_PER_HOUR
    is_late = F.unix_seconds("modified_at") >= deadline
    missing = [
        F.when(~F.bool_or(F.col("dataset") == name), name)
        for name in sorted(schema.names)
    ]
    return (
        get_earliest_files(filter_data_files(files, schema))
        .groupBy("folder", *DROP_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("datasets_present"),
            F.concat_ws(",", *missing).alias("missing_datasets"),
            F.count_if(is_late).cast("int").alias("late_datasets"),
            F.sum(F.col("files") - 1).alias("extra_files"),
        )
    )
