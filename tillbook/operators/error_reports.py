"""Validation error reports for the senders of rejected files, formatted as::

Row (7)
  - age: "17" is an invalid range(18, 81).
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.validation import last_failure, value_text
from tillbook.schema import Dataset, Field

ROWS_PER_PAGE = 10_000


@cache
def paragraph(dataset: Dataset) -> Column:
    """Build an expression that formats an invalid row's errors as a report paragraph."""
    heading = F.concat(F.lit("\nRow ("), F.col("row_no").cast("string"), F.lit(")"))
    return F.concat_ws("\n", heading, *map(_format_error_line, dataset.checked_fields))


def row_paragraphs(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the error paragraph for each invalid row in the ``report`` column."""
    name = F.lit(dataset.name).alias("dataset")
    report = paragraph(dataset).alias("report")
    return rows.filter(dataset.is_invalid).select(name, "file_id", "row_no", report)


def paginate_reports(
    paragraphs: DataFrame, rows_per_page: int = ROWS_PER_PAGE
) -> DataFrame:
    """Group paragraphs into pages, each covering a fixed range of a file's row numbers.

    A page has at most `rows_per_page` paragraphs, regardless of file size or error count.
    """
    page = F.floor((F.col("row_no") - 1) / rows_per_page) + 1
    return paragraphs.groupBy("dataset", "file_id", page.alias("page")).agg(
        F.count("*").alias("invalid_rows"), concat_reports_in_order("row_no")
    )


def merge_report_pages(pages: DataFrame) -> DataFrame:
    """Merge pages into one report per file.

    Rows are already sorted within each page, so a file's final task only has to sort the pages.
    """
    return pages.groupBy("dataset", "file_id").agg(
        F.sum("invalid_rows").alias("invalid_rows"), concat_reports_in_order("page")
    )


def concat_reports_in_order(order_col: str) -> Column:
    """Aggregate a group's ``report`` values into newline-separated text, sorted by `order_col`."""
    part = F.when(F.isnotnull("report"), F.struct(order_col, "report"))
    sorted_parts = F.sort_array(F.collect_list(part))
    return F.array_join(sorted_parts["report"], "\n").alias("report")


@cache
def _format_error_line(field: Field) -> Column:
    display_value = value_text(field)
    if field.type == "float":
        display_value = F.when(~F.isnan(field.name), display_value)
    return F.concat(
        F.lit(f'  - {field.name}: "'),
        F.coalesce(display_value, F.lit("nan")),
        F.lit('" '),
        last_failure(field)["message"],
        F.lit("."),
    )
