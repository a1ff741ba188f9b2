"""Validates the fields, types and values of parsed files against their dataset's schema."""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import BANK, DROP_COLUMNS
from tillbook.functions.cipher import encipher
from tillbook.functions.numbers import decimal_number, whole_number
from tillbook.operators.discovery import SLOT_KEY, with_path_metadata
from tillbook.operators.error_reports import concat_reports_in_order, paragraph
from tillbook.operators.validation import REDACTED
from tillbook.schema import Dataset, Schema

# File validation statuses. The first three reject the file.
UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"
BAD_ROWS = "bad_rows"
EMPTY = "empty"
CONFORMS = "conforms"
REJECTED_STATUSES = (UNREADABLE, BAD_HEADER, BAD_ROWS)


@cache
def _declared_types(schema: Schema) -> Column:
    """Build a map from each field of the file's dataset to its type: int, float or text."""
    type_maps = [
        F.when(
            F.col("dataset") == dataset.name,
            F.map_from_arrays(
                F.lit(dataset.field_names),
                F.lit(
                    [
                        f.type if f.type in ("int", "float") else "text"
                        for f in dataset.fields
                    ]
                ),
            ),
        )
        for dataset in schema
    ]
    return F.coalesce(*type_maps)


def _inferred_type(values: Column) -> Column:
    """Infer int if all values are integers, float if all are numeric or null, otherwise text."""
    all_integer = F.forall(values, lambda value: whole_number(value).isNotNull())
    all_numeric = F.forall(
        values, lambda value: value.isNull() | decimal_number(value).isNotNull()
    )
    return F.when(all_integer, "int").when(all_numeric, "float").otherwise("text")


def compare_schema(parsed: DataFrame, schema: Schema = BANK) -> DataFrame:
    """Add ``missing`` and ``extra`` (sorted arrays of field names) and ``types``.

    ``types`` holds the declared and inferred type of each declared field present in the file.
    """
    declared = F.col("declared")
    columns = F.col("columns")
    expected = F.map_keys(declared)
    actual = F.map_keys(columns)
    types = F.transform(
        F.array_intersect(expected, actual),
        lambda name: F.struct(
            name.alias("field"),
            declared[name].alias("declared_type"),
            _inferred_type(columns[name]).alias("inferred_type"),
        ),
    )
    diff_cols = {
        "missing": F.sort_array(F.array_except(expected, actual)),
        "extra": F.sort_array(F.array_except(actual, expected)),
        "types": types,
    }
    return (
        parsed.withColumn("declared", _declared_types(schema))
        .withColumns(diff_cols)
        .drop("declared")
    )


def find_header_differences(parsed: DataFrame, schema: Schema = BANK) -> DataFrame:
    """Return the missing and unexpected fields of each non-empty file."""
    return compare_schema(parsed.filter("records > 0"), schema).selectExpr(
        "file_path",
        "dataset",
        "array_join(missing, ',') AS missing_fields",
        "array_join(extra, ',') AS extra_fields",
        "size(missing) + size(extra) = 0 AS header_ok",
    )


def compare_column_types(parsed: DataFrame, schema: Schema = BANK) -> DataFrame:
    """Compare the declared and inferred type of each declared field in each non-empty file."""
    # With plain inline, Spark adds an empty-array filter that runs type inference twice more.
    return (
        compare_schema(parsed.filter("records > 0"), schema)
        .select("file_path", "records", "columns", F.inline_outer("types"))
        .filter("field IS NOT NULL")
        .selectExpr(
            "file_path",
            "field",
            "declared_type",
            "inferred_type",
            "records - size(array_compact(columns[field])) AS null_values",
            "declared_type = inferred_type AS type_ok",
        )
    )


def check_schema(
    parsed: DataFrame, schema: Schema = BANK, strict_types: bool = True
) -> DataFrame:
    """Add ``layout_faults``: one line per missing, extra or mistyped field, or an empty string.

    Without `strict_types`, a column only has to be compatible with its declared type: amounts may
    all be integers, and a text field may contain only numbers or nulls.
    """
    mismatch_sql = "t.declared_type != t.inferred_type"
    if not strict_types:
        mismatch_sql += " AND t.declared_type != 'text' AND t.inferred_type != 'int'"
    mistyped = F.expr(f"filter(types, t -> {mismatch_sql})")
    # In a headerless file, a sensitive value in the first record would be read as a field name.
    sensitive = [field.name for dataset in schema for field in dataset.sensitive_fields]
    should_redact = F.exists("missing", lambda name: name.isin(*sensitive))
    extra = F.transform(
        "extra", lambda name: F.when(should_redact, REDACTED).otherwise(name)
    )
    messages = F.concat(
        F.transform(
            "missing", lambda name: F.format_string('Field "%s" is missing.', name)
        ),
        F.transform(
            extra, lambda name: F.format_string('Field "%s" is not expected.', name)
        ),
        F.transform(
            mistyped,
            lambda t: F.format_string(
                'Field "%s" holds %s, not %s.',
                t.field,
                t.inferred_type,
                t.declared_type,
            ),
        ),
    )
    return (
        compare_schema(parsed, schema)
        .withColumn("layout_faults", F.array_join(messages, "\n"))
        .drop("missing", "extra", "types")
    )


def validate_files(
    parsed: DataFrame,
    schema: Schema = BANK,
    strict_types: bool = True,
    cipher_key: int | None = None,
) -> DataFrame:
    """Validate the parsed files of all datasets in one pass, without a shuffle.

    A file that matches its schema yields one row per record, with its typed values and, if the
    record is invalid, a ``report``. Sensitive values are validated as plaintext, then enciphered if
    `cipher_key` is set. Any other file yields a single row with its ``fault`` and error report.
    Pass the result to `summarise_validation` and `get_conforming_records`.
    """
    fault = (
        F.when(F.col("failure").isNotNull(), UNREADABLE)
        .when(F.col("records") == 0, EMPTY)
        .when(F.col("layout_faults") != "", BAD_HEADER)
    )
    report = F.when(F.col("fault") == BAD_HEADER, F.col("layout_faults")).when(
        F.col("fault") == UNREADABLE, F.format_string("Unreadable file: %s.", "failure")
    )
    # Until they are cast, the values of every dataset are indexed by field position.
    columns = F.col("columns")
    dataset_name = F.when(F.isnull("fault"), F.col("dataset"))
    by_position = [
        F.coalesce(
            *(F.when(dataset_name == ds.name, columns[name]) for ds, name in fields),
            F.array(),
        )
        for fields in _fields_by_position(schema)
    ]
    # Prefix these columns with an underscore to avoid collisions with dataset field names.
    metadata_cols = (
        "file_path",
        "modified_at",
        "dataset",
        "records",
        "fault",
        "report",
    )
    df = (
        check_schema(parsed, schema, strict_types)
        .withColumn("fault", fault)
        .withColumn("report", report)
        .select(
            *DROP_COLUMNS,
            *metadata_cols,
            F.posexplode_outer(F.arrays_zip(*by_position)),
        )
        .toDF(
            *DROP_COLUMNS, *(f"_{name}" for name in metadata_cols), "_place", "_values"
        )
        .withColumn("row_no", F.col("_place").cast("bigint") + 1)
    )
    for datasets in _group_compatible_datasets(schema):
        df = _validate_records(df, datasets, cipher_key)
    rename_exprs = (f"_{name} AS {name}" for name in metadata_cols)
    return df.selectExpr(
        *rename_exprs,
        *DROP_COLUMNS,
        "row_no",
        *(f"`{_values_column_name(ds)}`" for ds in schema),
    )


def summarise_validation(validated: DataFrame) -> DataFrame:
    """Summarise `validate_files` output per file: its ``status`` and, if rejected, a ``report``.

    Collecting a report per file is safe here because each file has already fitted into one row.
    """
    report = F.nullif("report", F.lit(""))
    status = F.coalesce(
        "fault", F.when(report.isNotNull(), BAD_ROWS).otherwise(CONFORMS)
    )
    file_cols = ["file_path", "modified_at", "records"]
    first_or_invalid = validated.filter("coalesce(row_no, 1) = 1 OR report IS NOT NULL")
    files = with_path_metadata(
        first_or_invalid.groupBy(*file_cols, "fault").agg(
            concat_reports_in_order("row_no")
        )
    )
    return files.select(
        *file_cols,
        *SLOT_KEY,
        *DROP_COLUMNS,
        status.alias("status"),
        report.alias("report"),
    )


def get_conforming_records(
    validated: DataFrame, summary: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the `validate_files` records of `dataset` from files that conform per `summary`."""
    values_col = _values_column_name(dataset)
    return (
        validated.filter((F.col("dataset") == dataset.name) & F.isnull("fault"))
        .join(summary.filter(F.col("status") == BAD_ROWS), "file_path", "left_anti")
        .select("file_path", *DROP_COLUMNS, "row_no", f"{values_col}.*")
    )


def _values_column_name(dataset: Dataset) -> str:
    return f"values_of_{dataset.name}"


def _fields_by_position(schema: Schema) -> list[list[tuple[Dataset, str]]]:
    dataset_fields = [
        [(dataset, name) for name in dataset.field_names] for dataset in schema
    ]
    return [list(filter(None, fields)) for fields in zip_longest(*dataset_fields)]


def _group_compatible_datasets(schema: Schema) -> list[list[Dataset]]:
    """Split the datasets into groups (usually one) in which same-named fields share a type."""
    groups: list[list[Dataset]] = [[]]
    for dataset in schema:
        types = {
            name: dtype for other in groups[-1] for name, dtype in other.columns.items()
        }
        if any(
            types.get(name, dtype) != dtype for name, dtype in dataset.columns.items()
        ):
            groups.append([])
        groups[-1].append(dataset)
    return groups


def _validate_records(
    df: DataFrame, datasets: list[Dataset], cipher_key: int | None
) -> DataFrame:
    field_cases = defaultdict(list)
    reports = []
    value_structs = {}
    for dataset in datasets:
        in_dataset = F.expr(f"_dataset = '{dataset.name}' AND _fault IS NULL")
        output_cols = []
        for position, field in enumerate(dataset.fields):
            # The schema check has already verified that numeric values are well formed.
            typed = F.expr(f"try_cast(_values.`{position}` AS {field.spark_type})")
            field_cases[field.name].append(F.when(in_dataset, typed))
            is_masked = field.sensitive and cipher_key is not None
            value = (
                encipher(F.col(field.name), cipher_key)
                if is_masked
                else F.col(field.name)
            )
            output_cols.append(value.alias(field.name))
        reports.append(F.when(in_dataset & dataset.is_invalid, paragraph(dataset)))
        value_structs[_values_column_name(dataset)] = F.when(
            in_dataset, F.struct(*output_cols)
        )
    df = df.withColumns(
        {name: F.coalesce(*cases) for name, cases in field_cases.items()}
    )
    return df.withColumns({"_report": F.coalesce("_report", *reports), **value_structs})
