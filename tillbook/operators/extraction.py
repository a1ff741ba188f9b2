"""Parse raw file contents into records, with a failure reason for each unreadable file.

Each file stays in a single row during parsing, so there is no shuffle and a bad file cannot fail
the job.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import DROP_COLUMNS
from tillbook.functions.numbers import decimal_number, whole_number
from tillbook.runtime import use_small_arrow_batches
from tillbook.schema import Dataset
from tillbook.sources.records import split_records

DELIMITED_EXTENSIONS = ("csv", "txt")
SUPPORTED_EXTENSIONS = (*DELIMITED_EXTENSIONS, "json")

# Candidate delimiters by name, in tie-breaking order.
DELIMITERS = {"comma": ",", "pipe": "|", "tab": "\t", "semicolon": ";"}

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_FIRST_NON_EMPTY_LINE = r"\A(?:\r?\n)*+([^\n]*)"


def decode(files: DataFrame) -> DataFrame:
    """Replace binary ``content`` with UTF-8 ``text``, stripping any byte order mark.

    On error, ``text`` is null and ``failure`` is one of unsupported, bad_encoding or blank.
    """
    content, text = F.col("content"), F.col("text")
    start = F.when(
        F.startswith(content, F.lit(_BYTE_ORDER_MARK)), len(_BYTE_ORDER_MARK) + 1
    )
    failure = (
        F.when(~F.col("extension").isin(*SUPPORTED_EXTENSIONS), "unsupported")
        .when(~F.is_valid_utf8(text), "bad_encoding")
        .when(~text.rlike(r"(?U)\S"), "blank")
    )
    return (
        files.withColumn("text", F.substr(content, start.otherwise(1)).cast("string"))
        .withColumn("failure", failure)
        .withColumn("text", F.when(F.isnull("failure"), text))
        .drop("content")
    )


def infer_delimiter(text: Column) -> Column:
    """Return the ``name``, ``character`` and ``count`` of the header's most frequent delimiter."""

    def pick_most_frequent(header: Column) -> Column:
        return F.greatest(
            *(
                F.struct(
                    (F.length(header) - F.length(F.replace(header, F.lit(char)))).alias(
                        "count"
                    ),
                    F.lit(-rank).alias("preference"),
                    F.lit(name).alias("name"),
                    F.lit(char).alias("character"),
                )
                for rank, (name, char) in enumerate(DELIMITERS.items())
            )
        )

    # Wrap the header in a single-element array so that it is extracted only once.
    return F.transform(
        F.array(F.regexp_extract(text, _FIRST_NON_EMPTY_LINE, 1)), pick_most_frequent
    )[0]


def infer_file_delimiters(files: DataFrame) -> DataFrame:
    """Return the delimiter of each decodable csv or txt file and its count in the header."""
    return (
        decode(files.filter(F.col("extension").isin(*DELIMITED_EXTENSIONS)))
        .filter("failure IS NULL")
        .withColumn("best", infer_delimiter(F.col("text")))
        .selectExpr(
            "file_path",
            "dataset",
            "best.name AS delimiter",
            "best.count AS occurrences",
        )
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file, replacing ``content`` with ``failure``, ``records`` and ``columns``.

    On success, ``failure`` is null, ``records`` is the record count and ``columns`` maps each field
    name to its string values. Otherwise both are null and ``failure`` gives the reason.
    """
    use_small_arrow_batches(files.sparkSession)
    text = F.col("text")
    is_delimited = F.col("extension").isin(*DELIMITED_EXTENSIONS)
    return (
        decode(files)
        .withColumn(
            "delimiter", F.when(is_delimited, infer_delimiter(text)["character"])
        )
        .withColumn("split", split_records(text, F.col("delimiter")))
        .withColumn(
            "failure", F.coalesce("failure", F.when(F.isnull("split"), "malformed"))
        )
        .select("*", "split.*")
        .drop("text", "delimiter", "split")
    )


def records(
    parsed_files: DataFrame, dataset: Dataset, keep_empty: bool = False
) -> DataFrame:
    """Explode the parsed files of `dataset` into typed rows, numbered from 1 within each file.

    Fields are matched by name. Missing fields and unparseable numbers become null.
    With `keep_empty`, a readable file with no records produces one row of null fields.
    """
    values = ", ".join(
        f"coalesce(columns['{name}'], array())" for name in dataset.field_names
    )
    explode_expr = f"inline(arrays_zip(sequence(1, greatest(records, 1)), {values}))"
    return (
        parsed_files.filter(
            f"dataset = '{dataset.name}' AND records >= {0 if keep_empty else 1}"
        )
        .selectExpr("file_path", *DROP_COLUMNS, explode_expr)
        .toDF("file_path", *DROP_COLUMNS, "row_no", *dataset.field_names)
        .withColumns(_parse_numeric_fields(dataset))
    )


@cache
def _parse_numeric_fields(dataset: Dataset) -> dict[str, Column]:
    parsers = {"int": whole_number, "float": decimal_number}
    return {
        f.name: parsers[f.type](F.col(f.name))
        for f in dataset.fields
        if f.type in parsers
    }
