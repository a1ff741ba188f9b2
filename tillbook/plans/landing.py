"""Jobs that inspect landed branch files without ingesting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.datasets import BANK, DROP_COLUMNS, LOANS, PROFILES, TRANSACTIONS
from tillbook.operators import conformance, discovery, extraction
from tillbook.schema import Dataset, Schema
from tillbook.sources.landing import SETTLE_SECONDS, LandingFolder
from tillbook.sources.tables import FOLDER_STATUS, INCOMING_FILES, read, read_tables
from tillbook.storage.scratch import ScratchSpace, materialize


def pack_folder(
    spark: SparkSession, input_root: str, settle_seconds: float = SETTLE_SECONDS
) -> DataFrame:
    """Compact files unchanged for `settle_seconds` into ``incoming_files``, which other jobs read.

    Rereading one table is much cheaper than rereading many small files.
    """
    landing = LandingFolder(spark, input_root, settle_seconds)
    with ScratchSpace(spark, "listing") as scratch:
        listing_df = materialize(landing.listing(scratch))
    total_size, file_count = listing_df.agg(F.sum("origin"), F.count("*")).first()
    return landing.contents(listing_df, total_size or 0, file_count)


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with the dataset and drop parsed from its path.

    Unrecognised and misplaced files have ``is_data`` set to false, so they can be investigated.
    """
    return discovery.build_inventory(read(spark, data_dir, INCOMING_FILES))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that still need to be validated or saved, based on the stored status flags."""
    return discovery.get_pending_files(
        *read_tables(spark, data_dir, INCOMING_FILES, FOLDER_STATUS)
    )


def drop_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, late and duplicate datasets for each landing folder."""
    return discovery.check_completeness(read(spark, data_dir, INCOMING_FILES))


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the delimiter of each CSV and TXT file from its header, regardless of extension."""
    return extraction.infer_file_delimiters(_read_data_files(spark, data_dir))


def extraction_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data file and return its record count or failure reason."""
    return extraction.parse_files(_read_data_files(spark, data_dir)).selectExpr(
        "file_path", "dataset", "failure IS NULL AS readable", "failure", "records"
    )


def header_check(
    spark: SparkSession, data_dir: str, schema: Schema = BANK
) -> DataFrame:
    """Compare each file's field names with its dataset's to detect schema drift early."""
    parsed_files = extraction.parse_files(_read_data_files(spark, data_dir, schema))
    return conformance.find_header_differences(parsed_files, schema)


def column_type_check(
    spark: SparkSession, data_dir: str, schema: Schema = BANK
) -> DataFrame:
    """Infer each file's column types and compare them with the declared types."""
    return conformance.compare_column_types(
        extraction.parse_files(_read_data_files(spark, data_dir, schema)), schema
    )


def extract_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all readable profile files, in any format, into one typed but unvalidated table."""
    return _extract_dataset(spark, data_dir, PROFILES)


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all readable transaction files, in any format, into one typed but unvalidated table."""
    return _extract_dataset(spark, data_dir, TRANSACTIONS)


def extract_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all readable loan files, in any format, into one typed but unvalidated table."""
    return _extract_dataset(spark, data_dir, LOANS)


def _read_data_files(
    spark: SparkSession, data_dir: str, schema: Schema = BANK
) -> DataFrame:
    return discovery.filter_data_files(read(spark, data_dir, INCOMING_FILES), schema)


def _extract_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    files = _read_data_files(spark, data_dir).filter(F.col("dataset") == dataset.name)
    records = extraction.records(extraction.parse_files(files), dataset)
    return records.select("file_path", "row_no", *DROP_COLUMNS, *dataset.field_names)
