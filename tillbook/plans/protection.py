"""Jobs that encrypt and decrypt loan reasons and recover lost cipher keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.datasets import LOANS
from tillbook.etl.vault import LoanVault
from tillbook.functions.cipher import decipher
from tillbook.operators import key_recovery
from tillbook.operators.frames import spread
from tillbook.sources.tables import ARCHIVED_LOANS, ENGLISH_WORDS, read, read_tables
from tillbook.storage.warehouse import Warehouse

_ROW_KEY = ("file_id", "row_no")


def encrypt_with_random_keys(
    spark: SparkSession, data_dir: str, warehouse_root: str | None = None
) -> DataFrame:
    """Store loans encrypted with a random key per file, so a leaked key exposes only one file.

    Returns each encrypted reason and its plaintext, restored from the two stored tables.
    """
    vault = LoanVault(Warehouse.at(spark, warehouse_root))
    vault.store(spread(read(spark, data_dir, LOANS), *_ROW_KEY))
    return vault.restore().selectExpr(
        "file_id",
        "row_no",
        "cipher_key",
        "loan_reason AS encrypted_reason",
        "restored_reason",
    )


def decrypt_loan_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the archived loan reasons whose key was logged."""
    plaintext_col = decipher(F.col("loan_reason"), F.col("cipher_key")).alias(
        "plain_reason"
    )
    loans_with_key = read(spark, data_dir, ARCHIVED_LOANS).filter(
        "cipher_key IS NOT NULL"
    )
    return loans_with_key.select("file_id", "row_no", "customer_id", plaintext_col)


def recover_loan_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt each archived reason with a lost key, using the key with the most word matches."""
    words = read(spark, data_dir, ENGLISH_WORDS)
    recovered_df = key_recovery.recover_texts(
        _read_loans_without_key(spark, data_dir), "loan_reason", words, *_ROW_KEY
    )
    return recovered_df.selectExpr(
        "file_id", "row_no", "recovered_key", "score", "plain_text AS plain_reason"
    )


def recover_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each archived file's lost key from all its reasons, to disambiguate short ones."""
    archived_loans = _read_loans_without_key(spark, data_dir)
    words = read(spark, data_dir, ENGLISH_WORDS)
    keys = key_recovery.recover_shared_keys(
        archived_loans, "loan_reason", words, "file_id"
    )
    return keys.withColumnRenamed("texts", "reasons")


def build_word_list(
    spark: SparkSession,
    data_dir: str,
    warehouse_root: str | None = None,
    min_reasons: int = 5,
) -> DataFrame:
    """Write the key recovery vocabulary: the word list plus frequent words in plaintext reasons."""
    words, loans = read_tables(spark, data_dir, ENGLISH_WORDS, LOANS)
    vocabulary = key_recovery.build_vocabulary(
        words, spread(loans, *_ROW_KEY), "loan_reason", min_reasons
    )
    return Warehouse.at(spark, warehouse_root).publish("word_list", vocabulary)


def _read_loans_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read(spark, data_dir, ARCHIVED_LOANS).filter("cipher_key IS NULL"), *_ROW_KEY
    )
