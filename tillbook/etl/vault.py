"""Stores loans with the loan reason enciphered using a random key per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import DELIVERY_COLUMNS, LOANS
from tillbook.functions.cipher import decipher, random_key
from tillbook.operators.enrichment import mask_sensitive
from tillbook.storage.warehouse import Warehouse


class LoanVault:
    """Stores enciphered loans and their keys in two tables to allow separate access control."""

    def __init__(self, warehouse: Warehouse):
        self.keys = warehouse.keyed(
            "loan_keys", {"file_id": "bigint", "cipher_key": "int"}, ["file_id"]
        )
        self.loans = warehouse.partitioned(
            "enciphered_loans", {**DELIVERY_COLUMNS, **LOANS.columns}, ["drop_date"]
        )

    def store(self, loans_df: DataFrame) -> None:
        """Encipher and store `loans_df`, reusing a file's existing key if it has one.

        Keys are committed before any row uses them, so a task retry can't generate a different key.
        """
        files_df = loans_df.select("file_id", "drop_date").distinct()
        new_files_df = files_df.join(self.keys.read(), "file_id", "left_anti")
        self.keys.upsert(new_files_df.withColumn("cipher_key", random_key()))
        df = loans_df.join(self.keys.read(), "file_id")
        self.loans.append_once(
            mask_sensitive(df, LOANS, F.col("cipher_key")), files_df, ["row_no"]
        )

    def restore(self) -> DataFrame:
        """Return stored loans with their ``cipher_key`` and the deciphered ``restored_reason``."""
        df = self.loans.read().join(self.keys.read(), "file_id")
        plaintext = decipher(F.col("loan_reason"), F.col("cipher_key"))
        return df.withColumn("restored_reason", plaintext)
