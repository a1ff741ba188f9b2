"""Churn and revenue per city, updated incrementally from ingested branch files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.datasets import BILLS, DROP_COLUMNS, PROFILES, TRANSACTIONS
from tillbook.etl import tables
from tillbook.etl.ingest import Ingest
from tillbook.etl.storing import drop_partition_name
from tillbook.operators.churn import ChurnRule, churn_aggregates
from tillbook.operators.frames import union_all
from tillbook.storage.columns import conform_to_schema
from tillbook.storage.scratch import ScratchSpace

_TOTALS_SCHEMA = {
    "customer_id": "string",
    "profile": "struct<drop_date: date, drop_hour: string, file_path: string, row_no: bigint,"
    " city: string>",
    "last_sent": "date",
    "revenue": "double",
}
_REPORT_SCHEMA = {
    "city": "string",
    "customers": "bigint",
    "churned_customers": "bigint",
    "churn_rate": "double",
    "revenue": "double",
    "arpu": "double",
}
_PROGRESS_SCHEMA = {"id": "bigint"}


class CityInsights:
    """Maintains per-customer totals, counting each saved file once, and the derived city report.

    The totals are committed atomically with the ingest status version they reflect, so an update
    reads only the files saved since that version and can safely be repeated or skipped.
    """

    def __init__(self, ingest: Ingest, rule: ChurnRule):
        self._ingest, self._rule = ingest, rule
        self._totals = ingest.warehouse.keyed(
            "customer_totals", _TOTALS_SCHEMA, ["customer_id"]
        )
        self.report = ingest.warehouse.keyed(
            f"city_insights/{rule}", _REPORT_SCHEMA, ["city"]
        )

    def update(self) -> None:
        """Merge newly saved files into the customer totals and rebuild the report."""
        status_table = self._ingest.status
        spark = self._ingest.warehouse.spark
        (last_merged_version,) = self._totals.inputs(_PROGRESS_SCHEMA).first() or [0]
        if (version := status_table.version()) > last_merged_version:
            with ScratchSpace(spark, "insights") as scratch:
                files_df = scratch.keep(
                    status_table.changed_since(last_merged_version).filter("saved")
                )
                increments_df = scratch.keep(
                    _aggregate_by_customer(self._contributions(files_df))
                )
                existing_df = self._totals.read().join(
                    increments_df, "customer_id", "left_semi"
                )
                progress_df = spark.range(version, version + 1, numPartitions=1)
                self._totals.upsert(
                    _aggregate_by_customer(increments_df.unionByName(existing_df)),
                    progress_df,
                )
        self.report.replace(self._by_city(self._totals.read()))

    def _contributions(self, files_df: DataFrame) -> DataFrame:
        (partitions,) = files_df.agg(F.collect_set(drop_partition_name())).first()
        warehouse = self._ingest.warehouse
        schema = self._ingest.schema

        def read_new_rows(name: str) -> DataFrame:
            stored_df = tables.dataset_table(warehouse, schema[name]).read_partitions(
                partitions
            )
            return stored_df.join(
                files_df.select("file_path"), "file_path", "left_semi"
            )

        profile_col = F.struct(*DROP_COLUMNS, "file_path", "row_no", "city").alias(
            "profile"
        )
        last_sent_col = schema[TRANSACTIONS.name]["transaction_date"].typed.alias(
            "last_sent"
        )
        transaction_cols = (
            F.col("sender").alias("customer_id"),
            last_sent_col,
            F.col("cost").alias("revenue"),
        )
        source_dfs = (
            read_new_rows(PROFILES.name).select("customer_id", profile_col),
            read_new_rows(TRANSACTIONS.name).select(*transaction_cols),
            read_new_rows(BILLS.name).selectExpr("customer_id", "fine AS revenue"),
        )
        return union_all(conform_to_schema(df, _TOTALS_SCHEMA) for df in source_dfs)

    def _by_city(self, totals_df: DataFrame) -> DataFrame:
        revenue = F.coalesce(F.sum("revenue"), F.lit(0.0))
        return (
            totals_df.filter("profile.city IS NOT NULL")
            .withColumn("churned", self._rule.churned("last_sent"))
            .groupBy("profile.city")
            .agg(
                *churn_aggregates(),
                revenue.alias("revenue"),
                (revenue / F.count("*")).alias("arpu"),
            )
        )


def _aggregate_by_customer(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.max("profile").alias("profile"),
        F.max("last_sent").alias("last_sent"),
        F.sum("revenue").alias("revenue"),
    )
