"""Helpers for table schemas defined as a mapping from column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Return the schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Cast `df` to the given schema, dropping extra columns and filling missing ones with null."""
    col_refs = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({col_refs.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in columns.items()
        )
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).limit(0), columns)
