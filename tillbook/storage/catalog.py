"""Register warehouse tables in the Spark catalog so they can be queried by name in SQL."""

from __future__ import annotations

import hashlib
import re

from tillbook.storage import paths
from tillbook.storage.columns import to_ddl
from tillbook.storage.partitioned import PartitionedTable
from tillbook.storage.warehouse import Warehouse


def create_database(warehouse: Warehouse, name: str | None = None) -> str:
    """Create the warehouse's database if it doesn't exist, and return its name.

    A database belongs to one warehouse; by default its name is derived from the root path.
    """
    name = name or f"bank_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:12]}"
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid database name")
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {{folder}}",
        folder=warehouse.path("databases", name),
    )
    return name


def register(table: PartitionedTable, database: str, name: str) -> str:
    """Register `table` with all its partitions and return its qualified name.

    The table is external, so dropping it keeps the files. Registering again adds new partitions.
    """
    spark = table.spark
    qualified_name = f"`{database}`.`{name}`"
    paths.make_folder(spark, table.path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({to_ddl(table.columns)}) USING parquet "
        f"PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION {{folder}}",
        folder=paths.qualify_path(spark, table.path),
    )
    spark.catalog.recoverPartitions(qualified_name)
    return qualified_name
