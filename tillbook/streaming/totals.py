"""Running totals by event day or month, updated as late rows arrive.

There is no watermark because late rows must not be dropped. The state holds one row per total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.billing import get_valid_bills
from tillbook.operators.customers import get_current_customers
from tillbook.operators.revenue import get_priced_transfers
from tillbook.storage.keyed import KeyedTable
from tillbook.storage.warehouse import Warehouse
from tillbook.streaming.queries import STATE_PARTITIONS, start, create_upsert_writer

UNKNOWN_CITY = "Unknown"
# A transfer is late if it is delivered more than this many days after its transaction date.
DELIVERY_GRACE_DAYS = 1

MAX_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_ROW = 64
_SALT_BUCKETS = 64


def get_daily_totals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `start_daily_totals`."""
    columns = {
        "transaction_date": "date",
        "transaction_count": "bigint",
        "amount": "bigint",
        "cost": "double",
        "late_count": "bigint",
    }
    return warehouse.keyed("daily_transfer_totals", columns, ["transaction_date"])


def start_daily_totals(
    transactions: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start a query that aggregates transfer count, amount, cost and late arrivals by day."""
    is_late = F.datediff("drop_date", "transaction_date") > DELIVERY_GRACE_DAYS
    totals = (
        get_priced_transfers(transactions, "transaction_date")
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("transaction_amount").alias("amount"),
            F.sum("cost").alias("cost"),
            F.count_if(is_late).alias("late_count"),
        )
    )
    writer = create_upsert_writer(totals, get_daily_totals_table(warehouse))
    return start(
        writer, warehouse, "daily_transfer_totals", trigger_interval, state_partitions
    )


def get_city_fines_table(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of `start_city_fines`."""
    columns = {
        "city": "string",
        "due_date": "date",
        "bills": "bigint",
        "fines": "double",
        "debt": "double",
    }
    return warehouse.keyed("fines_by_city", columns, ["city", "due_date"])


def start_city_fines(
    bills: DataFrame,
    profiles: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start a query that aggregates bill count, fines and debt by month and city.

    Cities come from a snapshot of `profiles` taken at startup.
    """
    cities = warehouse.publish(
        "customer_cities", get_current_customers(profiles, "city")
    )
    totals = (
        _with_city(get_valid_bills(bills), cities)
        .fillna({"city": UNKNOWN_CITY})
        .groupBy("city", "due_date")
        .agg(
            F.count("*").alias("bills"),
            F.sum("fine").alias("fines"),
            F.sum("debt").alias("debt"),
        )
    )
    writer = create_upsert_writer(totals, get_city_fines_table(warehouse))
    return start(writer, warehouse, "fines_by_city", trigger_interval, state_partitions)


def _with_city(bills: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each bill's city with a broadcast join, or a salted join if `cities` is too large.

    Spark doesn't split skewed joins in a stateful stream, so salting distributes hot customer keys.
    """
    estimated_bytes = F.sum(
        F.coalesce(F.octet_length("city"), F.lit(0)) + _BYTES_PER_ROW
    )
    if (cities.agg(estimated_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return bills.join(F.broadcast(cities), "customer_id", "left")
    replicated_cities = cities.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    salted_bills = bills.withColumn(
        "salt", F.pmod(F.hash("file_id", "row_no"), F.lit(_SALT_BUCKETS))
    )
    return salted_bills.join(replicated_cities, ["customer_id", "salt"], "left")
