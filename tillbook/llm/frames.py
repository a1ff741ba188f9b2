"""Arrow UDF and DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.arrays import chunk_by_size
from tillbook.runtime import use_small_arrow_batches

# Bytes of text that a task processes per chunk. A longer text gets a chunk of its own.
PORTION_BYTES = 2 * 2**20

# At a few numbers per key, a hash table of this many keys takes about 64 MB.
MAX_BROADCAST_KEYS = 500_000

Annotator = Callable[[pa.Array], Mapping[str, object]]


def sanitise_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def chunk_texts(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of texts into chunks of bounded size, preserving order."""
    for texts in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(texts).to_numpy(), PORTION_BYTES
        ):
            yield texts[start:stop]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: df[temp_col][field] for field in fields}).drop(
        temp_col
    )


def annotate(
    df: DataFrame, text_column: str, columns: str, describe: Annotator
) -> DataFrame:
    """Apply `describe` to chunks of texts and add its named outputs as `columns` (a DDL schema).

    Only the text column is sent to Python, and there is no shuffle. Sets a small Arrow batch size
    unless the session already configures one: default-sized batches, buffered several times in both
    the JVM and Python, would use more memory than the computation itself.
    """
    use_small_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_texts(batches):
            outputs = describe(texts)
            values = [pa.array(outputs[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(values, fields=fields)

    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when filtering on its result.
    return with_fields(
        df, annotate_udf.asNondeterministic()(sanitise_text(text_column))
    )


def cache_per_worker(spark: SparkSession, describe: Annotator) -> Annotator:
    """Broadcast `describe` so that all tasks on a worker share one instance and its cache.

    The annotator must be of bounded size.
    """
    # Spark's default pickling refers to classes by name, but executors may not have them installed.
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(describe)})

    def run_cached_annotator(texts: pa.Array) -> Mapping[str, object]:
        if "describe" not in broadcast.value:
            broadcast.value["describe"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["describe"](texts)

    return run_cached_annotator


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame if its row count is small enough."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def column_type_ddl(df: DataFrame, column: str) -> str:
    """Return the column's data type as a DDL string."""
    return df.select(column).schema[0].dataType.simpleString()
