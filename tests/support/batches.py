"""Measure the size of the Arrow batches in which a job sends landed files to Python workers."""

import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.tables import write_tables
from tillbook.operators import extraction
from tillbook.sources import landing

SMALL_BATCH_BYTES = 4 * 2**20


def first_batch_bytes(spark, job, data_dir):
    """Return the size in bytes of the file contents in the first Arrow batch of `job`.

    The job runs in a new session on 10 MB of files in a single task and is aborted at that batch.
    """

    @F.arrow_udf("struct<records: bigint, columns: map<string, array<string>>>")
    def stop_at_first_batch(texts: pa.Array, delimiters: pa.Array) -> pa.Array:
        raise ValueError(f"a batch of {texts.nbytes} bytes")

    # Synthetic data: only the size of the content matters.
    base_row = {
        "modified_at": datetime(2025, 6, 24, 5, tzinfo=UTC),
        "content": b"a|b\n" * 25_000,
    }
    files = [
        {"file_path": f"branch_{n:05d}/2025-06-24/05/loans.txt", **base_row}
        for n in range(100)
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        PySparkException
    ) as exc_info:
        patch.setattr(
            extraction, "split_records", stop_at_first_batch.asNondeterministic()
        )
        patch.setattr(landing, "spread", lambda df, *_: df)
        job(spark.newSession(), write_tables(data_dir, incoming_files=files)).collect()
    return int(re.search(r"a batch of (\d+) bytes", str(exc_info.value))[1])
