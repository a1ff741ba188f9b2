"""Tests that Python workers hold only a few MB at a time, however many files a task reads."""

import pyarrow as pa
import pytest

from tests.support.batches import SMALL_BATCH_BYTES, first_batch_bytes
from tillbook.cli import discover_jobs
from tillbook.sources import records


def test_parsed_batches_are_size_bounded_and_preserve_order():
    texts = pa.array(["a\n" + f"{number:0100d}" * 1000 for number in range(50)])
    batches = list(records._parse_batches(iter([(texts, pa.array([","] * 50))])))
    assert max(batch.nbytes for batch in batches) < 2 * records.PORTION_BYTES
    files = pa.concat_arrays(batches).to_pylist()
    assert [int(dict(file["columns"])["a"][0][:100]) for file in files] == list(
        range(50)
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_stream",
        "column_type_check",
        "ingest_backlog",
        "ingest_notifications",
        "ingest_resume_from_status",
    ],
)
def test_udf_receives_files_in_small_batches(spark, tmp_path, name):
    assert first_batch_bytes(spark, discover_jobs()[name], tmp_path) < SMALL_BATCH_BYTES
