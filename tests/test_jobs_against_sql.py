"""Check that each job with a SQL equivalent returns the same rows as its reference query."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql
from tillbook.cli import discover_jobs
from tillbook.plans.sql import load_statements

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        discover_jobs()[name](spark, data_dir), run_sql(data_dir, STATEMENTS[name])
    )
