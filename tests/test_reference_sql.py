"""Each job with reference SQL returns exactly the rows the SQL states, on regular and odd tables."""

from __future__ import annotations

import pytest

from sheetflow import jobs
from sheetflow.sql import names, reference_sql
from tests.conftest import duckdb_rows, normalized


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    cols, expected = duckdb_rows(tables_dir, reference_sql(name))
    got = getattr(jobs, name)(spark, tables_dir).select(*cols).collect()
    assert normalized(got) == normalized(expected)
