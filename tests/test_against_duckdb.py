"""Every job with a stated result, against its DuckDB statement over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from clicklens import duckdb_sql, runs
from tests.compare import diff, duckdb_connection

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no tables in {d}")
    return d, duckdb_connection(d)


@pytest.mark.parametrize("job", sorted(duckdb_sql.BY_JOB))
def test_job_matches_statement(spark, tables, job):
    d, con = tables
    df = getattr(runs, job)(spark, d)
    problem = diff(df, con, duckdb_sql.BY_JOB[job])
    assert problem is None, problem
