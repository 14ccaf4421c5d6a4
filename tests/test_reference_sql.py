"""Every job with reference SQL returns the same rows as DuckDB over the same
landed tables, on the smallest scale and on the table copy with nulls,
repeated rows and repeated keys."""

import os

import pytest

from scorelake.compare import duckdb_with_feeds, rows_equal
from scorelake.plans import jobs
from scorelake.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdb_with_feeds(root).execute(SQL[name]).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg
