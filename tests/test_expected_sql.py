"""Each job with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from encore.plans import jobs
from encore.plans.sql import expected_sql
from tests.compare import assert_same_rows, spark_rows

TABLES = ["play_pages", "track_documents", "fact_listening_history", "dim_tracks"]
SQL = expected_sql()


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    expected = duckdb_rows(folder, SQL[name])
    assert_same_rows(actual, expected, f"{name}@{scale}")
