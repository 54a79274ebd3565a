"""Verify that each job with a reference SQL query returns the same rows as DuckDB."""

import pytest

from tests.comparing import assert_matches_sql, connect_duckdb, sample_export_path
from tierwise.crosscheck import crosscheck_sql
from tierwise.jobs import JOBS
from tierwise.session import map_concurrently


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if crosscheck_sql(job)]
)
def test_job_matches_duckdb_on_generated_edge_case_and_empty_data(
    spark, odd_export, empty_export, name
):
    job = JOBS[name]
    sql = crosscheck_sql(job)
    assert (
        connect_duckdb(odd_export).sql(sql).fetchall()
    ), "two empty results would prove nothing"
    map_concurrently(
        spark,
        lambda folder: assert_matches_sql(job(spark, folder), sql, folder),
        [sample_export_path("sf0.01"), odd_export, empty_export],
    )
