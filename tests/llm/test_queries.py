"""End-to-end query tests against reference SQL and on empty tables."""

import duckdb
import pytest

from tests.comparing import collect_sorted_rows, sample_export_path
from tests.llm.corpora import TABLES
from tierwise.crosscheck import crosscheck_sql
from tierwise.llm.queries import QUERIES


@pytest.mark.parametrize("query", [query for query in QUERIES if crosscheck_sql(query)])
def test_query_matches_reference_sql(spark, query):
    data_dir = sample_export_path("sf0.01")
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(crosscheck_sql(query))
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == sorted(expected.fetchall())


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
