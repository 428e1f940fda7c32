"""Tests that corpus queries expressible in SQL match their reference SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from kinrank.llm import queries, queries_sql
from kinrank.sources.tables import table_path
from tests.compare import assert_same_table

SQL_BY_QUERY = {
    queries.top_collocations: queries_sql.TOP_COLLOCATIONS,
    queries.benchmark_matches: queries_sql.BENCHMARK_MATCHES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_sample_data(spark, sample_folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(sample_folder, name)}'"
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert len(expected)
    assert_same_table(query(spark, sample_folder).toArrow(), expected)
