"""Check that every catalog query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from tests.compare import assert_matches_sql, run_sql
from tillwatch.queries.catalog import CATALOG

QUERIES_WITH_SQL = [name for name, query in CATALOG.items() if query.sql]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = CATALOG[name]
    assert_matches_sql(query.run(spark, data_dir), query.sql, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_data, name):
    assert run_sql(CATALOG[name].sql, awkward_data).num_rows > 0
