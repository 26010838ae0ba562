"""Check every deterministic query against its DuckDB reference SQL."""

import pytest

from edgemeter.catalog import QUERIES
from edgemeter.crosscheck import load_duckdb_sql
from tests.support.results import assert_same_table, run_sql

QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if load_duckdb_sql(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_table(QUERIES[name](spark, data_dir), run_sql(data_dir, QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_reference_sql_returns_rows_on_edge_case_warehouse(awkward_dir, name):
    assert run_sql(awkward_dir, QUERIES[name]).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_an_empty_warehouse(spark, empty_dir, name):
    expected_rows = 16 if name == "reconcile_served_and_billed" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_rows
