"""Each query returns the same rows as its plain SQL statement."""

import pytest
from support import assert_same_rows, connect_duckdb

from geostrata.queries import statements
from geostrata.queries.catalog import get_all_queries

# These queries have no dedicated test covering their lookup joins with and without broadcast.
OTHER_LOOKUPS = (
    "barrio_visits",
    "hotspot_regions",
    "quality_funnel",
    "silver_merge_increment",
)


def assert_query_matches_expected(spark, name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statements.load_statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(get_all_queries()[name](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", statements.names())
def test_query_matches_sql_statement(spark, name, folder):
    assert_query_matches_expected(spark, name, folder)


@pytest.mark.parametrize("name", OTHER_LOOKUPS)
def test_query_matches_sql_statement_without_broadcast(
    spark, name, odd_dir, no_broadcast
):
    assert_query_matches_expected(spark, name, odd_dir)
