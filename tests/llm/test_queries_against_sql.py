"""Compare text queries that have a SQL equivalent against DuckDB on column names, types and values."""

import pytest

from cardsieve.llm import queries
from tests.comparing import assert_same_table, run_sql

SQL_TEST_CASES = {
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.repeated_lines: queries.REPEATED_LINES_SQL,
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", SQL_TEST_CASES)
def test_query_matches_duckdb_on_sample_data(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(SQL_TEST_CASES[query], data_dir)
    )
