"""Compare every query that has a SQL equivalent against DuckDB on column names, types and values."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

from cardsieve import queries
from tests.comparing import assert_same_table, run_sql

QUERY_MODULES = [
    import_module(info.name)
    for info in iter_modules(queries.__path__, "cardsieve.queries.")
]
SQL_TEST_CASES = {
    name.removesuffix("_SQL").lower(): (
        getattr(module, name.removesuffix("_SQL").lower()),
        sql,
    )
    for module in QUERY_MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL") and hasattr(module, name.removesuffix("_SQL").lower())
}


@pytest.fixture(scope="module")
def outcomes() -> dict[tuple[str, str], Future]:
    return {}


@pytest.fixture
def check(spark, request, outcomes):
    """Compare a query with its reference SQL. A test's first case runs all of its selected cases concurrently."""
    test_name = request.node.originalname

    def assert_matches_sql(name: str, data_dir: str) -> None:
        query, sql = SQL_TEST_CASES[name]
        assert_same_table(query(spark, data_dir).toArrow(), run_sql(sql, data_dir))

    def run_case(name: str, data_dir: str) -> None:
        if (test_name, name) not in outcomes:
            siblings = (
                item
                for item in request.session.items
                if item.parent is request.node.parent
            )
            cases = [
                item.callspec.params["name"]
                for item in siblings
                if item.originalname == test_name
            ]
            with ThreadPoolExecutor(max_workers=6) as pool:
                outcomes.update(
                    {
                        (test_name, case): pool.submit(
                            assert_matches_sql, case, data_dir
                        )
                        for case in cases
                    }
                )
        outcomes[test_name, name].result()

    return run_case


@pytest.mark.parametrize("name", SQL_TEST_CASES)
def test_query_matches_duckdb_on_sample_data(check, data_dir, name):
    check(name, data_dir)
