"""Helpers for comparing tables, ignoring row order and allowing for floating-point error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(sql).arrow().read_all()


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if value is None:
        return (0,)
    return (1, float(f"{value:.7g}") if isinstance(value, float) else value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, (list, tuple)) and actual is not None:
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two collections of rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_nested(arrow_type)
        else str(arrow_type)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )
