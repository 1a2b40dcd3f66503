"""Helpers for comparing results as multisets of rows and running reference SQL in DuckDB."""

import math
import sys
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wheeltrack.queries import catalog
from wheeltrack.schemas import TABLE_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def load_query_sql() -> dict[str, str]:
    """Return the reference SQL of each query that defines it, keyed by query name."""
    sql_by_name = {
        name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
        for name, query in catalog().items()
    }
    return {name: statement for name, statement in sql_by_name.items() if statement}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so floating-point error cannot change the row order."""
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return (
        exact + [f"{value:.8e}" for value in floats] + [repr(value) for value in floats]
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        is_same = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert (
            is_same
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def metres(x1: float, y1: float, x2: float, y2: float) -> float:
    """Return the great-circle distance in metres, using the chord length on the unit sphere."""

    def to_unit_vector(x: float, y: float) -> tuple[float, float, float]:
        lon, lat = math.radians(x), math.radians(y)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(1.0, math.dist(to_unit_vector(x1, y1), to_unit_vector(x2, y2)) / 2)
        )
    )
