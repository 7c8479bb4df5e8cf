"""Helpers for comparing Spark results with DuckDB results over the same tables."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

from newsweir.expected import expected_sql, with_common_ctes
from tests.building import SNAPSHOT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_EXPLAIN_LOCK = Lock()


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in SNAPSHOT_SCHEMAS:
        connection.read_parquet(
            str(Path(snapshot_dir, f"{table}.parquet"))
        ).create_view(table)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, f"{value:.6e}") for i, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_rows(found: list, wanted: list) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    found, wanted = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, wanted)
    )
    for actual, expected in zip(found, wanted):
        assert len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        ), f"found {actual}, wanted {expected}"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


class Result(NamedTuple):
    """The schema, collected rows and physical plan of a report."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]
    plan: str

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.dtypes, df.collect(), get_physical_plan(df))


def assert_matches_sql(result: Result, query_name: str, snapshot_dir: str) -> None:
    """Assert that ``result`` matches the schema and rows of reference query ``query_name`` on ``snapshot_dir``."""
    with connect_duckdb(snapshot_dir) as connection:
        expected = connection.sql(expected_sql(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types)), (
            result.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(result.rows, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with _EXPLAIN_LOCK, redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def query_snapshot(snapshot_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query on a snapshot and return its rows. The query may reference the common CTEs."""
    with connect_duckdb(snapshot_dir) as connection:
        return connection.sql(with_common_ctes(query)).fetchall()
