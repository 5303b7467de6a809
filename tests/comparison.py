"""Comparison of a query's result with its DuckDB statement."""

import math
import os
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sources.inputs import SCHEMAS

# Columns that differ from run to run. They must be filled, but have no expected value.
RUN_COLUMNS = {"loaded_at", "scored_at", "logged_at", "run_id"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = f"{data_dir}/{table}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal names, types and rows, and equal order too if the statement ends by ordering its rows."""
    actual = result.toArrow()
    for name in RUN_COLUMNS.intersection(actual.column_names):
        assert actual[name].null_count == 0, f"{name} has nulls"
        actual = actual.drop_columns(name)
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))

    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if not re.search(r"ORDER BY [\w, ]+$", sql):
        exact_first = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        order = [(field.name, "ascending") for field in exact_first]
        actual = actual.sort_by(order)
        expected = expected.sort_by(order)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for row, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
            ):
                assert _values_equal(
                    *values
                ), f"{actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
