"""Helpers for comparing Spark results with each other and with DuckDB."""

import importlib

import duckdb
import pytest
from pyspark.sql import DataFrame

from outlay.queries.catalog import discover_queries
from outlay.schemas import TABLES

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL from the query's companion module, or None if it has none."""
    module = importlib.import_module(f"{discover_queries()[query_name].__module__}_sql")
    return getattr(module, query_name.upper(), None)


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(statement)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sort_rows(rows) -> list[tuple]:
    """Sort rows into a canonical order, keeping duplicates; floats only break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return [(v is not None, v) for v in exact_values], [
            (v is not None, v) for v in row
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def assert_same_as_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result, with a small tolerance for floats."""
    expected = run_sql(statement, data_dir)
    types = (str(duckdb_type).lower() for duckdb_type in expected.types)
    assert df.dtypes == list(
        zip(expected.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in types))
    )
    actual_rows = sort_rows(df)
    expected_rows = sort_rows(expected.fetchall())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-7)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
    assert len(actual_rows) == len(expected_rows)
