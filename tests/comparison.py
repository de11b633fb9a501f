"""Compares Spark results with DuckDB over the same Parquet tables."""

import inspect
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def get_reference_sql(query: Callable) -> str | None:
    """Return the ``<QUERY_NAME>_SQL`` constant from the query's module, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def connect_duckdb(data_dir: str, **results: DataFrame):
    """Open a DuckDB connection with a view for each table in ``data_dir`` and each Spark result."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    for name, result in results.items():
        connection.register(name, result.toArrow())
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result, ignoring row order and floating-point error."""
    assert_same_table(result.toArrow(), pa.table(connect_duckdb(data_dir).sql(sql)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal as multisets of rows."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error does not affect row order."""
    utc = pa.timestamp("us", "UTC")
    table = table.cast(
        pa.schema(
            (f.name, utc if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        )
    )
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
