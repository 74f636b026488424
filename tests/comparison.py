"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from zonecast.queries import sql
from zonecast.sources.tables import INPUT_SCHEMAS, table_path

# Shoelace formula terms are a million times larger than the area, so summation order affects the last digits.
_TOLERANCES = {"computed_km2": 1e-6}


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = Path(table_path(data_dir, table))
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(sql.build_statement(query_name)).to_arrow_table()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding errors cannot reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> int:
    """Assert that a result has the same columns and rows as the reference SQL output, and return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(query_name, data_dir)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for column in actual.column_names:
        tolerance = _TOLERANCES.get(column, 1e-10)
        if actual[column].equals(expected[column]):
            continue
        for row_index, pair in enumerate(
            zip(actual[column].to_pylist(), expected[column].to_pylist())
        ):
            assert _is_close(
                *pair, tolerance
            ), f"{column}: {pair} in {actual.slice(row_index, 1).to_pylist()}"
    return actual.num_rows
