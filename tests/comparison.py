"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlens import schemas


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            location = Path(data_dir, f"{name}.parquet")
            if location.exists():
                files = location / "*.parquet" if location.is_dir() else location
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> str:
    return repr(
        tuple(f"{value:.8g}" if isinstance(value, float) else value for value in row)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns first, so rounding errors don't affect the order."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: _sort_key(tuple(row[index] for index in column_order))
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
