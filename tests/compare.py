"""Helpers for running DuckDB over a folder of Parquet tables and comparing its results with Spark's."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(statement))


def values(df, *columns) -> list:
    """Collect a DataFrame as sorted tuples, or as sorted scalars if there is only one column."""
    rows = sorted(map(tuple, df.select(*columns or "*").collect()), key=_nulls_last)
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        # The rounding error in a difference of two large sums scales with the sums, not with the result.
        cancellation_tol = 1e-13 * max(
            (abs(value) for value in expected_row if isinstance(value, float)),
            default=0,
        )
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            if isinstance(a, float) and isinstance(b, float):
                abs_tol = (
                    cancellation_tol if name in ("pnl_usd", "realized_usd") else 1e-14
                )
                assert isclose(
                    a, b, rel_tol=1e-10, abs_tol=abs_tol
                ), f"{name}: {actual_row} != {expected_row}"
            else:
                assert a == b, f"{name}: {actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        rows,
        key=lambda row: (repr([row[index] for index in non_float_indices]), repr(row)),
    )


def _nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]
