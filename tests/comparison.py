"""Helpers for comparing a DataFrame with a DuckDB query result over the same snapshot."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.sources.snapshot import TABLE_SCHEMAS, table_path


def run_sql(snapshot: str, query: str, **tables: pa.Table) -> pa.Table:
    """Run a query with the snapshot's tables as views. ``tables`` adds to or overrides them."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(snapshot, name))
            if path.exists() and name not in tables:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def fetch_sql_rows(snapshot: str, query: str) -> list[tuple]:
    """Run a query and return its rows as tuples."""
    return (
        duckdb.connect()
        .from_arrow(_rename_columns_by_position(run_sql(snapshot, query)))
        .fetchall()
    )


def assert_matches_sql(
    actual_df: DataFrame, snapshot: str, query: str, **tables: pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _flatten_table(actual_df.toArrow())
    expected = _flatten_table(run_sql(snapshot, query, **tables))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name}: {actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _flatten_table(table: pa.Table) -> pa.Table:
    for index, field in enumerate(table.schema):
        if pa.types.is_struct(field.type):
            table = table.append_column(
                f"{field.name} is null", table[field.name].is_null()
            )
        if pa.types.is_list(field.type):
            string_col = pa.array(map(repr, table[field.name].to_pylist()), pa.string())
            table = table.set_column(
                index, f"{field.name}[{field.type.value_type}]", string_col
            )
    return table.flatten()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rename_columns_by_position(table: pa.Table) -> pa.Table:
    return table.rename_columns([str(index) for index in range(table.num_columns)])


def _sort_table(table: pa.Table) -> pa.Table:
    renamed_table = _rename_columns_by_position(table)
    sort_fields = sorted(
        renamed_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = renamed_table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return sorted_table.rename_columns(table.column_names)
