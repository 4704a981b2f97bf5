"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gridloom.sources.datasets import SCHEMAS, table_path


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in statement:
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def _is_float(field):
    return pa.types.is_floating(field.type)


def _sort_table(table):
    sort_fields = sorted(
        (field for field in table.schema if not pa.types.is_nested(field.type)),
        key=_is_float,
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual, expected, rtol=1e-9, atol=1e-9):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {field.name}"
        if _is_float(field):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol,
                atol,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:3], field.name


def assert_matches_sql(df, statement, data_dir):
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    column_types = [
        [getattr(dtype, "value_type", dtype) for dtype in table.schema.types]
        for table in (actual, expected)
    ]
    assert column_types[0] == column_types[1]
    assert_same_table(actual, expected)


def assert_rows(df, expected_rows, **tolerance):
    """Assert that ``df`` matches the expected tuples, given in its column order. Short tuples are padded with nulls."""
    actual, expected_rows = df.toArrow(), list(expected_rows)
    columns = [
        pa.array([row[i] if i < len(row) else None for row in expected_rows], dtype)
        for i, dtype in enumerate(actual.schema.types)
    ]
    assert_same_table(actual, pa.table(columns, actual.column_names), **tolerance)


def assert_same_frame(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())
