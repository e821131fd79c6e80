"""Helpers to compare query results, ignoring row order and allowing for floating-point error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-7


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, registering each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(sql))


def _is_list_type(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) or pa.types.is_large_list(data_type)


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, breaking ties with floats at reduced precision."""
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_keys[name] = column.cast(pa.float32(), safe=False)
        elif not pa.types.is_nested(column.type):
            exact_keys[name] = column
    keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _assert_same_column(name: str, actual, expected, tolerance: float) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} has nulls in other rows"
    if _is_list_type(expected.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(expected.type):
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            rtol=tolerance,
            atol=tolerance,
            err_msg=name,
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), f"{name} differs"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that columns, types and rows match, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in expected.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)
