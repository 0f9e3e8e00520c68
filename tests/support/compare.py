"""Helpers for comparing results regardless of row order and reading input tables without Spark."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gridloom.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).arrow().read_all()


def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def latest_values(data_dir: str, table: str, hourly: bool = False) -> pd.DataFrame:
    """Return the latest finite value per series and period of ``fuel_readings`` or ``demand_readings``, sorted by key."""
    keys, row_id = (
        ("respondent, type_name", "reading_id")
        if table == "fuel_readings"
        else ("respondent", "demand_id")
    )
    period = "date_trunc('hour', period)" if hourly else "period"
    sql = f"""
        SELECT {keys}, {period} AS period, last(value ORDER BY fetched_at, {row_id}) AS value
        FROM {table} WHERE isfinite(value) GROUP BY ALL ORDER BY ALL
    """
    return run_sql(data_dir, sql).drop_null().to_pandas()


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*(order_by or ("period",))).collect()]


def assert_same_rows(
    result: DataFrame,
    expected: pa.Table | pd.DataFrame | list[dict],
    atol: float = 1e-7,
) -> None:
    actual = result.toArrow()
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(expected, actual.schema)
    elif isinstance(expected, pd.DataFrame):
        expected = pa.table(
            {
                f.name: pa.array(expected[f.name], f.type, from_pandas=True)
                for f in actual.schema
            }
        )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks(), atol
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    return table.sort_by(
        [
            (f.name, "ascending")
            for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
        ]
    )


def _assert_same_column(
    name: str, actual: pa.Array, expected: pa.Array, atol: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), name
        _assert_same_column(name, actual.flatten(), expected.flatten(), atol)
        return
    actual, expected = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, rtol=1e-8, atol=atol, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)
