"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from feedpulse.sources.schemas import COLUMNS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table in COLUMNS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas with a deterministic row order and timezone-naive UTC timestamps."""
    return _normalize(result).to_pandas()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point rounding error."""
    actual = _normalize(actual)
    expected = _normalize(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            is_p_value = name == "p_value" or name.endswith("_p")
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-7,
                atol=1e-300 if is_p_value else 1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    assert_tables_equal(result_df, run_sql(query, data_dir))


def _normalize(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sortable_fields = [
        (name, dtype) for name, dtype in fields if not pa.types.is_nested(dtype)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda column: pa.types.is_floating(column[1])
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
