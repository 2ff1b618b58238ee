"""Helpers for comparing Spark results against SQL definitions evaluated by DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stockflow.schemas import TABLE_SCHEMAS
from stockflow.sql_definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()


def evaluate(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def get_expected_frame(name: str, data_dir: str, columns: str) -> pd.DataFrame:
    """Evaluate the SQL definition ``name`` and return ``columns`` as a pandas DataFrame."""
    return evaluate(
        f"SELECT {columns} FROM ({DEFINITIONS[name]})", data_dir
    ).to_pandas()


def assert_matches_definition(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches the result of the SQL definition ``name``."""
    assert_same_rows(actual_df, evaluate(DEFINITIONS[name], data_dir))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    sorted_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted_fields
        if not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sorted_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i for i, (x, y) in enumerate(zip(actual_col, expected_col)) if x != y
            )
            assert (
                actual.slice(mismatch_idx, 1).to_pylist()
                == expected.slice(mismatch_idx, 1).to_pylist()
            )
