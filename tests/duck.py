"""Compare a DataFrame against a DuckDB reference query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query, ignoring row order and floating-point rounding."""
    with connect(data_dir) as conn:
        actual, expected = actual_df.toArrow(), conn.sql(sql).to_arrow_table()
        assert (
            expected.num_rows
        ), "Two empty results would agree without showing anything"
        assert [(f.name, str(f.type)) for f in actual.schema] == [
            (f.name, str(f.type)) for f in expected.schema
        ]
        float_columns = [
            field.name for field in actual.schema if pa.types.is_floating(field.type)
        ]
        exact_columns = [
            name for name in actual.column_names if name not in float_columns
        ]
        conn.register("got", actual.select(exact_columns))
        conn.register("expected", expected.select(exact_columns))
        extra_rows = conn.sql("FROM got EXCEPT ALL FROM expected").fetchall()
        missing_rows = conn.sql("FROM expected EXCEPT ALL FROM got").fetchall()
    assert not (
        extra_rows or missing_rows
    ), f"{len(extra_rows)} surplus: {extra_rows[:3]}\n{len(missing_rows)} missing: {missing_rows[:3]}"
    if float_columns:
        sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
        for name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].drop_null(),
                expected[name].drop_null(),
                rtol=1e-9,
                equal_nan=False,
                err_msg=name,
            )
