"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import contextlib
import io
import math
import os
import re
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.inputs import INPUT_SCHEMAS

TINY_TASK_ROWS = 16


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from partial rows, filling omitted columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps normalized to UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]


def _sort_key(row: Sequence) -> list:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [float(f"{value:.8g}") for value in row if isinstance(value, float)],
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-8
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared within a tolerance."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n{mismatches[0][0]}\n{mismatches[0][1]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(rows_of(actual_df), rows_of(expected))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_partition_ids(paths: Iterable[str]) -> set[int]:
    """Extract the partition IDs from a stored table's file paths."""
    return {
        int(partition_id)
        for path in paths
        for partition_id in re.findall(r"/part=(-?\d+)/", path)
    }


def roc_auc(scores: pd.Series, is_fraud: pd.Series) -> float:
    """Compute ROC AUC: the fraction of fraud/non-fraud pairs where fraud scores higher, counting ties as half."""
    num_fraud = is_fraud.sum()
    return (scores.rank()[is_fraud].sum() - num_fraud * (num_fraud + 1) / 2) / (
        num_fraud * (~is_fraud).sum()
    )
