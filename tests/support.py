"""Shared test helpers."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staygauge.sources.tables import create_small_table


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so floating-point error does not affect the order."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            ]
            assert dict(zip(actual.column_names, actual_row)) == dict(
                zip(actual.column_names, approx_row)
            )


def apply_column_function(
    spark, column_fn, inputs: list, data_type: str = "string"
) -> list:
    """Apply a column function to each input value and return the results."""
    df = create_small_table(spark, [[value] for value in inputs], f"value {data_type}")
    return [result for (result,) in df.select(column_fn("value")).collect()]


def collect_as_pandas(df, *sort_columns: str) -> pd.DataFrame:
    pandas_df = df.toArrow().to_pandas()
    return (
        pandas_df.sort_values(list(sort_columns), ignore_index=True)
        if sort_columns
        else pandas_df
    )


def read_document(path) -> dict:
    return json.loads(Path(path).read_text())


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))
