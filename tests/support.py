"""Helpers for comparing Spark results against DuckDB and brute-force reference implementations."""

from __future__ import annotations

import os
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kinscore.session import build_session
from kinscore.sources.schemas import SCHEMAS


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_local_session(scratch_dir: str) -> SparkSession:
    """Create a local SparkSession. Its time zone is far from UTC and observes DST to expose time zone dependencies."""
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"-XX:MaxHeapFreeRatio=100 -Dderby.stream.error.file={scratch_dir}/derby.log",
            "spark.checkpoint.dir": f"{scratch_dir}/shared",
            "spark.sql.warehouse.dir": f"{scratch_dir}/catalog",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = os.path.join(input_dir, f"{table}.parquet")
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values of {name} differ"


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, input_dir))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)


def min_max_isotonic(
    scores: Sequence[float], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression with the min-max formula and return the distinct scores and their fitted values."""
    knots, knot_indices = np.unique(scores, return_inverse=True)
    cum_counts = np.append(0, np.bincount(knot_indices).cumsum())
    cum_positives = np.append(0, np.bincount(knot_indices, weights=labels).cumsum())
    fitted = np.zeros(len(knots))
    for start in range(len(knots)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return knots, fitted
