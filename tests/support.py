"""Shared test helpers for sample data, DuckDB queries and approximate row comparison."""

import io
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table's rows without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _order(value: object) -> tuple:
    if value is None or value != value:
        return (0, str(value))
    if isinstance(value, (list, tuple)):
        return (1, [_order(item) for item in value])
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-12,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    columns, rows = run_duckdb_query(data_dir, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def compute_roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    pairs = list(zip(labels, scores))
    positives = [score for label, score in pairs if label == 1]
    negatives = [score for label, score in pairs if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def read_csv_lines(directory: Path | str) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]
