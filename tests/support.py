"""Helpers for building test tables and comparing results."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from scorekit.sources.schemas import TABLES
from scorekit.sources.tables import get_table_path

Records = Sequence[Mapping[str, Any]]


def build_arrow_table(name: str, records: Records) -> pa.Table:
    """Build an Arrow table from dicts using the named table's schema; missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[name]))


def write_tables(data_dir: Path, tables: Mapping[str, Records]) -> str:
    """Write every declared table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection.execute(sql)


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_scalable_plan(rows: DataFrame) -> None:
    """Assert that the plan has no row-at-a-time Python UDFs, Cartesian products or nested loop joins."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoopJoin", plan)


def _sort_key(value: Any) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.7g}") if isinstance(value, float) else value)


def _close(got: Any, wanted: Any) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def f1_score(labels: Sequence[float], predictions: Sequence[float]) -> float:
    """Return the F1 score of the positive class."""
    y_true = np.asarray(labels, float)
    y_pred = np.asarray(predictions, float)
    return 2 * (y_true * y_pred).sum() / (y_true.sum() + y_pred.sum())


def roc_area(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    is_positive = np.asarray(labels, bool)
    y_score = np.asarray(scores, float)
    return (
        np.sign(y_score[is_positive, None] - y_score[None, ~is_positive]).mean() + 1
    ) / 2
