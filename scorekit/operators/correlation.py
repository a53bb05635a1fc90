"""Pairwise Pearson correlations, each computed over the rows where both columns are finite.

Each task computes co-moments about its partition's means, and Spark merges them. Raw sums of
squares would lose precision when the variance is small relative to the mean.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    percentile_approx,
    signum,
    sqrt,
    try_divide,
    when,
)

from scorekit.functions.literals import nested_literal
from scorekit.functions.vectors import is_finite
from scorekit.operators.datasets import unpivot_fields

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS = ("n", "mean_a", "mean_b", "aa", "bb", "ab")


def pairwise_correlations(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``field_a, field_b, n_rows, correlation`` once per pair of fields, in input order.

    The correlation is null if either field is constant on the pair's rows.
    """
    pairs = list(combinations(fields, 2))
    schema = f"pair long, {', '.join(f'{name} double' for name in _MOMENTS)}"
    partials_df = rows.select(*_normalise_fields(rows, fields)).mapInArrow(
        _partition_moments, schema
    )
    pair_defaults_df = rows.sparkSession.range(len(pairs)).selectExpr(
        "id", *["0D"] * len(_MOMENTS)
    )
    n = col("n")
    pair_window = Window.partitionBy("pair")

    def shift_mean(mean_col: str) -> Column:
        # Subtract the largest partition's mean, so the result is exactly 0 if all means are equal.
        return col(mean_col) - max_by(mean_col, "n").over(pair_window)

    def merge_comoment(name: str) -> Column:
        mean_x, mean_y = (col(f"mean_{side}") for side in name)
        between_partitions = F.sum(n * mean_x * mean_y) - try_divide(
            F.sum(n * mean_x) * F.sum(n * mean_y), F.sum(n)
        )
        return (F.sum(name) + between_partitions).alias(name)

    shifted_df = partials_df.union(pair_defaults_df).withColumns(
        {m: shift_mean(m) for m in ("mean_a", "mean_b")}
    )
    totals_df = shifted_df.groupBy("pair").agg(
        F.sum(n).alias("n"), *map(merge_comoment, ("aa", "bb", "ab"))
    )
    field_names = nested_literal(pairs, "array<array<string>>")[col("pair")]
    correlation = try_divide("ab", sqrt("aa") * sqrt("bb"))
    return totals_df.select(
        field_names[0].alias("field_a"),
        field_names[1].alias("field_b"),
        n.cast("long").alias("n_rows"),
        when(F.abs(correlation) > 1, signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def _normalise_fields(rows: DataFrame, fields: Sequence[str]) -> list[Column]:
    """Scale fields by a power of two and subtract their approximate median to preserve precision."""
    values_df = unpivot_fields(rows, fields, "double").filter(is_finite(col("value")))
    stats_df = values_df.groupBy("field").agg(
        percentile_approx("value", 0.5, 10), F.max(F.abs("value"))
    )
    columns = {field: col(field).cast("double") for field in fields}
    for field, median, max_abs in stats_df.collect():
        scale = math.ldexp(1, math.frexp(max_abs)[1] - 1)
        columns[field] = columns[field] / scale - median / scale
    return [column.alias(field) for field, column in columns.items()]


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _batch_moments(
            np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        )
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        yield pa.record_batch([np.arange(total.shape[1]), *total], ["pair", *_MOMENTS])


def _batch_moments(columns: np.ndarray) -> np.ndarray:
    finite_mask, moments = np.isfinite(columns), []
    for a, b in combinations(range(len(columns)), 2):
        pair_mask = finite_mask[a] & finite_mask[b]
        (mean_a, x), (mean_b, y) = _centre_values(
            columns[a][pair_mask]
        ), _centre_values(columns[b][pair_mask])
        moments.append((len(x), mean_a, mean_b, x @ x, y @ y, x @ y))
    return np.array(moments).T.copy()


def _centre_values(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the deviations from it, which are exactly 0 for constant input."""
    mean = values[0] + (values - values[0]).mean() if len(values) else 0.0
    return mean, values - mean


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta_a, delta_b = right[1:3] - left[1:3]
    comoments = (
        left[3:]
        + right[3:]
        + left[0]
        * right_weight
        * np.array([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
    )
    return np.vstack(
        [
            n,
            left[1] + right_weight * delta_a,
            left[2] + right_weight * delta_b,
            comoments,
        ]
    )
