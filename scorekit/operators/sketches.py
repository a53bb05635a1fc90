"""Single-pass approximate aggregations using bounded-memory sketches."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from scorekit.functions.literals import nested_literal
from scorekit.functions.vectors import is_finite
from scorekit.operators.datasets import unpivot_fields

# Each task builds a sketch and a single task merges them all, so cap the number of partitions.
MAX_SKETCHING_TASKS = 8192

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The count error of a frequent-items sketch tracking m items is below this factor times n / m.
_FREQUENCY_ERROR_FACTOR = 4


def approx_distinct_counts(
    rows: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the non-null count and approximate distinct count for each named column group.

    Each column is sketched once, even if it is in several groups. Columns in a group must have
    the same type.
    """
    columns = sorted({column for group in column_groups.values() for column in group})

    def build_sketch(column: str) -> Column:
        # Hash first to support any type and to count empty strings, which the sketch would skip.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return struct(
            count(column).alias("n"),
            hll_sketch_agg(hashed, _REGISTER_BITS).alias("sketch"),
        )

    def estimate_distinct(name: str, group: Sequence[str]) -> Column:
        merged = reduce(hll_union, [col(column)["sketch"] for column in group])
        return struct(
            lit(name).alias("field"),
            sum(col(column)["n"] for column in group).alias("n_values"),
            hll_sketch_estimate(merged).alias("approx_distinct"),
        )

    sketches = rows.coalesce(MAX_SKETCHING_TASKS).agg(
        *[build_sketch(c).alias(c) for c in columns]
    )
    return sketches.select(
        inline(array(*[estimate_distinct(*group) for group in column_groups.items()]))
    )


def approx_quantiles(
    value_col: str, quantiles: Sequence[float], rank_error: float = 0.0005
) -> Column:
    """Aggregate to observed values whose ranks are within ``rank_error`` of the given quantiles."""
    quantile_array = nested_literal(list(quantiles), "array<double>")
    return percentile_approx(value_col, quantile_array, math.ceil(1 / rank_error))


def approx_percentiles(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each field's finite values."""
    percentiles = approx_quantiles(
        "value", [percent / 100 for percent in range(1, 100)]
    )
    return (
        unpivot_fields(rows.coalesce(MAX_SKETCHING_TASKS), fields, "double")
        .filter(is_finite(col("value")))
        .groupBy("field")
        .agg(count("*").alias("n_values"), percentiles.alias("values"))
        .select("field", "n_values", posexplode("values").alias("position", "value"))
        .selectExpr("field", "position + 1 AS percentile", "n_values", "value")
    )


def approx_frequent_values(
    rows: DataFrame, fields: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Find values that make up at least ``min_share`` of the non-null values across ``fields``.

    There are no false negatives, no value below ``min_share - tolerance`` is returned, and the
    error in ``approx_count`` is at most ``tolerance / 2`` of ``n_total``.
    """
    max_error = tolerance / 2
    share_threshold = min_share - max_error
    max_results = math.ceil(1 / (share_threshold - max_error))
    max_tracked = max(math.ceil(_FREQUENCY_ERROR_FACTOR / max_error), max_results)
    values = rows.coalesce(MAX_SKETCHING_TASKS).select(
        explode(array(*fields)).alias("value")
    )
    return (
        values.filter(col("value").isNotNull())
        .selectExpr(
            "count(*) AS n_total",
            f"approx_top_k(value, {max_results}, {max_tracked}) AS top",
        )
        .select(inline("top").alias("value", "approx_count"), "n_total")
        .filter(col("approx_count") >= share_threshold * col("n_total"))
    )
