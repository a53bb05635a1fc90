"""Exact statistics for profiling numeric features before fitting a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    min_by,
    stddev_samp,
    when,
)

from scorekit.functions.labels import label_equals
from scorekit.functions.metrics import gini
from scorekit.functions.vectors import is_finite
from scorekit.operators.datasets import TESTING, unpivot_fields
from scorekit.operators.ordering import with_running_totals

# Metric values within this tolerance differ only by floating-point error and count as ties.
TIE_TOLERANCE = 1e-12


def feature_summary(
    rows: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Summarise the finite values of each field; null, NaN and infinity count as missing."""
    finite_value = when(is_finite(col("value")), col("value"))
    return (
        unpivot_fields(rows, fields, "double", keep=by)
        .withColumn("value", finite_value)
        .groupBy(*by, "field")
        .agg(
            count("value").alias("n_values"),
            (count("*") - count("value")).alias("n_missing"),
            count_if(col("value") == 0).alias("n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
        )
    )


def _counts_by_threshold(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows and positives at or below each finite value of a field, plus per-field totals."""
    value_counts = (
        unpivot_fields(rows, fields, "double", keep=["label"])
        .filter(is_finite(col("value")))
        .groupBy("field", col("value").alias("threshold"))
        .agg(count("*").alias("n"), count_if(col("label") == 1).alias("positives"))
    )
    cumulative_counts = with_running_totals(
        value_counts,
        ["field"],
        "threshold",
        {"n": "n_below", "positives": "positives_below"},
    )
    # One row per name in ``fields``, so it is safe to broadcast.
    totals = cumulative_counts.groupBy("field").agg(
        F.sum("n").alias("n_all"), F.sum("positives").alias("n_all_positive")
    )
    return cumulative_counts.join(broadcast(totals), "field").selectExpr(
        "field",
        "threshold",
        "n_below + n AS n_left",
        "positives_below + positives AS n_left_positive",
        "n_all",
        "n_all_positive",
    )


def _best_per_field(thresholds: DataFrame, metric_col: str) -> DataFrame:
    """Keep each field's row with the highest ``metric_col``, breaking ties by lowest threshold."""
    max_per_field = thresholds.groupBy("field").agg(F.max(metric_col).alias("_top"))
    return (
        thresholds.join(broadcast(max_per_field), "field")
        .filter(col(metric_col) >= col("_top") - TIE_TOLERANCE)
        .groupBy("field")
        .agg(
            *[min_by(name, "threshold").alias(name) for name in thresholds.columns[1:]]
        )
    )


def find_best_splits(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find each field's threshold with the highest Gini gain for a 0/1 ``label``.

    Every distinct value is evaluated, with rows at or below it going left. Constant fields are
    omitted.
    """
    n = col("n_all")
    positives = col("n_all_positive")
    n_left = col("n_left")
    positives_left = col("n_left_positive")
    weighted_gini_left = n_left * gini(positives_left, n_left)
    weighted_gini_right = (n - n_left) * gini(positives - positives_left, n - n_left)
    gain = gini(positives, n) - (weighted_gini_left + weighted_gini_right) / n
    splits = _counts_by_threshold(rows, fields).filter(n_left < n)
    gains = splits.select(
        "field", "threshold", gain.alias("gain"), n_left, positives_left
    )
    return _best_per_field(gains, "gain")


def feature_drift(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute each field's exact Kolmogorov-Smirnov ``distance`` between training and test sets.

    This is the largest difference between their empirical CDFs, reached at ``threshold``. A field
    is omitted unless it has finite values in both datasets.
    """
    labelled = rows.withColumn("label", label_equals(col("dataset"), TESTING))
    distances = _counts_by_threshold(labelled, fields).selectExpr(
        "field",
        "n_all - n_all_positive AS n_training",
        "n_all_positive AS n_testing",
        "threshold",
        "try_divide(n_left - n_left_positive, n_training) AS training_share",
        "try_divide(n_left_positive, n_testing) AS testing_share",
        "abs(training_share - testing_share) AS distance",
    )
    return _best_per_field(distances, "distance")
