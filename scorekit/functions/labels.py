"""Expressions that derive binary labels from raw columns and binary predictions from scores."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, when

DECISION_THRESHOLD = 0.5


def indicator(condition: Column) -> Column:
    """Return 1.0 where ``condition`` is true and 0.0 where it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def label_equals(value: Column, positive_class: str) -> Column:
    """Return 1.0 where ``value`` equals ``positive_class`` and 0.0 otherwise, including null."""
    return indicator(value == positive_class)


def label_not_equals(
    value: Column, negative_class: str, missing: float | None = 1.0
) -> Column:
    """Return 0.0 for ``negative_class``, 1.0 for any other value, and ``missing`` for null."""
    return (
        when(value.isNull(), missing).when(value == negative_class, 0.0).otherwise(1.0)
    )


def label_exceeds(
    actual: Column, target: Column, compare: Literal["numeric", "text"] = "numeric"
) -> Column:
    """Return 1.0 where ``actual`` is strictly greater than ``target`` and 0.0 otherwise.

    ``compare="text"`` compares the values lexicographically, so 9 exceeds 70. This reproduces
    labels that were derived from unparsed fields.
    """
    if compare == "numeric":
        return indicator(actual > target)
    if compare == "text":
        return indicator(actual.cast("string") > target.cast("string"))
    raise ValueError(f"compare must be 'numeric' or 'text', not {compare!r}")


def predict_from_probability(probability: Column) -> Column:
    """Return 1.0 above the decision threshold, 0.0 at or below it, and null for null input."""
    return (probability > DECISION_THRESHOLD).cast("double")


def predict_from_margin(margin: Column) -> Column:
    """Return 1.0 for a positive margin and 0.0 on or below the decision boundary."""
    return (margin > 0).cast("double")


def label_with_metadata(column: str, n_classes: int = 2) -> Column:
    """Return ``label`` with metadata so Spark ML does not infer the class count from the data."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    return col(column).cast("double").alias("label", metadata=metadata)
