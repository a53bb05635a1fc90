"""Deduplication, filtering and labelling of model predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from scorekit.functions.labels import predict_from_probability


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a 0/1 ``prediction`` derived from ``probability``."""
    return scored.withColumn("prediction", predict_from_probability(col("probability")))


def filter_successful_scores(score_log: DataFrame) -> DataFrame:
    """Drop logged failures, whose probability is null or outside [0, 1]."""
    return score_log.filter(col("probability").between(0, 1))


def get_latest_scores(score_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest successful score per key, breaking ties by highest probability.

    Using an aggregate reduces each key's rows before the shuffle, even for skewed keys.
    """
    latest = F.max(struct("scored_at", "probability")).alias("newest")
    return (
        filter_successful_scores(score_log)
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.*")
    )


def mark_correct(scored: DataFrame) -> DataFrame:
    """Add ``correct``: whether ``prediction`` equals ``label``, or null if either is null."""
    return scored.withColumn("correct", col("prediction") == col("label"))


def join_labels(predictions: DataFrame, labels: DataFrame, join_key: str) -> DataFrame:
    """Left-join stored predictions to their labels and add the ``correct`` flag."""
    return mark_correct(predictions.join(labels, join_key, "left"))


def filter_predicted(scored: DataFrame, positive: bool = True) -> DataFrame:
    """Keep positive predictions, or negative ones if ``positive`` is false."""
    return scored.filter((col("prediction") > 0) == positive)


def filter_correct(scored: DataFrame, correct: bool = True) -> DataFrame:
    """Keep correct predictions, or incorrect ones if ``correct`` is false; drop unlabelled rows."""
    return scored.filter((col("prediction") == col("label")) == correct)
