"""Feature preparation and overheating models for building system temperature readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from scorekit.functions.fields import feature_text
from scorekit.functions.labels import label_exceeds
from scorekit.models.per_group import fit_and_score_groups
from scorekit.models.text import (
    MAX_ITERATIONS,
    PENALTY,
    TextClassifier,
    count_examples,
    fit_text_classifier,
)
from scorekit.models.validation import cross_validate
from scorekit.operators.datasets import filter_not_null, with_fold
from scorekit.operators.hashing import with_token_buckets

TEMPERATURE_COLUMNS = ("target_temp", "actual_temp")
SYSTEM_COLUMNS = ("system_id", "system_age")


def excess() -> Column:
    """Return actual minus target temperature, as a long to avoid overflow on invalid readings."""
    return col("actual_temp").cast("bigint") - col("target_temp")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, dropping those with null temperature or system columns."""
    required_columns = [*TEMPERATURE_COLUMNS, *SYSTEM_COLUMNS]
    return (
        filter_not_null(readings, required_columns)
        .select("reading_id", "building_id", *required_columns)
        .distinct()
    )


def with_training_columns(readings: DataFrame) -> DataFrame:
    """Add ``system_info``, ``label`` and ``label_as_text``, which compares temperatures as text."""
    actual = col("actual_temp")
    target = col("target_temp")
    return readings.withColumns(
        {
            "system_info": feature_text(*SYSTEM_COLUMNS),
            "label": label_exceeds(actual, target),
            "label_as_text": label_exceeds(actual, target, compare="text"),
        }
    )


def fit_overheating_model(
    readings: DataFrame, penalty: float = PENALTY, max_iterations: int = MAX_ITERATIONS
) -> TextClassifier:
    """Fit a classifier that predicts overheating from ``system_info`` (system ID and age)."""
    examples = count_examples(with_training_columns(readings), ["system_info"])
    return fit_text_classifier(examples, "system_info", penalty, max_iterations)


def compute_overheating_rates(readings: DataFrame) -> DataFrame:
    """Compute the overheating rate and mean excess temperature by system make and age."""
    is_overheating = excess() > 0
    return readings.groupBy(*SYSTEM_COLUMNS).agg(
        count("*").alias("n_readings"),
        count_if(is_overheating).alias("n_hot"),
        count_distinct("building_id").alias("n_buildings"),
        (count_if(is_overheating) / count("*")).alias("hot_share"),
        avg(when(is_overheating, excess())).alias("mean_excess"),
    )


def score_with_building_models(readings: DataFrame) -> DataFrame:
    """Fit one model per building and predict the overheating probability of each of its systems."""
    counts = (
        filter_not_null(readings, ["building_id"])
        .groupBy("building_id", *SYSTEM_COLUMNS)
        .agg(count("*").alias("n_rows"), count_if(excess() > 0).alias("n_positive"))
    )
    scored_df = fit_and_score_groups(counts, "building_id", SYSTEM_COLUMNS)
    return scored_df.withColumnsRenamed({"n_rows": "n_readings", "n_positive": "n_hot"})


def cross_validate_by_building(readings: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate the overheating model with folds grouped by building.

    ``brier`` is the mean squared error of the predicted probabilities. ``baseline_brier`` is the
    score from always predicting the fold's positive rate, which a useful model must beat.
    """
    readings_with_fold = with_training_columns(
        with_fold(readings, "building_id", n_folds)
    )
    examples = count_examples(readings_with_fold, ["fold", "system_info"])
    scored_df = cross_validate(with_token_buckets(examples, "system_info"), "fold")
    label, weight = col("label"), col("copies")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value.cast("double") * weight) / F.sum(weight)

    return scored_df.groupBy("fold").agg(
        F.sum(weight).alias("n_readings"),
        weighted_mean(label).alias("hot_share"),
        weighted_mean(label == col("prediction")).alias("accuracy"),
        weighted_mean((label - col("probability")) ** 2).alias("brier"),
        (weighted_mean(label) * (1 - weighted_mean(label))).alias("baseline_brier"),
    )
