"""Queries that profile the data before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorekit.domains import connections, elements, readings
from scorekit.operators import sketches
from scorekit.operators.correlation import pairwise_correlations
from scorekit.operators.datasets import held_out_rows, training_rows
from scorekit.operators.ordering import preview
from scorekit.operators.profiling import (
    find_best_splits,
    feature_drift,
    feature_summary,
)
from scorekit.sources.tables import read_table


def _read_training_rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return training_rows(read_table(spark, data_dir, table))


def preview_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 training and first 20 test elements in a deterministic order."""
    sort_cols = ("page_id", "element_id")
    display_cols = ("tag", "tag_code", "offset_x", "offset_y", "kind")
    df = read_table(spark, data_dir, "page_elements").select(
        "dataset", *sort_cols, *display_cols
    )
    preview_df = preview(training_rows(df), sort_cols).union(
        preview(held_out_rows(df), sort_cols)
    )
    return preview_df.select("dataset", "position", *sort_cols, *display_cols)


def element_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and filtered elements, and pages without exactly one title, per site."""
    return elements.audit_elements(read_table(spark, data_dir, "page_elements")).select(
        "site_id",
        "n_elements",
        "n_incomplete",
        "n_wrong_code",
        "n_negative_size",
        "n_hidden",
        "n_no_text",
        "n_pages",
        "n_pages_no_title",
        "n_pages_many_titles",
    )


def title_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training feature texts that are labelled both title and non-title."""
    return elements.find_label_conflicts(
        _read_training_rows(spark, data_dir, "page_elements")
    )


def connection_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric connection feature by class."""
    labelled = connections.with_label(
        _read_training_rows(spark, data_dir, "net_connections")
    )
    return feature_summary(labelled, connections.NUMERIC_FEATURES, by=["label"])


def overheating_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed overheating rate by system make and age."""
    deduplicated = readings.deduplicate_readings(
        read_table(spark, data_dir, "hvac_readings")
    )
    return readings.compute_overheating_rates(deduplicated)


def rank_connection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that best separates attacks for each numeric connection feature."""
    complete_df = connections.filter_complete_rows(
        _read_training_rows(spark, data_dir, "net_connections")
    )
    splits = find_best_splits(
        connections.with_label(complete_df), connections.NUMERIC_FEATURES
    )
    return splits.withColumnRenamed("n_left_positive", "n_left_attacks")


def connection_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric connection feature between the training and test sets."""
    return feature_drift(
        read_table(spark, data_dir, "net_connections"), connections.NUMERIC_FEATURES
    )


def connection_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric connection features to find redundant ones."""
    return pairwise_correlations(
        _read_training_rows(spark, data_dir, "net_connections"),
        connections.NUMERIC_FEATURES,
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each element feature and of the title tokens."""
    field_groups = {field: [field] for field in elements.FEATURES} | {
        "token": elements.TOKEN_FIELDS
    }
    return sketches.approx_distinct_counts(
        _read_training_rows(spark, data_dir, "page_elements"), field_groups
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every numeric connection feature, as edges for 100 bins."""
    train_df = _read_training_rows(spark, data_dir, "net_connections")
    return sketches.approx_percentiles(train_df, connections.NUMERIC_FEATURES)


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tokens make up at least 0.5% of the title model's input."""
    train_df = _read_training_rows(spark, data_dir, "page_elements")
    frequent_tokens = sketches.approx_frequent_values(
        train_df, elements.TOKEN_FIELDS, min_share=0.005, tolerance=0.001
    )
    return frequent_tokens.select(
        col("value").cast("string").alias("token"), "approx_count", "n_total"
    )
