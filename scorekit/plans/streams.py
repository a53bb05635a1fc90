"""Streaming jobs that each run until all available data in the source table is processed.

Pass the ``folder`` of a previous run to resume from it and process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from scorekit.domains.points import filter_valid_dense
from scorekit.domains.title_models import fit_token_model
from scorekit.models.storage import (
    model_exists,
    save_model,
    saved_cluster_models,
    saved_trees,
)
from scorekit.operators.datasets import held_out_rows, training_rows
from scorekit.runtime import make_scratch_path
from scorekit.sources.schemas import POINT_SIZE
from scorekit.sources.tables import read_table, stream_table
from scorekit.streaming import elements, learning, monitors


def stream_element_ingest(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Ingest element lines into typed and quarantine tables and return their counts per page."""
    folder = folder or make_scratch_path(spark, "element_ingest")
    elements.start_ingest(
        stream_table(spark, data_dir, "element_lines"), folder
    ).awaitTermination()
    return elements.read_ingest_counts(spark, folder)


def stream_title_scoring(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Fit and save the title model if none exists, then score incoming test elements."""
    folder = folder or make_scratch_path(spark, "title_scoring")
    model_path = f"{folder}/model"
    if not model_exists(spark, model_path):
        train_df = training_rows(read_table(spark, data_dir, "page_elements"))
        save_model(spark, fit_token_model(train_df), model_path, overwrite=True)
    test_stream = held_out_rows(stream_table(spark, data_dir, "page_elements"))
    elements.start_title_scoring(test_stream, model_path, folder).awaitTermination()
    return elements.read_title_scores(spark, folder)


def stream_intrusion_alerts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Classify incoming connections with the saved trees and count alerts by sensor and hour."""
    folder = folder or make_scratch_path(spark, "intrusion_alerts")
    trees = saved_trees(read_table(spark, data_dir, "saved_models"))
    connections_stream = stream_table(spark, data_dir, "net_connections")
    monitors.start_intrusion_alerts(
        connections_stream, trees, folder
    ).awaitTermination()
    return monitors.read_intrusion_alerts(spark, folder)


def stream_attack_bursts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Sessionize incoming attacks into bursts per sensor, separated by inactivity gaps."""
    folder = folder or make_scratch_path(spark, "attack_bursts")
    connections_stream = stream_table(spark, data_dir, "net_connections")
    monitors.start_attack_bursts(connections_stream, folder).awaitTermination()
    return monitors.read_attack_bursts(spark, folder)


def stream_overheating_daily(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain daily overheating counts per building, handling duplicate and late readings."""
    folder = folder or make_scratch_path(spark, "overheating_daily")
    readings_stream = stream_table(spark, data_dir, "hvac_readings")
    monitors.start_overheating_daily(readings_stream, folder).awaitTermination()
    return monitors.read_overheating_daily(spark, folder)


def stream_model_accuracy(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Track each model's daily accuracy by joining incoming scores to ground-truth labels."""
    folder = folder or make_scratch_path(spark, "model_accuracy")
    scores_stream = stream_table(spark, data_dir, "score_log")
    labelled_df = read_table(spark, data_dir, "page_elements")
    monitors.start_model_accuracy(scores_stream, labelled_df, folder).awaitTermination()
    return monitors.read_model_accuracy(spark, folder)


def stream_naive_bayes(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Incrementally train a naive Bayes title model on incoming labelled elements."""
    folder = folder or make_scratch_path(spark, "title_bayes")
    train_stream = training_rows(stream_table(spark, data_dir, "page_elements"))
    learning.start_title_bayes(train_stream, folder).awaitTermination()
    return learning.read_title_bayes(spark, folder)


def stream_kmeans(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Run streaming k-means from the saved centres, decaying the weight of older points."""
    folder = folder or make_scratch_path(spark, "moving_centres")
    models = saved_cluster_models(read_table(spark, data_dir, "saved_models"))
    points_stream = filter_valid_dense(
        stream_table(spark, data_dir, "plain_points"), POINT_SIZE
    )
    learning.start_kmeans(points_stream, models, folder).awaitTermination()
    return learning.read_centres(spark, folder)
