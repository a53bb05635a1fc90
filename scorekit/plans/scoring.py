"""Queries that apply the models in the ``saved_models`` table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, size

from scorekit.domains import connections
from scorekit.domains.points import (
    filter_valid_dense,
    filter_valid_sparse,
    filter_binary_labels,
)
from scorekit.models import clusters, linear, tree_analysis, trees
from scorekit.models.storage import (
    apply_saved_models,
    filter_linear_models,
    saved_cluster_models,
    saved_linear_models,
    saved_trees,
)
from scorekit.operators.datasets import held_out_rows, training_rows
from scorekit.operators.metrics import prediction_counts
from scorekit.operators.ordering import top_n_per_group
from scorekit.operators.sketches import MAX_SKETCHING_TASKS, approx_quantiles
from scorekit.runtime import SizeLimitError
from scorekit.sources.schemas import LABELED_POINT_SIZE, POINT_SIZE
from scorekit.sources.tables import read_table

OUTLIERS_PER_CLUSTER = 10
RADIUS_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def _score_saved_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    points = filter_valid_dense(
        read_table(spark, data_dir, "labeled_points"), LABELED_POINT_SIZE
    )
    saved_models = read_table(spark, data_dir, "saved_models")
    score = partial(linear.score_linear, points, size=LABELED_POINT_SIZE)
    compatible_models = saved_models.filter(size("weights") == LABELED_POINT_SIZE)
    return apply_saved_models(compatible_models, saved_linear_models, score)


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score dense points with the saved logistic regression and SVM models."""
    scored = _score_saved_linear_models(spark, data_dir)
    return scored.select(
        "model_id", "point_id", "label", "margin", "probability", "prediction"
    )


def score_sparse_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sparse points with the saved linear models of matching dimension."""
    points = filter_valid_sparse(read_table(spark, data_dir, "sparse_points"))
    saved_models = read_table(spark, data_dir, "saved_models")
    try:
        scored = linear.score_sparse_linear(points, saved_linear_models(saved_models))
    except SizeLimitError:
        scored = linear.score_sparse_by_join(points, filter_linear_models(saved_models))
    return scored.select("model_id", "point_id", "margin", "probability", "prediction")


def linear_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved linear model's error rate, loss and objective per dataset."""
    scored = filter_binary_labels(_score_saved_linear_models(spark, data_dir))
    return linear.compute_linear_losses(scored, by=["dataset"]).drop("n_positive")


def _apply_saved_trees(
    spark: SparkSession, data_dir: str, apply: Callable
) -> DataFrame:
    return apply_saved_models(
        read_table(spark, data_dir, "saved_models"), saved_trees, apply
    )


def _score_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    connections_df = read_table(spark, data_dir, "net_connections")
    return _apply_saved_trees(
        spark, data_dir, partial(trees.score_trees, connections_df)
    )


def score_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every connection with each saved decision tree."""
    scored = _score_saved_trees(spark, data_dir)
    return scored.select("model_id", "connection_id", "leaf_id", "prediction")


def attack_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved tree's detection rate per attack type and its false positive rate."""
    scored_with_outcome = connections.filter_known_outcomes(
        _score_saved_trees(spark, data_dir)
    )
    return prediction_counts(scored_with_outcome, ["model_id", "outcome"]).selectExpr(
        "model_id",
        "outcome",
        "n_total AS n_connections",
        "n_positive AS n_flagged",
        "n_positive / n_total AS flagged_share",
    )


def _load_labelled_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    connections_with_outcome = connections.filter_known_outcomes(
        read_table(spark, data_dir, "net_connections")
    )
    return connections.with_label(connections_with_outcome)


def _describe_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    describe = partial(
        trees.describe_trees, labelled=_load_labelled_connections(spark, data_dir)
    )
    return _apply_saved_trees(spark, data_dir, describe)


def tree_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled connections and attacks that reach each node of the saved trees."""
    return _describe_saved_trees(spark, data_dir).selectExpr(
        "model_id",
        "node_id",
        "depth",
        "is_leaf",
        "n_rows",
        "n_positive AS n_attacks",
        "gini",
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the saved trees on the current connection data."""
    return trees.feature_importance(_describe_saved_trees(spark, data_dir))


def prune_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal pruning of each saved tree at every tree size."""
    prune = partial(
        tree_analysis.best_prunings,
        labelled=_load_labelled_connections(spark, data_dir),
    )
    return _apply_saved_trees(spark, data_dir, prune)


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each test-set connection flagged by a saved tree."""
    explain = partial(
        tree_analysis.explain_positives,
        labelled=training_rows(_load_labelled_connections(spark, data_dir)),
        rows=held_out_rows(read_table(spark, data_dir, "net_connections")),
    )
    return _apply_saved_trees(spark, data_dir, explain).select(
        "model_id", "connection_id", "field", "contribution", "base_rate", "leaf_rate"
    )


def _apply_saved_cluster_models(
    spark: SparkSession, data_dir: str, apply: Callable
) -> DataFrame:
    points = filter_valid_dense(read_table(spark, data_dir, "plain_points"), POINT_SIZE)
    saved_models = read_table(spark, data_dir, "saved_models")
    return apply_saved_models(
        saved_models, saved_cluster_models, partial(apply, points)
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every point to its nearest centroid for each saved clustering model."""
    assignments = _apply_saved_cluster_models(spark, data_dir, clusters.assign_clusters)
    return assignments.select("model_id", "point_id", "cluster", "centre", "distance")


def cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, total distance and total squared distance of every saved cluster."""

    def compute_costs(
        points: DataFrame, models: dict[int, clusters.ClusterModel]
    ) -> DataFrame:
        return clusters.describe_clusters(
            spark, clusters.evaluate_clusters(points, models)
        )

    return _apply_saved_cluster_models(spark, data_dir, compute_costs).drop("centre")


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten points farthest from the centroid in every saved cluster."""
    sort_cols = [desc("distance"), "point_id"]
    assignments = assign_clusters(spark, data_dir)
    outliers = top_n_per_group(
        assignments, ["model_id", "cluster"], sort_cols, OUTLIERS_PER_CLUSTER
    )
    return outliers.select("model_id", "cluster", "rank", "point_id", "distance")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved clustering model's silhouette score over all points."""
    return _apply_saved_cluster_models(spark, data_dir, clusters.silhouette)


def approx_cluster_radii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 centroid distances per saved cluster, for outlier detection."""
    radii = approx_quantiles("distance", list(RADIUS_QUANTILES.values()))
    return (
        assign_clusters(spark, data_dir)
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy("model_id", "cluster")
        .agg(
            count("*").alias("n_points"),
            *[radii[index].alias(name) for index, name in enumerate(RADIUS_QUANTILES)],
        )
    )
