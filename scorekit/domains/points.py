"""Validation and model selection for dense and sparse feature vectors."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, col, explode, expr, lit, when

from scorekit.functions.literals import nested_literal
from scorekit.functions.vectors import (
    densify,
    is_dense_vector,
    nonzero_pairs,
    sparse_ml_vector,
    sparse_vector_error,
)
from scorekit.models.kmeans import fit_best_clusterings
from scorekit.models.linear import (
    LOGISTIC,
    SVM,
    fit_linear_models,
    fit_logistic,
    compute_linear_losses,
    score_linear,
)
from scorekit.operators.datasets import TESTING, TRAINING, training_rows
from scorekit.sources.tables import create_dataframe


def filter_valid_dense(points: DataFrame, size: int) -> DataFrame:
    """Keep the points whose ``features`` are exactly ``size`` finite numbers."""
    return points.filter(is_dense_vector(col("features"), size))


def filter_binary_labels(points: DataFrame) -> DataFrame:
    """Keep the points labelled 0 or 1."""
    return points.filter((col("label") == 0) | (col("label") == 1))


def _sparse_error_reason() -> Column:
    return sparse_vector_error(col("vector_size"), col("indices"), col("entries"))


def filter_valid_sparse(points: DataFrame, size: int | None = None) -> DataFrame:
    """Keep well-formed sparse vectors, optionally restricted to the given ``size``."""
    filtered_df = points if size is None else points.filter(col("vector_size") == size)
    return filtered_df.filter(_sparse_error_reason().isNull())


def filter_invalid_sparse(points: DataFrame) -> DataFrame:
    """Return malformed sparse vectors with their validation error in ``reason``."""
    return points.withColumn("reason", _sparse_error_reason()).filter(
        col("reason").isNotNull()
    )


def term_counts(points: DataFrame, size: int) -> DataFrame:
    """Keep valid, non-negative sparse vectors of the given ``size`` for use as term counts."""
    return filter_valid_sparse(points, size).filter(
        coalesce(array_min("entries") >= 0, lit(True))
    )


def canonicalize_sparse(points: DataFrame) -> DataFrame:
    """Sort the entries of valid sparse vectors by ascending index and drop explicit zeros."""
    paired_df = points.withColumn(
        "_pairs", nonzero_pairs(col("indices"), col("entries"))
    )
    sparse_columns = {"indices": col("_pairs.index"), "entries": col("_pairs.entry")}
    return paired_df.withColumns(sparse_columns).drop("_pairs")


def union_as_dense(dense_df: DataFrame, sparse_df: DataFrame, size: int) -> DataFrame:
    """Union valid dense and sparse points of the given ``size``, converting sparse to dense."""
    densified_df = filter_valid_sparse(sparse_df, size).withColumn(
        "features", densify(col("indices"), col("entries"), size)
    )
    columns = ("point_id", "dataset", "label", "features")
    return (
        filter_valid_dense(dense_df, size)
        .select(lit("dense").alias("storage"), *columns)
        .union(densified_df.select(lit("sparse"), *columns))
    )


def fit_sparse_logistic_weights(points: DataFrame, size: int) -> DataFrame:
    """Fit logistic regression to sparse points; return each feature's weight and nonzero count."""
    examples = canonicalize_sparse(
        filter_binary_labels(filter_valid_sparse(points, size))
    )
    features = sparse_ml_vector(size, col("indices"), col("entries"))
    model = fit_logistic(examples.withColumn("features", features), size)
    nonzero_indices = examples.select(
        explode("indices").alias("position"), lit(1).alias("used")
    )
    all_indices = points.sparkSession.range(size).selectExpr("int(id)", "0")
    weight = nested_literal(model.weights, "array<double>")[col("position")]
    return (
        nonzero_indices.union(all_indices)
        .groupBy("position")
        .agg(F.sum("used").alias("n_rows"))
        .withColumn("weight", when(col("n_rows") > 0, weight).otherwise(0.0))
    )


def tune_linear_models(
    points: DataFrame, size: int, penalties: Sequence[float] = (0.001, 0.01, 0.1)
) -> DataFrame:
    """Fit logistic and SVM models on the training set at each penalty; evaluate all in one scan."""
    examples = filter_binary_labels(filter_valid_dense(points, size))
    param_grid = list(product((LOGISTIC, SVM), penalties))
    models = dict(
        enumerate(fit_linear_models(training_rows(examples), size, param_grid))
    )
    model_params = create_dataframe(
        points.sparkSession,
        [
            (i, *param_grid[i], model.weights, model.squared_norm)
            for i, model in models.items()
        ],
        "model_id bigint, kind string, penalty double, weights array<double>, squared_norm double",
    )

    def get_metric(dataset: str, metric: str) -> Column:
        return F.max(when(col("dataset") == dataset, col(metric)))

    metrics = (
        compute_linear_losses(score_linear(examples, models, size), ["dataset"])
        .groupBy("model_id")
        .agg(
            get_metric(TRAINING, "n_points").alias("n_training"),
            get_metric(TESTING, "n_points").alias("n_testing"),
            get_metric(TRAINING, "mean_loss").alias("training_loss"),
            get_metric(TESTING, "error_rate").alias("testing_error"),
        )
    )
    objective = expr("training_loss + penalty * squared_norm / 2").alias("objective")
    return (
        model_params.join(metrics, "model_id", "left")
        .fillna({"n_training": 0, "n_testing": 0})
        .select(
            "kind",
            "penalty",
            "n_training",
            "n_testing",
            "weights",
            objective,
            "testing_error",
        )
    )


def compute_kmeans_costs(
    points: DataFrame, cluster_counts: Sequence[int], n_starts: int = 3
) -> DataFrame:
    """Fit k-means for each cluster count using shared scans, and return each model's cost."""
    clusterings = fit_best_clusterings(
        points, cluster_counts, n_starts, spread_starts=True
    )
    rows = {k: (k, 0, [], 0.0, 0.0) for k in cluster_counts}
    for k, clustering in clusterings.items():
        distances = clustering.sum_distance.sum(), clustering.sum_squared_distance.sum()
        rows[k] = (
            k,
            clustering.n_points.sum(),
            sorted(clustering.model.centres),
            *distances,
        )
    return create_dataframe(
        points.sparkSession,
        rows.values(),
        "k int, n_points bigint, centres array<array<double>>, "
        "sum_distance double, sum_squared_distance double",
    )
