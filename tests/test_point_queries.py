"""Tests that linear and clustering models are near-optimal and report correct metrics."""

import numpy as np
import pytest

from scorekit.plans import streams, training, workflows
from scorekit.plans.common_sql import VALID_SPARSE, is_valid_dense
from scorekit.plans.loading_sql import READ_LABELED_POINTS, READ_POINTS
from scorekit.plans.scoring_sql import CLUSTER_COST
from tests.optimum import (
    compute_min_objective,
    compute_min_two_means_cost,
    objective,
    compute_squared_distances,
)
from tests.support import run_duckdb_query, collect_sorted_tuples


def load_labelled_arrays(data_dir: str, query: str) -> tuple[np.ndarray, np.ndarray]:
    pdf = run_duckdb_query(data_dir, query).df()
    return np.stack(pdf.features), pdf.label.to_numpy()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_logistic_regression_metrics_match_fitted_weights(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x, y = load_labelled_arrays(data_dir, READ_LABELED_POINTS)
    (result,) = workflows.logistic_training_error(spark, data_dir).collect()
    n_errors = ((x @ result.weights > 0) != y).sum()
    assert result[:4] == (len(y), y.sum(), n_errors, n_errors / len(y))
    assert result.objective == pytest.approx(
        objective("logistic", x, y, result.weights, 0.01)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir", "awkward_dir"])
def test_logistic_regression_converges_to_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    x, y = load_labelled_arrays(data_dir, READ_LABELED_POINTS)
    (result,) = workflows.logistic_training_error(spark, data_dir).collect()
    assert result.objective <= 1.001 * compute_min_objective("logistic", x, y, 0.01)


def test_svm_margins_match_near_optimal_weights(spark, sample_dir):
    x, y = load_labelled_arrays(sample_dir, f"{READ_LABELED_POINTS} ORDER BY line_id")
    result = (
        workflows.predict_svm_training_labels(spark, sample_dir)
        .toPandas()
        .sort_values("line_id")
    )
    weights = np.linalg.lstsq(x, result.margin, rcond=None)[0]
    assert x @ weights == pytest.approx(result.margin.to_numpy())
    assert (result.label == y).all() and (
        result.prediction == (result.margin > 0)
    ).all()
    assert objective("svm", x, y, weights, 0.01) <= 1.01 * compute_min_objective(
        "svm", x, y, 0.01
    )


def test_linear_models_are_fitted_on_train_set_and_evaluated_on_test_set(
    spark, sample_dir
):
    valid_query = (
        f"SELECT * FROM labeled_points WHERE {is_valid_dense(16)} AND label IN (0, 1)"
    )
    x, y = load_labelled_arrays(sample_dir, f"{valid_query} AND dataset = 'training'")
    x_test, y_test = load_labelled_arrays(
        sample_dir, f"{valid_query} AND dataset = 'testing'"
    )
    result = training.tune_linear_models(spark, sample_dir).collect()
    param_grid = [
        (kind, penalty)
        for kind in ("logistic", "svm")
        for penalty in (0.001, 0.01, 0.1)
    ]
    assert sorted(row[:2] for row in result) == param_grid
    for row in result:
        assert (row.n_training, row.n_testing) == (len(y), len(y_test))
        assert row.objective == pytest.approx(
            objective(row.kind, x, y, row.weights, row.penalty)
        )
        assert row.objective <= 1.01 * compute_min_objective(
            row.kind, x, y, row.penalty
        )
        assert row.testing_error == pytest.approx(
            ((x_test @ row.weights > 0) != y_test).mean()
        )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir", "awkward_dir"])
def test_sparse_logistic_regression_converges_to_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""
        SELECT label, indices, entries FROM sparse_points
        WHERE dataset = 'training' AND vector_size = 10000 AND label IN (0, 1) AND {VALID_SPARSE}
    """
    y, indices, entries = zip(*run_duckdb_query(data_dir, query).fetchall())
    row_ids = np.repeat(
        np.arange(len(y)), [len(feature_indices) for feature_indices in indices]
    )
    y, indices, entries = (
        np.array(y),
        np.concatenate(indices).astype(int),
        np.concatenate(entries),
    )
    result = (
        training.fit_sparse_logistic(spark, data_dir).toPandas().sort_values("position")
    )
    assert result.position.tolist() == list(range(10_000))
    assert (result.n_rows == np.bincount(indices[entries != 0], minlength=10_000)).all()
    assert (result.weight[result.n_rows == 0] == 0).all()

    weights = result.weight.to_numpy()
    margin = np.bincount(row_ids, entries * weights[indices], len(y))
    actual_objective = (
        np.logaddexp(0, (1 - 2 * y) * margin).mean() + 0.01 * weights @ weights / 2
    )
    residual = 1 / (1 + np.exp(-margin)) - y
    gradient = (
        np.bincount(indices, entries * residual[row_ids], 10_000) / len(y)
        + 0.01 * weights
    )
    # The objective is strongly convex, so its gradient norm bounds the optimality gap.
    assert gradient @ gradient / (2 * 0.01) <= 0.005 * actual_objective


def test_kmeans_with_two_clusters_minimizes_cost(spark, sample_dir):
    points = np.stack(run_duckdb_query(sample_dir, READ_POINTS).df().features)
    result = sorted(workflows.kmeans_clustering(spark, sample_dir).collect())
    assert [row.cluster for row in result] == [0, 1] and result[0].centre < result[
        1
    ].centre
    sq_distances = compute_squared_distances(points, [row.centre for row in result])
    for row in result:
        cluster_sq_distances = sq_distances.min(axis=1)[
            sq_distances.argmin(axis=1) == row.cluster
        ]
        assert row[2:] == pytest.approx(
            (
                len(cluster_sq_distances),
                np.sqrt(cluster_sq_distances).sum(),
                cluster_sq_distances.sum(),
            )
        )
    assert sq_distances.min(axis=1).sum() <= 1.01 * compute_min_two_means_cost(points)


def test_kmeans_cost_decreases_with_more_clusters(spark, sample_dir):
    query = f"SELECT features FROM plain_points WHERE {is_valid_dense(6)}"
    points = np.stack(run_duckdb_query(sample_dir, query).df().features)
    result = sorted(training.choose_cluster_count(spark, sample_dir).collect())
    assert [(row.k, len(row.centres)) for row in result] == [
        (k, k) for k in range(2, 9)
    ]
    for row in result:
        sq_distances = compute_squared_distances(points, row.centres).min(axis=1)
        assert row.n_points == len(points) and row.centres == sorted(row.centres)
        assert row[3:] == pytest.approx(
            (np.sqrt(sq_distances).sum(), sq_distances.sum())
        )
    assert (
        result[0].sum_squared_distance
        <= np.square(points - points.mean(axis=0)).sum() / 3
    )
    assert result[-1].sum_squared_distance <= 0.9 * result[0].sum_squared_distance


def test_streaming_kmeans_assigns_every_valid_point(spark, awkward_dir):
    expected = sorted(
        row[:3] for row in run_duckdb_query(awkward_dir, CLUSTER_COST).fetchall()
    )
    centres_df = streams.stream_kmeans(spark, awkward_dir)
    assert (
        collect_sorted_tuples(centres_df, "model_id", "cluster", "n_points") == expected
    )
