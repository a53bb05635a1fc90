"""Test metrics against hand-computed values and brute-force reference implementations."""

import math
from itertools import product

import numpy as np
import pytest
from pytest import approx

from scorekit.domains.title_scores import bootstrap_f1_intervals
from scorekit.models import isotonic
from scorekit.models.clusters import ClusterModel, silhouette
from scorekit.models.tree_analysis import best_prunings, explain_positives
from scorekit.models.trees import Node, TreeModel, describe_trees, feature_importance
from scorekit.operators import curves
from scorekit.operators.correlation import pairwise_correlations
from scorekit.operators.profiling import feature_drift
from scorekit.sources.tables import create_dataframe
from tests.support import settings, collect_sorted_tuples

SCORES = [
    ("m", p, y) for p, y in [(0.9, 1), (0.8, 0), (0.6, 1), (0.6, 0), (0.3, 1), (0.1, 0)]
]
SCORES_SCHEMA = "model string, probability double, label double"
TREE = TreeModel(
    [
        Node(0, "a", 0.5, left_id=1, right_id=2),
        Node(1, leaf_class=0.0),
        Node(2, "b", 0.5, left_id=3, right_id=4),
        Node(3, leaf_class=0.0),
        Node(4, leaf_class=1.0),
    ]
)
SMALL_BATCHES_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def corners(spark):
    rows = [(a, b, a * b) for a, b in product((0, 1), repeat=2)]
    return create_dataframe(spark, rows, "a double, b double, label double")


def test_roc_auc_and_average_precision(spark):
    # The positives outrank 3, 1.5 and 1 negatives; precision at their scores is 1, 2/4 and 3/5.
    result_df = curves.ranking_metrics(
        create_dataframe(spark, SCORES, SCORES_SCHEMA), ["model"]
    )
    assert collect_sorted_tuples(result_df) == [
        ("m", 3, 3, approx(5.5 / 9), approx(0.7))
    ]


def test_best_threshold_maximizes_f1(spark):
    # In descending threshold order, F1 is 2/4, 2/5, 4/7, 6/8 and 6/9.
    result_df = curves.best_thresholds(
        create_dataframe(spark, SCORES, SCORES_SCHEMA), ["model"]
    )
    assert collect_sorted_tuples(result_df) == [("m", 0.3, 3, 2, 0, 0.6, 1, 0.75)]


def test_score_drift(spark):
    # With add-one smoothing, the bin proportions shift from (3/4, 1/4) to (1/4, 3/4).
    rows = [("m", 1, 0.1), ("m", 1, 0.2), ("m", 2, 0.7), ("m", 2, 1.0)]
    scores_df = create_dataframe(
        spark, rows, "model string, week int, probability double"
    )
    result_df = curves.score_drift(scores_df, ["model"], "week", bins=2)
    assert collect_sorted_tuples(result_df, "week", "drift") == [
        (1, 0),
        (2, approx(math.log(3))),
    ]


def test_silhouette(spark):
    # Squared distances are 4 within the two-point cluster, and 100 and 64 to the singleton,
    # whose silhouette is 0.
    points_df = create_dataframe(
        spark, [([0],), ([2],), ([10],)], "features array<double>"
    )
    result_df = silhouette(points_df, {1: ClusterModel([[0], [9]])})
    assert collect_sorted_tuples(result_df) == [
        (1, 3, 2, approx((96 / 100 + 60 / 64) / 3))
    ]


def test_feature_drift(spark):
    # Three of the four training values are below the minimum test value.
    rows = [("training", x) for x in (1, 2, 3, 5)] + [("testing", x) for x in (4, 6)]
    (actual,) = collect_sorted_tuples(
        feature_drift(create_dataframe(spark, rows, "dataset string, x double"), ["x"])
    )
    assert actual == ("x", 4, 2, 3, 0.75, 0, 0.75)


def test_feature_importance(corners):
    # Count-weighted Gini impurity is 4 * 3/8 at the root, 2 * 1/2 at node 2, and 0 at the leaves.
    result_df = feature_importance(describe_trees({1: TREE}, corners))
    assert collect_sorted_tuples(result_df) == [
        (1, "a", 1, 0.5, approx(1 / 3)),
        (1, "b", 1, 1, approx(2 / 3)),
    ]


def test_base_rate_plus_contributions_equals_leaf_rate(corners):
    result_df = explain_positives({1: TREE}, corners, corners)
    columns = "field", "contribution", "base_rate", "leaf_rate"
    assert collect_sorted_tuples(result_df, *columns) == [
        ("a", 0.25, 0.25, 1),
        ("b", 0.5, 0.25, 1),
    ]


def test_best_prunings_match_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    node_ids = iter([0, *(1 + rng.permutation(30)).tolist()])
    nodes = []
    rows = [
        (dataset, int(rng.integers(16)), int(rng.integers(2)))
        for dataset in ["training", "testing"] * 40
    ]

    def build_subtree(low, high):
        """Append a subtree to `nodes` and return its root ID and all possible prunings."""
        node_id = next(node_ids)
        labels = [
            [
                y
                for row_dataset, x, y in rows
                if row_dataset == dataset and low <= x < high
            ]
            for dataset in ("training", "testing")
        ]
        error_counts = [
            subset.count(2 * sum(labels[0]) <= len(labels[0])) for subset in labels
        ]
        leaf_prunings = [(error_counts[0], [node_id], error_counts[1])]
        if high - low == 1:
            nodes.append(Node(node_id, leaf_class=1.0))
            return node_id, leaf_prunings
        mid = (low + high) // 2
        (left_id, left_prunings), (right_id, right_prunings) = build_subtree(
            low, mid
        ), build_subtree(mid, high)
        nodes.append(Node(node_id, "x", mid - 0.5, None, left_id, right_id))
        split_prunings = [
            (a[0] + b[0], sorted(a[1] + b[1]), a[2] + b[2])
            for a, b in product(left_prunings, right_prunings)
        ]
        return node_id, leaf_prunings + split_prunings

    _, all_prunings = build_subtree(0, 16)
    expected = [
        min(pruning for pruning in all_prunings if len(pruning[1]) == n_leaves)
        for n_leaves in range(1, 17)
    ]
    result_df = best_prunings(
        {1: TreeModel(nodes)},
        create_dataframe(spark, rows, "dataset string, x int, label int"),
    )
    assert collect_sorted_tuples(
        result_df, "n_wrong_training", "leaf_ids", "n_wrong_testing"
    ) == sorted(expected)


def test_recalibration_matches_isotonic_regression(spark, monkeypatch):
    monkeypatch.setattr(isotonic, "ROWS_PER_TASK", 50)
    rng = np.random.default_rng(1)
    probabilities = np.repeat(np.arange(10, 90) / 100, 3)
    labels = {model: rng.random(len(probabilities)) < probabilities for model in "ab"}
    rows = [
        (model, p, float(y))
        for model in labels
        for p, y in zip(probabilities, labels[model])
    ]
    rows += [(model, p, None) for model in "abc" for p in (0, *rng.random(20), 1)]
    scores_df = create_dataframe(
        spark, [(*row, i) for i, row in enumerate(rows)], f"{SCORES_SCHEMA}, id long"
    )
    with settings(spark, SMALL_BATCHES_CONF):
        actual = collect_sorted_tuples(
            isotonic.recalibrate(scores_df, "model", "id"), "id", "calibrated"
        )

    def fit_isotonic(rates):
        indices = range(len(rates))
        return [
            max(
                min(rates[a : b + 1].mean() for b in indices[i:])
                for a in indices[: i + 1]
            )
            for i in indices
        ]

    fits = {
        model: fit_isotonic(model_labels.reshape(-1, 3).mean(axis=1))
        for model, model_labels in labels.items()
    }
    expected = [
        np.interp(p, probabilities[::3], fits[m]) if m in fits else None
        for m, p, _ in rows
    ]
    assert [value for _, value in actual] == approx(expected)


def test_f1_intervals_match_page_level_bootstrap(spark):
    rng = np.random.default_rng(2)
    labels = rng.random((150, 4)) < 0.3
    predictions = labels ^ (rng.random(labels.shape) < rng.random((150, 1)) ** 3)
    rows = [
        ("m", idx[0], float(labels[idx]), float(predictions[idx]))
        for idx in np.ndindex(labels.shape)
    ]
    df = create_dataframe(
        spark, rows, "model string, page_id long, label double, prediction double"
    )
    numerators = 2 * (labels & predictions).sum(axis=1)
    denominators = labels.sum(axis=1) + predictions.sum(axis=1)
    resamples = rng.integers(150, size=(20_000, 150))
    bounds = np.quantile(
        numerators[resamples].sum(axis=1) / denominators[resamples].sum(axis=1),
        [0.025, 0.975],
    )
    (actual,) = collect_sorted_tuples(bootstrap_f1_intervals(df))
    assert actual[:3] == ("m", 150, approx(numerators.sum() / denominators.sum()))
    assert actual[3:] == approx(bounds, abs=0.005)


def test_correlations_are_shift_and_scale_invariant_and_skip_non_finite_values(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(9, size=100) * 1.0
    y = x + rng.integers(9, size=100)
    y[:10], y[10] = np.nan, np.inf
    mostly_constant = np.append(np.arange(11), [0.1] * 89)
    df = create_dataframe(
        spark,
        zip(x + 1e15, y * 1e200, mostly_constant),
        "x double, y double, flat double",
    )
    with settings(spark, SMALL_BATCHES_CONF):
        actual = collect_sorted_tuples(pairwise_correlations(df, df.columns))
    assert actual == [
        ("x", "flat", 100, approx(np.corrcoef(x, mostly_constant)[0, 1], abs=1e-12)),
        ("x", "y", 89, approx(np.corrcoef(x[11:], y[11:])[0, 1], abs=1e-12)),
        ("y", "flat", 89, None),
    ]
