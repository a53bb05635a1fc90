"""Test row coverage and held-out accuracy of the network connection models."""

import numpy as np
import pandas as pd
import pytest

from scorekit.domains.connections import FEATURES, NUMERIC_FEATURES
from scorekit.plans import training, workflows
from scorekit.plans.common_sql import ATTACK_LABEL, COMPLETE_CONNECTION, is_valid_dense
from scorekit.plans.loading_sql import READ_CONNECTIONS
from tests.node_tables import validate_tree_and_get_accuracy
from tests.support import (
    run_duckdb_query,
    roc_area,
    collect_sorted_tuples,
    write_tables,
)

DEFAULT_CONNECTION = dict.fromkeys(NUMERIC_FEATURES, 0.1) | {
    "protocol": "tcp",
    "service": "web",
    "flag": "OK",
}
DEFAULT_CONNECTION |= {"dataset": "training"}


def load_complete_rows(data_dir: str, dataset: str) -> pd.DataFrame:
    sql = f"""
        SELECT *, {ATTACK_LABEL} AS label FROM net_connections
        WHERE dataset = '{dataset}' AND {COMPLETE_CONNECTION}
    """
    return run_duckdb_query(data_dir, sql).df()


def test_detect_intrusions_is_accurate_on_labeled_lines(spark, sample_dir):
    test_pdf = (
        run_duckdb_query(sample_dir, READ_CONNECTIONS)
        .df()
        .query("dataset == 'testing'")
    )
    result_pdf = workflows.detect_intrusions(spark, sample_dir).toPandas()
    joined_pdf = test_pdf.merge(result_pdf, on="line_id", validate="1:1")
    assert len(joined_pdf) == len(test_pdf) == len(result_pdf)
    assert (joined_pdf.has_outcome == joined_pdf.outcome.notna()).all()
    assert (joined_pdf.label == (joined_pdf.outcome != "normal.")).all()
    assert (joined_pdf.label == joined_pdf.prediction)[
        joined_pdf.has_outcome
    ].mean() >= 0.88


@pytest.mark.parametrize(
    ("folder", "least_accuracy"), [("sample_dir", 0.9), ("awkward_dir", 0.5)]
)
def test_describe_tree_matches_tree_traversal(spark, request, folder, least_accuracy):
    data_dir = request.getfixturevalue(folder)
    nodes = training.describe_tree(spark, data_dir).collect()
    assert (
        validate_tree_and_get_accuracy(
            nodes, load_complete_rows(data_dir, "training"), 4
        )
        >= least_accuracy
    )


def test_classify_attack_types_is_accurate(spark, sample_dir):
    test_pdf = load_complete_rows(sample_dir, "testing")
    result_pdf = training.classify_attack_types(spark, sample_dir).toPandas()
    joined_pdf = test_pdf.merge(
        result_pdf, on=["connection_id", "outcome"], validate="1:1"
    )
    assert len(joined_pdf) == len(test_pdf) == len(result_pdf)
    assert set(joined_pdf.predicted_outcome) <= set(
        load_complete_rows(sample_dir, "training").outcome
    )
    assert joined_pdf.groupby(list(FEATURES)).predicted_outcome.nunique().max() == 1
    assert (joined_pdf.outcome == joined_pdf.predicted_outcome)[
        joined_pdf.outcome.notna()
    ].mean() >= 0.88


def test_tree_depth_is_chosen_by_accuracy(spark, sample_dir):
    n_rows = load_complete_rows(sample_dir, "training").outcome.count()
    trials = sorted(training.tune_tree_depth(spark, sample_dir).collect())
    assert [(row.max_depth, row.n_rows) for row in trials] == [
        (depth, n_rows) for depth in (2, 4, 6)
    ]
    assert all(row.accuracy == row.n_correct / n_rows >= 0.88 for row in trials)
    assert [row for row in trials if row.best] == [
        max(trials, key=lambda row: row.accuracy)
    ]


def test_tune_tree_depth_does_not_train_on_validation_rows(spark, tmp_path):
    # Each row has a unique service, so any tree trained on that row can memorize its outcome.
    records = [
        DEFAULT_CONNECTION
        | {
            "connection_id": i,
            "service": str(i),
            "outcome": "flood." if i < 12 else "normal.",
        }
        for i in range(30)
    ]
    result_df = training.tune_tree_depth(
        spark, write_tables(tmp_path, {"net_connections": records})
    )
    assert collect_sorted_tuples(result_df, "n_correct") == [(18,)] * 3


def test_intrusion_forest_ranks_attacks_above_normal_traffic(spark, sample_dir):
    test_pdf = load_complete_rows(sample_dir, "testing")
    result_pdf = training.intrusion_forest(spark, sample_dir).toPandas()
    joined_pdf = test_pdf.merge(
        result_pdf, on=["connection_id", "outcome"], validate="1:1"
    )
    assert len(joined_pdf) == len(test_pdf) == len(result_pdf)
    assert joined_pdf.groupby(list(FEATURES)).probability.nunique().max() == 1
    labeled_pdf = joined_pdf[joined_pdf.outcome.notna()]
    assert (labeled_pdf.label == labeled_pdf.prediction).mean() >= 0.92
    assert roc_area(labeled_pdf.label, labeled_pdf.probability) >= 0.94


def test_empty_training_set_returns_rows_with_null_scores(spark, tmp_path):
    records = [DEFAULT_CONNECTION | {"connection_id": 1, "dataset": "testing"}]
    data_dir = write_tables(tmp_path, {"net_connections": records})
    for query in (training.connection_anomalies, training.intrusion_forest):
        assert collect_sorted_tuples(query(spark, data_dir)) == [(1, None, None, None)]


def test_anomaly_distance_ranks_attacks_above_normal_traffic(spark, sample_dir):
    result_pdf = training.connection_anomalies(spark, sample_dir).toPandas()
    test_pdf = load_complete_rows(sample_dir, "testing")
    assert sorted(result_pdf.connection_id) == sorted(test_pdf.connection_id)
    assert result_pdf.cluster.between(0, 7).all()
    labeled_pdf = result_pdf.dropna()
    assert roc_area(labeled_pdf.outcome != "normal.", labeled_pdf.distance) >= 0.7


def test_anomaly_distance_is_standardized_and_ignores_constant_features(
    spark, tmp_path
):
    normal_connection = DEFAULT_CONNECTION | {"outcome": "normal."}
    records = [
        normal_connection | {"connection_id": 1, "f0": -1.0},
        normal_connection | {"connection_id": 2, "f0": -3.0},
        normal_connection | {"connection_id": 3, "f0": 50.0, "outcome": "flood."},
        DEFAULT_CONNECTION
        | {"connection_id": 4, "dataset": "testing", "f0": 5.0, "f4": 99.0},
    ]
    data_dir = write_tables(tmp_path, {"net_connections": records})
    (row,) = training.connection_anomalies(spark, data_dir).collect()
    assert row.distance == pytest.approx(6 / np.std([-1, -3], ddof=1))


def test_model_roundtrip_preserves_predictions(spark, sample_dir):
    expected_keys = run_duckdb_query(
        sample_dir,
        f"""
        SELECT 'tree', connection_id FROM net_connections
        WHERE dataset = 'testing' AND {COMPLETE_CONNECTION}
        UNION ALL
        SELECT 'svm', point_id FROM labeled_points WHERE dataset = 'testing' AND {is_valid_dense(16)}
        UNION ALL
        SELECT 'kmeans', point_id FROM plain_points WHERE {is_valid_dense(6)}
        """,
    ).fetchall()
    result_df = workflows.model_roundtrip(spark, sample_dir)
    assert collect_sorted_tuples(result_df, "model", "row_id") == sorted(expected_keys)
    expected_predictions = [
        (model, value, value) for model in ("kmeans", "svm", "tree") for value in (0, 1)
    ]
    assert (
        collect_sorted_tuples(result_df.drop("row_id").distinct())
        == expected_predictions
    )
