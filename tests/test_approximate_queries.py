"""Tests that approximate query results are within their stated error bounds of the exact values."""

from collections import Counter

import numpy as np
import pytest

from scorekit.domains.connections import NUMERIC_FEATURES
from scorekit.domains.elements import FEATURES, TOKEN_FIELDS
from scorekit.plans import profiling, scoring
from scorekit.plans.scoring_sql import ASSIGN_CLUSTERS
from tests.support import run_duckdb_query

RANK_ERROR = 0.002


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_training_values(data_dir: str, table: str) -> dict[str, np.ndarray]:
    training_df = run_duckdb_query(
        data_dir, f"SELECT * FROM {table} WHERE dataset = 'training'"
    ).df()
    return {name: column.dropna().to_numpy() for name, column in training_df.items()}


def assert_is_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    assert estimate in values
    assert (values < estimate).mean() <= quantile + RANK_ERROR
    assert (values <= estimate).mean() >= quantile - RANK_ERROR


def test_distinct_counts(spark, data_dir):
    values = load_training_values(data_dir, "page_elements")
    values["token"] = np.concatenate([values[field] for field in TOKEN_FIELDS])
    result = profiling.approx_category_counts(spark, data_dir).collect()
    assert sorted(row.field for row in result) == sorted([*FEATURES, "token"])
    for field, n_values, estimate in result:
        exact_count = len(set(values[field]))
        assert n_values == len(values[field])
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_percentiles(spark, data_dir):
    values = load_training_values(data_dir, "net_connections")
    result = sorted(profiling.approx_feature_quantiles(spark, data_dir).collect())
    for field in NUMERIC_FEATURES:
        finite_values = values[field][np.isfinite(values[field])]
        rows = [row for row in result if row.field == field]
        assert [row.percentile for row in rows] == (
            list(range(1, 100)) if len(finite_values) else []
        )
        assert [row.value for row in rows] == sorted(row.value for row in rows)
        for row in rows:
            assert row.n_values == len(finite_values)
            assert_is_quantile(row.value, finite_values, row.percentile / 100)


def test_frequent_tokens(spark, data_dir):
    values = load_training_values(data_dir, "page_elements")
    exact_counts = Counter(
        str(int(value)) for field in TOKEN_FIELDS for value in values[field]
    )
    total = exact_counts.total()
    result = profiling.approx_frequent_tokens(spark, data_dir).collect()
    frequent_tokens = {row.token for row in result}
    assert frequent_tokens >= {
        token for token, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_tokens <= {
        token for token, count in exact_counts.items() if count >= 0.004 * total
    }
    for token, estimate, n_total in result:
        assert n_total == total and abs(estimate - exact_counts[token]) <= 0.001 * total


def test_cluster_radii(spark, data_dir):
    distances_by_cluster = (
        run_duckdb_query(data_dir, ASSIGN_CLUSTERS)
        .df()
        .groupby(["model_id", "cluster"])
        .distance
    )
    result = scoring.approx_cluster_radii(spark, data_dir).collect()
    assert {
        row[:2]: row.n_points for row in result
    } == distances_by_cluster.size().to_dict()
    for row in result:
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_is_quantile(
                estimate, distances_by_cluster.get_group(row[:2]).to_numpy(), quantile
            )
