"""Test that training and approximate queries return the same schema on edge-case and empty tables."""

from functools import partial

import pytest

from scorekit.runtime import run_concurrently
from tests.support import assert_scalable_plan
from tests.test_exact_queries import EXACT_QUERIES, QUERIES

# These queries emit a row per setting, node or position, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_category_counts": 10,
    "choose_cluster_count": 7,
    "compare_title_models": 4,
    "describe_title_tree": 1,
    "describe_tree": 1,
    "fit_sparse_logistic": 10_000,
    "logistic_training_error": 1,
    "select_title_model": 6,
    "tune_linear_models": 6,
    "tune_tree_depth": 3,
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_QUERIES]
)
def test_query_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, name):
    tasks = [
        partial(QUERIES[name], spark, data_dir) for data_dir in (awkward_dir, empty_dir)
    ]
    edge_case_df, empty_input_df = run_concurrently(spark, tasks)
    assert edge_case_df.dtypes == empty_input_df.dtypes
    assert (
        len(edge_case_df.collect())
        >= len(empty_input_df.collect())
        == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    )
    assert_scalable_plan(edge_case_df)
