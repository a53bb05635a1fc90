"""Tests that physical plans scale to large tables.

Automatic broadcast joins are disabled to simulate tables above the broadcast threshold.
"""

import re

import pytest

from scorekit.domains.elements import attach_text
from scorekit.models.linear import LinearModel, score_sparse_by_join
from scorekit.models.storage import build_saved_model_table
from scorekit.plans.catalog import named_queries
from tests.support import settings, collect_sorted_tuples

QUERIES = named_queries()

# Query name -> (expected file scans, maximum shuffles, whether the plan has a Python UDF).
PLAN_BUDGETS = {
    "read_connections": (1, 0, False),
    "read_element_text": (1, 0, False),
    "hash_tokens": (1, 0, False),
    "hash_fields": (1, 0, False),
    "unify_vectors": (2, 0, False),
    "encode_elements": (1, 0, False),
    "score_linear": (1, 0, False),
    "score_sparse_linear": (1, 0, False),
    "score_naive_bayes": (1, 0, False),
    "score_tree": (1, 0, False),
    "explain_alerts": (1, 0, False),
    "intrusion_forest": (1, 0, False),
    "site_title_rules": (1, 1, False),
    "assign_clusters": (1, 0, True),
    "cluster_outliers": (1, 1, True),
    "connection_feature_summary": (1, 1, False),
    "title_candidates": (2, 5, False),
    "attach_text": (1, 3, False),
    "model_metrics": (2, 4, False),
    "best_title_per_page": (2, 5, False),
    "title_rank_metrics": (2, 8, False),
    "model_disagreement": (2, 5, False),
}


@pytest.fixture
def plan_of(spark, awkward_dir):
    def get_final_plan(name: str) -> str:
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
        with settings(spark, large_table_conf):
            result_df = QUERIES[name](spark, awkward_dir)
            result_df.collect()
            plan = result_df._jdf.queryExecution().executedPlan().toString()
        return plan.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_stays_within_budget(plan_of, name):
    plan, (expected_scans, max_shuffles, has_python_udf) = (
        plan_of(name),
        PLAN_BUDGETS[name],
    )
    assert plan.count("FileScan") == expected_scans
    assert len(re.findall(r"- Exchange ", plan)) <= max_shuffles
    assert plan.count("ArrowEvalPython") == has_python_udf
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_tree_scoring_prunes_unused_columns(plan_of):
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of("score_tree"))
    assert re.findall(r"(\w+):", columns) == [
        "connection_id",
        "f0",
        "service",
        "f4",
        "f5",
        "f9",
    ]


def test_filters_are_pushed_down_to_scan(plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_of("title_candidates")
    )
    assert pushed_filters and all(
        "EqualTo(dataset,testing)" in filters for filters in pushed_filters
    )
    assert all("GreaterThan(text_length,0)" in filters for filters in pushed_filters)


def test_lines_and_files_are_parsed_once(plan_of):
    assert plan_of("read_connections").count("split(") == 1
    assert plan_of("read_element_text").count("from_json(") == 1


def test_best_thresholds_uses_broadcast_join_on_low_cardinality_model_key(plan_of):
    plan = plan_of("best_thresholds")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_weekly_refit_avoids_per_week_union(plan_of):
    plan = plan_of("title_weekly_refit")
    assert "Union" not in plan and plan.count("Join") == 2


def test_intercept_is_not_exploded_into_weight_join_keys(spark):
    points_df = spark.range(5).selectExpr(
        "id AS point_id",
        "3 AS vector_size",
        "slice(array(1), 1, int(id)) AS indices",
        "slice(array(2D), 1, int(id)) AS entries",
    )
    models_df = build_saved_model_table(
        spark, {1: LinearModel("svm", [1.0, 10.0, 100.0], 0.5)}
    )
    scored_df = score_sparse_by_join(points_df, models_df).select("margin")
    assert collect_sorted_tuples(scored_df) == [(0.5,)] + [(20.5,)] * 4
    plan = scored_df._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("Generate .*intercept", plan)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("worst_mistakes"))


def test_attach_text_uses_skew_join_for_hot_key(spark):
    position_exprs = ["'H1' AS tag", "1D AS offset_x", "2D AS offset_y"]
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS page_id", *position_exprs
    )
    texts_df = spark.range(90_000).selectExpr(
        "id AS page_id", *position_exprs, "'t' AS text"
    )
    large_table_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, large_table_conf):
        result_df = attach_text(skewed_df, texts_df).selectExpr(
            "count(text)", "sum(id)"
        )
        assert collect_sorted_tuples(result_df) == [(90_000, sum(range(90_000)))]
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
