"""Tests for title model row coverage, held-out accuracy and absence of data leakage."""

from collections import Counter

import pandas as pd
import pytest

from scorekit.domains.elements import FEATURES, TOKEN_FIELDS
from scorekit.domains.title_models import fit_token_model
from scorekit.operators.datasets import training_rows
from scorekit.plans import streams, training, workflows
from scorekit.plans.common_sql import CHECKED_LINES, ELEMENT_TEXTS, TITLE_LABEL
from scorekit.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.node_tables import validate_tree_and_get_accuracy
from tests.support import (
    run_duckdb_query,
    f1_score,
    collect_sorted_tuples,
    write_tables,
)

TESTING_LINES = f"""
{CHECKED_LINES},
testing AS (
    SELECT *, {TITLE_LABEL} AS label FROM element_rows WHERE reason IS NULL AND dataset = 'testing'
)
"""


def load_elements_with_tokens(data_dir: str) -> pd.DataFrame:
    elements_pdf = run_duckdb_query(
        data_dir, f"SELECT *, {TITLE_LABEL} AS label FROM page_elements"
    ).df()
    return elements_pdf.dropna(subset=list(TOKEN_FIELDS))


def test_extract_titles_returns_all_texts_for_predicted_titles(spark, sample_dir):
    matches = run_duckdb_query(
        sample_dir,
        f"""
        WITH {TESTING_LINES}, {ELEMENT_TEXTS}
        SELECT line_id, page_id, id, tag, text, label
        FROM (
            SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY line_id) - 1 AS id
            FROM testing
            WHERE text_length > 0 AND (offset_x > 0 OR offset_y > 0)
        ) JOIN element_texts USING (page_id, tag, offset_x, offset_y)
        """,
    ).fetchall()
    titles_df = workflows.extract_titles(spark, sample_dir)
    rows = collect_sorted_tuples(titles_df, "line_id", "page_id", "id", "tag", "text")
    predicted_line_ids = {row[0] for row in rows}
    assert Counter(rows) == Counter(
        match[:5] for match in matches if match[0] in predicted_line_ids
    )
    assert titles_df.where("probability <= 0.5").isEmpty()
    labels = {match[0]: match[5] for match in matches}
    assert (
        f1_score(
            list(labels.values()), [line_id in predicted_line_ids for line_id in labels]
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    ("query", "least_f1"),
    [
        (workflows.title_tree, 0.7),
        (workflows.title_tree_geometry, 0.7),
        (workflows.title_naive_bayes, 0.4),
    ],
)
def test_classifiers_label_every_testing_line(spark, large_dir, query, least_f1):
    lines_pdf = run_duckdb_query(
        large_dir, f"WITH {TESTING_LINES} SELECT * FROM testing"
    ).df()
    result_pdf = query(spark, large_dir).toArrow().to_pandas()
    joined_pdf = lines_pdf.merge(
        result_pdf, on=["line_id", "page_id", "label"], validate="1:1"
    )
    assert len(joined_pdf) == len(lines_pdf) == len(result_pdf)
    assert joined_pdf.groupby(list(FEATURES)).prediction.nunique().max() == 1
    assert f1_score(joined_pdf.label, joined_pdf.prediction) >= least_f1


def test_token_weights_reconstruct_accurate_model(spark, sample_dir):
    train_pdf = load_elements_with_tokens(sample_dir).query("dataset == 'training'")
    tokens_pdf = train_pdf[list(TOKEN_FIELDS)].astype("int64").astype(str)
    result_pdf = (
        training.explain_title_token_weights(spark, sample_dir)
        .toPandas()
        .set_index("token")
    )
    assert result_pdf.n_rows.to_dict() == Counter(
        t for row in tokens_pdf.values for t in set(row)
    )
    title_counts_by_token = Counter(
        t for row in tokens_pdf[train_pdf.label == 1].values for t in set(row)
    )
    assert (
        result_pdf.n_titles[result_pdf.n_titles > 0].to_dict() == title_counts_by_token
    )
    (intercept,) = result_pdf.intercept.unique()
    log_odds = intercept + sum(
        tokens_pdf[field].map(result_pdf.weight) for field in TOKEN_FIELDS
    )
    assert f1_score(train_pdf.label, log_odds > 0) >= 0.7


def test_title_tree_description_matches_tree_traversal(spark, sample_dir):
    train_pdf = load_elements_with_tokens(sample_dir).query("dataset == 'training'")
    complete_pdf = train_pdf.dropna(subset=list(FEATURES))
    nodes = training.describe_title_tree(spark, sample_dir).collect()
    assert (
        validate_tree_and_get_accuracy(nodes, complete_pdf, 5)
        > 1 - complete_pdf.label.mean() / 2
    )


def test_all_four_models_are_compared_on_the_same_rows(spark, large_dir):
    elements_pdf = load_elements_with_tokens(large_dir).dropna(subset=list(FEATURES))
    test_pdf = elements_pdf[elements_pdf.dataset == "testing"]
    metrics_by_model = {
        row.model: row
        for row in training.compare_title_models(spark, large_dir).collect()
    }
    assert set(metrics_by_model) == {"logistic", "tree", "geometry_tree", "naive_bayes"}
    for model_name, row in metrics_by_model.items():
        assert (row.n_rows, row.n_titles) == (len(test_pdf), test_pdf.label.sum())
        assert row.f1 >= (0.4 if model_name == "naive_bayes" else 0.7)


def test_site_validation_covers_every_fold(spark, large_dir):
    train_pdf = (
        load_elements_with_tokens(large_dir)
        .query("dataset == 'training'")
        .dropna(subset="site_id")
    )
    expected = [
        (fold, fold_pdf.site_id.nunique(), len(fold_pdf), fold_pdf.label.sum())
        for fold, fold_pdf in train_pdf.groupby(train_pdf.site_id % 5)
    ]
    result_df = training.title_site_validation(spark, large_dir)
    assert (
        collect_sorted_tuples(result_df, "fold", "n_sites", "n_rows", "n_titles")
        == expected
    )
    assert result_df.selectExpr("2 * sum(tp) / sum(2 * tp + fp + fn)").first()[0] >= 0.7


def test_weekly_refit_trains_on_all_prior_weeks(spark, large_dir):
    elements_pdf = load_elements_with_tokens(large_dir).dropna(subset="captured_at")
    weeks = elements_pdf.captured_at.dt.to_period("W").dt.start_time.dt.date
    result = training.title_weekly_refit(spark, large_dir).collect()
    assert sorted(row.week for row in result) == sorted(set(weeks))[1:]
    for row in result:
        train_pdf = elements_pdf[weeks < row.week]
        test_pdf = elements_pdf[weeks == row.week]
        assert (row.n_fit_rows, row.n_rows) == (len(train_pdf), len(test_pdf))
        assert row.n_titles == test_pdf.label.sum()
        if train_pdf.label.sum() >= 1000:
            assert 2 * row.tp / (2 * row.tp + row.fp + row.fn) >= 0.7


@pytest.mark.parametrize(
    ("query", "held_out", "is_held_out"),
    [
        (
            training.compare_title_models,
            "true",
            lambda row: row["dataset"] == "testing",
        ),
        (
            training.title_site_validation,
            "fold = 2",
            lambda row: row["site_id"] in (2, -3),
        ),
        (
            training.title_weekly_refit,
            "week = '2025-03-17'",
            lambda row: row["captured_at"] and row["captured_at"].day >= 17,
        ),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, awkward_dir, tmp_path, query, held_out, is_held_out
):
    elements = generate_edge_case_tables()["page_elements"]
    relabeled = [
        row | {"kind": "title"} if is_held_out(row) else row for row in elements
    ]
    before_df, after_df = (
        query(spark, data_dir).where(held_out).selectExpr("*", "tp + fp AS predicted")
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, {"page_elements": relabeled}),
        )
    )
    columns = before_df.columns[0], "n_rows", "predicted"
    assert (
        collect_sorted_tuples(before_df, *columns)
        == collect_sorted_tuples(after_df, *columns)
        != []
    )


def test_stream_scoring_equals_batch_scoring(spark, sample_dir):
    test_pdf = load_elements_with_tokens(sample_dir).query("dataset == 'testing'")
    candidates_pdf = test_pdf.query(
        "text_length > 0 and (offset_x > 0 or offset_y > 0)"
    )
    elements_df = read_table(spark, sample_dir, "page_elements")
    model = fit_token_model(training_rows(elements_df))
    batch_scores_df = model.score(elements_df)
    expected = dict(batch_scores_df.select("element_id", "probability").collect())
    stream_scores_pdf = streams.stream_title_scoring(spark, sample_dir).toPandas()
    joined_pdf = candidates_pdf.merge(
        stream_scores_pdf, on=["element_id", "page_id"], validate="1:1"
    )
    assert len(joined_pdf) == len(candidates_pdf) == len(stream_scores_pdf)
    assert joined_pdf.probability.tolist() == pytest.approx(
        joined_pdf.element_id.map(expected).tolist()
    )
    assert f1_score(joined_pdf.label, joined_pdf.prediction) >= 0.7
