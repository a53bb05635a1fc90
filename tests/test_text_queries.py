"""Tests that hashed token counts match a reference and that models trained on them are accurate."""

import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from scorekit.domains.elements import FEATURES
from scorekit.plans import features, training, workflows
from scorekit.plans.common_sql import COMPLETE_ELEMENT, READINGS, TITLE_LABEL
from scorekit.plans.loading_sql import READ_READINGS
from scorekit.sources.tables import create_dataframe
from tests.optimum import fit_logistic_weights
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    roc_area,
    collect_sorted_tuples,
)


def reference_tokenize(text: str) -> list[str]:
    tokens = re.split("[\t-\r ]", text.lower())
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def count_buckets(buckets: list[int]) -> tuple[list[int], list[float]]:
    counts = sorted(Counter(buckets).items())
    return [bucket for bucket, _ in counts], [float(count) for _, count in counts]


def test_hash_tokens_hashes_all_document_tokens(spark, data_root, awkward_dir):
    hasher = HashingTF(numFeatures=262_144)
    get_bucket = cache(hasher._java_obj.indexOf)
    for data_dir in (str(data_root / "sf0.001"), awkward_dir):
        documents = run_duckdb_query(
            data_dir, "SELECT doc_id, text FROM documents WHERE text IS NOT NULL"
        )
        expected = []
        for doc_id, text in documents.fetchall():
            buckets = [get_bucket(token) for token in reference_tokenize(text)]
            expected.append((doc_id, len(buckets), *count_buckets(buckets)))
        assert_same_rows(features.hash_tokens(spark, data_dir).collect(), expected)


def test_hash_fields_hashes_each_element_independently(spark, awkward_dir):
    statement = f"""
        SELECT element_id, {TITLE_LABEL}, [{", ".join(f"{name}::VARCHAR" for name in FEATURES)}]
        FROM page_elements WHERE {COMPLETE_ELEMENT}
    """
    elements = run_duckdb_query(awkward_dir, statement).fetchall()
    vocabulary_df = create_dataframe(
        spark, {(t,) for *_, terms in elements for t in terms}, "term string"
    )
    bucket_by_term = {
        term: hash_value % 100
        for term, hash_value in vocabulary_df.selectExpr("*", "hash(*)").collect()
    }
    expected = [
        (element_id, label, *count_buckets([bucket_by_term[term] for term in terms]))
        for element_id, label, terms in elements
    ]
    assert_same_rows(features.hash_fields(spark, awkward_dir).collect(), expected)


def test_text_classifier_meets_min_auc_on_labeled_documents(spark, sample_dir):
    result_pdf = training.classify_text(spark, sample_dir).toPandas()
    assert (result_pdf.prediction == (result_pdf.probability > 0.5)).all()
    labeled_pdf = result_pdf.dropna()
    assert roc_area(labeled_pdf.label, labeled_pdf.probability) >= 0.9


def test_text_classifier_scores_every_document_with_text(spark, awkward_dir):
    statement = """
        SELECT doc_id, if(quality IN (0, 1), quality, NULL)
        FROM documents LEFT JOIN labels USING (doc_id)
        WHERE text IS NOT NULL
    """
    result_df = training.classify_text(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", "label"),
        run_duckdb_query(awkward_dir, statement).fetchall(),
    )


def test_overheating_model_meets_min_auc(spark, sample_dir):
    result_df = workflows.predict_overheating(spark, sample_dir)
    probability_by_system = dict(
        result_df.select("system_info", "probability").collect()
    )
    readings_pdf = run_duckdb_query(sample_dir, READ_READINGS).df()
    scores = (
        readings_pdf.system_id.astype(str) + " " + readings_pdf.system_age.astype(str)
    ).map(probability_by_system)
    is_overheating = readings_pdf.actual_temp > readings_pdf.target_temp
    assert roc_area(is_overheating[scores.notna()], scores.dropna()) >= 0.6


def test_predict_overheating_preserves_request_rows(spark, awkward_dir):
    result_df = workflows.predict_overheating(spark, awkward_dir)
    requests = run_duckdb_query(awkward_dir, "SELECT * FROM system_requests").fetchall()
    assert collect_sorted_tuples(result_df, "request_id", "system_info") == sorted(
        requests
    )
    scores = {
        row.system_info: (row.prediction, row.probability)
        for row in result_df.collect()
    }
    assert scores.pop(None) == (None, None)
    assert scores["1 2"] == scores["2 1"] == scores["1\x0b2\n"]
    assert all(
        prediction == (probability > 0.5) for prediction, probability in scores.values()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_per_building_models_match_independent_reference_fits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = (
        f"WITH {READINGS} SELECT * FROM system_readings WHERE building_id IS NOT NULL"
    )
    expected = {}
    for building_id, building_pdf in (
        run_duckdb_query(data_dir, statement).df().groupby("building_id")
    ):
        systems = building_pdf[["system_id", "system_age"]].to_numpy()
        is_overheating = (building_pdf.excess > 0).to_numpy()
        token_counts = (systems[:, :, None] == np.unique(systems)).sum(axis=1)
        x = np.column_stack([token_counts, np.ones(len(building_pdf))])
        weights = fit_logistic_weights(
            x, is_overheating, np.append(np.full(token_counts.shape[1], 0.01), 0)
        )
        scored_pdf = building_pdf.assign(
            hot=is_overheating, probability=1 / (1 + np.exp(-x @ weights))
        )
        for system_key, system_pdf in scored_pdf.groupby(["system_id", "system_age"]):
            expected[(building_id, *system_key)] = (
                len(system_pdf),
                system_pdf.hot.sum(),
                system_pdf.probability.mean(),
            )
    result = training.fit_overheating_models_per_building(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(expected)
    for row in result:
        assert row[3:] == pytest.approx(expected[row[:3]], abs=1e-6)


def test_overheating_model_beats_baseline_on_held_out_buildings(spark, large_dir):
    statement = f"""
        WITH {READINGS}
        SELECT building_id % 5 AS fold, count(*), avg((excess > 0)::DOUBLE)
        FROM system_readings WHERE building_id IS NOT NULL GROUP BY fold
    """
    result = training.cross_validate_overheating_model(spark, large_dir).collect()
    assert_same_rows(
        [row[:3] for row in result], run_duckdb_query(large_dir, statement).fetchall()
    )
    assert sum(row.n_readings * (row.baseline_brier - row.brier) for row in result) > 0
