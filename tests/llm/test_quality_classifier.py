"""Tests that the ordinal model recovers known parameters and grades held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from scorekit.llm.ordinal import (
    SparseMatrix,
    fit_cumulative_link,
    negative_log_likelihood,
    sigmoid,
)
from scorekit.llm.quality_classifier import GradeModel, fit_grade_model, grade_documents
from scorekit.llm.tables import CLEAN, JUNK, TOXIC, read_quality_grades
from scorekit.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    split,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
RATING_WORDS = {1: "dreadful", 2: "poor", 4: "fine", 5: "superb"}


@pytest.fixture(scope="module")
def reviews(spark):
    grades = [*RATING_WORDS] * 60
    texts = [
        f"{generate_text(i, 30)} {RATING_WORDS[grade].title()}!"
        for i, grade in enumerate(grades)
    ]
    return documents(spark, enumerate(texts)), create_dataframe(
        spark, enumerate(grades), LABELS_SCHEMA
    )


def test_negative_log_likelihood_and_gradients():
    ranks = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -1, 2, 0.5, 4, -0.5, 0.2, -0.7])
    loss, *gradients = negative_log_likelihood(params[:5], params[5:], ranks)
    thresholds = np.array(
        [-np.inf, *np.cumsum([params[5], *np.exp(params[6:])]), np.inf]
    )
    probabilities = sigmoid(thresholds[ranks + 1] - params[:5]) - sigmoid(
        thresholds[ranks] - params[:5]
    )
    assert loss == pytest.approx(-np.log(probabilities).mean())
    perturbed_losses = [
        negative_log_likelihood(p[:5], p[5:], ranks)[0]
        for p in params + 1e-7 * np.eye(8)
    ]
    assert np.concatenate(gradients) == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-5
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 4))
    ranks = np.digitize(x @ [2, 0, -1, 0] + rng.logistic(size=len(x)), [-2, 0, 1.5])
    features, weights, thresholds = fit_cumulative_link(
        SparseMatrix(*np.nonzero(x), x.ravel()), ranks, 0.01
    )
    assert features.tolist() == [0, 2]
    assert weights == pytest.approx([2, -1], abs=0.2)
    assert thresholds == pytest.approx([-2, 0, 1.5], abs=0.2)


def test_predicts_grades_of_held_out_reviews(spark, reviews):
    docs_df, labels_df = reviews
    model = fit_grade_model(docs_df, labels_df.filter("doc_id < 160"))
    assert model.grades == (1, 2, 4, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert GradeModel.from_json(model.to_json()) == model
    graded_df = grade_documents(
        docs_df.filter("doc_id >= 160").drop("label"), model, min_grade=3
    )
    for row in graded_df.join(labels_df, "doc_id").collect():
        assert row.expected_grade == pytest.approx(row.label, abs=0.3)
        assert row.kept == (row.tail_probability >= 0.5) == (row.label >= 3)


def test_rejects_unseen_inflections_but_not_single_word_with_same_prefix(spark):
    # "Grumb" is a synthetic insult stem that takes different suffixes in each text.
    insults = [
        [f"grumb{suffix}" for suffix in words(1000 + i, 3 * (i % 2))]
        for i in range(100)
    ]
    texts = [
        " ".join([generate_text(i, 30), *insult]) for i, insult in enumerate(insults)
    ]
    labels_df = create_dataframe(
        spark, [(i, int(not insult)) for i, insult in enumerate(insults)], LABELS_SCHEMA
    )
    model = fit_grade_model(documents(spark, enumerate(texts)), labels_df)
    phrases = ["Grumbest, grumbing grumbly", "grumbleton Grumbleton, grumbleton!"]
    held_out_df = documents(
        spark, enumerate(f"{generate_text(200, 30)} {phrase}" for phrase in phrases)
    )
    graded_df = grade_documents(held_out_df, model, min_grade=1)
    assert to_multiset(graded_df.select("doc_id", "kept")) == to_multiset(
        [(0, False), (1, True)]
    )


def test_fit_is_independent_of_partitioning_and_respects_max_entries(reviews):
    docs_df, labels_df = reviews
    assert fit_grade_model(docs_df.repartition(5), labels_df) == fit_grade_model(
        docs_df, labels_df
    )
    assert len(fit_grade_model(docs_df, labels_df, max_entries=50).grades) == 1


@pytest.mark.parametrize(
    ("ratings", "grade"), [([], None), ([(903, 2), (900, 2), (904, None)], 2)]
)
def test_handles_edge_cases_and_fewer_than_two_grades(spark, ratings, grade):
    rows = [*EDGE_CASE_DOCUMENTS, (1, generate_text(1, 400_000))]
    model = fit_grade_model(
        documents(spark, rows), create_dataframe(spark, ratings, LABELS_SCHEMA)
    )
    graded_df = grade_documents(documents(spark, rows), model, min_grade=2)
    result_df = graded_df.select("doc_id", "expected_grade", "kept", "chunk")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, grade, bool(split(text)), "stray") for doc_id, text in rows
    )
    assert grade_documents(documents(spark, []), model, min_grade=2).collect() == []


def test_toxic_is_lowest_grade_regardless_of_quality(spark, tmp_path):
    cases = [
        (1, 1, TOXIC),
        (0, 1, TOXIC),
        (None, 1, TOXIC),
        (0, 0, JUNK),
        (0, None, JUNK),
    ]
    cases += [(1, 0, CLEAN), (1, None, None), (None, 0, None), (None, None, None)]
    rows = [
        (doc_id, quality, toxic) for doc_id, (quality, toxic, _) in enumerate(cases)
    ]
    labels_df = create_dataframe(spark, rows, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert to_multiset(read_quality_grades(spark, str(tmp_path))) == to_multiset(
        enumerate(grade for *_, grade in cases)
    )
    assert TOXIC < JUNK < CLEAN


def test_held_out_junk_and_toxic_documents_are_rejected(spark, large_dir):
    docs_df = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels_df = read_quality_grades(spark, large_dir)
    model = fit_grade_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    graded_df = grade_documents(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model, CLEAN
    )
    retention_rates = dict(
        graded_df.groupBy("label").agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        retention_rates[CLEAN] > 0.99
        and retention_rates[TOXIC] < 0.03
        and retention_rates[JUNK] < 0.03
    )
