"""Tests that text metrics match a Python reference and learned rules generalize to held-out data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from scorekit.llm import queries
from scorekit.llm.decision_lists import DecisionList, learn_decision_list
from scorekit.llm.quality_rules import apply_quality_rules, fit_quality_rules
from scorekit.llm.selection import sample_labelled_docs
from scorekit.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
    split,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_reference_for_edge_cases(spark):
    rng = np.random.default_rng(0)
    random_texts = [
        "".join(rng.choice([*"aab  \n\n\r\t#é\xa0"], size)) for size in range(300)
    ]
    half_repeated = " ".join(["x"] * 30 + [f"w{i}" for i in range(30)])
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(random_texts),
        (1, generate_text(1, 400_000)),
        (2, half_repeated),
    ]
    result_df = apply_quality_rules(documents(spark, rows), DecisionList(()))
    assert to_multiset(result_df.select(*BASE_COLUMNS)) == to_multiset(
        compute_expected_metrics(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed OR chunk <> 'stray'").count() == 0
    assert apply_quality_rules(documents(spark, []), DecisionList(())).collect() == []


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    true_labels = ((features["a"] > 0.6) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_decision_list(
        {name: values[:3000] for name, values in features.items()}, noisy_labels[:3000]
    )
    assert 2 <= len(rules.rules) <= 5

    held_out_rows = list(
        zip(*(values.tolist() for values in (*features.values(), true_labels)))
    )[3000:]
    held_out_df = create_dataframe(
        spark,
        held_out_rows,
        "a double, b double, c double, noise double, truth boolean",
    )
    assert (
        held_out_df.filter(rules.first_rule().isNotNull() == col("truth")).count()
        >= 0.985 * 3000
    )


@pytest.mark.parametrize("is_bad", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_uninformative_data(is_bad):
    assert (
        learn_decision_list({"a": np.ones(len(is_bad))}, np.array(is_bad, bool)).rules
        == ()
    )


def test_sample_respects_size_limit_and_skips_ambiguous_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, None), (3, "c"), (3, "d"), (4, "e"), (None, "f")]
    )
    label_rows = [(1, 1), (1, 0), (2, 1), (3, 1), (4, None), (None, 1), (9, 1)]
    labels_df = create_dataframe(spark, label_rows, "doc_id long, label int")
    assert to_multiset(
        sample_labelled_docs(docs_df, labels_df, 5, "doc_id", "text")
    ) == to_multiset([(1, 0, "a"), (2, 1, "")])
    assert sample_labelled_docs(docs_df, labels_df, 1, "doc_id", "text").count() == 1
    assert fit_quality_rules(docs_df, labels_df.limit(0)).rules == ()


def test_rules_reject_held_out_junk(spark, large_dir):
    docs_df = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS label"
    )
    rules = fit_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    result_df = apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    rejection_rates = dict(
        result_df.groupBy("label").agg(count("rule") / count("*")).collect()
    )
    assert rejection_rates[0] > 0.97 and rejection_rates[1] < 0.01


def test_query_computes_metrics_once_per_document_without_shuffle(spark, sample_dir):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.quality_rules(spark, sample_dir)
    assert to_multiset(result_df.select(*BASE_COLUMNS)) == to_multiset(
        compute_expected_metrics(*doc) for doc in docs
    )
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
