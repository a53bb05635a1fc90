"""Test detection of synthetic benchmark questions, verbatim or with substituted parameters."""

import re

import pytest
from pyspark.sql.functions import lit

from scorekit.llm import queries
from scorekit.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from scorekit.llm.templates import template, tokens
from scorekit.operators import joins
from scorekit.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} and {1} walks {3} {4} every morning. "
    "How much farther does {5} walk than {6}?"
)
QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 2.5, "miles", "Alice", "Bob")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, generate_text(2, 60)),
    (3, "Which gas do plants absorb?"),
    (4, "Sort 5 3 8 1 9 2 7 4 6 0 11 15 13"),
    (5, "Yes"),
    (6, None),
    (7, ""),
    (None, generate_text(8, 20)),
]
CONTAMINATED_TEXTS = [
    QUESTION,
    QUESTION.lower(),
    QUESTION.upper().replace(" ", " \n "),
    QUESTION_TEMPLATE.format("Émile", "Zoe", "twelve", "1,000", "km", "Émile", "Zoe"),
    " ".join(generate_text(2, 60).split()[20:33]),
    "which gas do plants absorb",
    "sort: 5, 3, 8, 1, 9, 2, 7, 4, 6, 0, 11, 15, 13",
    generate_text(8, 20),
]
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Carl", "Dora", 4, 5, "km", "Erik", "Fay"),
    QUESTION_TEMPLATE.format("Carl", "Carl", 4, 5, "km", "Carl", "Carl"),
    " ".join(generate_text(2, 60).split()[20:32]),
    "Which gas do plants emit?",
    "Sort 1 2 3 4 5 6 7 8 9 10 11 12 13",
    "Yes",
]


@pytest.fixture
def benchmark(spark):
    return create_dataframe(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    ).withColumn("position", lit("x"))


def test_numbers_names_and_units_become_placeholders(spark):
    text = "If Zoë's 2nd car does 1,200.5km in two hours, THE mile 漢字"
    (actual,) = spark.range(1).select(template(tokens(lit(text)))).first()
    expected = (
        "if <name> s <num> nd car does <num> <unit> in <num> <unit> the mile 漢 字"
    )
    assert actual == expected.split()


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_flags_leaks_without_false_positives(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        f"{generate_text(100 + i, 30)} {text} {generate_text(200 + i, 30)}"
        for i, text in enumerate(CONTAMINATED_TEXTS + CLEAN_TEXTS)
    ]
    marked_df = mark_contaminated(documents(spark, enumerate(texts)), benchmark)
    assert to_multiset(marked_df.select("doc_id", "contaminated")) == to_multiset(
        (i, i < len(CONTAMINATED_TEXTS)) for i in range(len(texts))
    )


def test_reports_leak_span_and_changed_slot_count(spark, benchmark):
    leaks_df = find_leaks(
        documents(spark, [(1, f"as we saw {CONTAMINATED_TEXTS[3]}")]), benchmark
    )
    spans_df = leaks_df.select("item_id", "first_token", "n_tokens", "n_changed")
    assert to_multiset(spans_df) == to_multiset([(1, 3, 19, 8)])


@pytest.mark.parametrize(("item", "in_context"), [(0, (2, 27)), (3, (3, 25))])
def test_variants_with_different_token_counts_match_once(spark, item, in_context):
    variants = [
        QUESTION,
        QUESTION.replace("2.5", "twenty-five"),
        QUESTION.replace("2.5", "3/4"),
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Jean Luc", "3/4", "twenty-five", "km", "Mary Ann", "Jean Luc"
        ),
    ]
    texts = [
        *variants,
        f"Read This: Yesterday {variants[3]} Nobody knows.",
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Jean Luc", "1/2", "forty-two", "m", "Eva Lou", "Karl Otto"
        ),
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Mary Ann", "1/2", "forty-two", "m", "Mary Ann", "Mary Ann"
        ),
    ]
    benchmark_df = create_dataframe(
        spark, [(1, variants[item])], "item_id long, text string"
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert to_multiset(
        leaks_df.select("doc_id", "first_token", "n_tokens")
    ) == to_multiset([(0, 0, 19), (1, 0, 20), (2, 0, 20), (3, 0, 25), (4, *in_context)])


def test_number_list_is_not_treated_as_single_value(spark):
    item = "What is the sum of 5 3 8 1 9 2 7 4 6 0 11 15"
    benchmark_df = create_dataframe(spark, [(1, item)], "item_id long, text string")
    docs_df = documents(spark, [(1, item), (2, "What is the sum of 2 and 2?")])
    assert to_multiset(
        find_leaks(docs_df, benchmark_df).select("doc_id")
    ) == to_multiset([(1,)])


def test_verbatim_matching_is_case_insensitive(spark):
    items = ["Name the river that Anna crossed", "list the moons near Saturn"]
    case_variants = [
        "Name The River That Anna Crossed",
        "so please name the river that Anna crossed",
        "List the moons near Saturn.",
        "List The Moons Near Saturn",
        "LIST THE MOONS NEAR SATURN",
    ]
    clean_texts = ["Paint The Fence That Otto Built", "Watch The Boats Leave Harbour"]
    benchmark_df = create_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    clean_df = drop_contaminated(
        documents(spark, enumerate(case_variants + clean_texts)), benchmark_df
    )
    assert {row.text for row in clean_df.collect()} == set(clean_texts)


def test_handles_edge_case_rows(spark, benchmark):
    contaminated = [
        (None, QUESTION),
        (903, QUESTION),
        (903, QUESTION),
        (1, generate_text(1, 100_000) + " " + QUESTION),
    ]
    docs_df = documents(spark, [*EDGE_CASE_DOCUMENTS, *contaminated])
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_DOCUMENTS
    )
    assert mark_contaminated(docs_df, benchmark).where("contaminated").count() == len(
        contaminated
    )
    no_benchmark_df = mark_contaminated(docs_df, benchmark.limit(0))
    assert no_benchmark_df.where("NOT contaminated").count() == docs_df.count()
    assert mark_contaminated(documents(spark, []), benchmark).count() == 0


def test_detects_sample_leaks_without_python_udfs(spark, sample_dir):
    items = spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    marked_df = queries.benchmark_leaks(spark, sample_dir)
    actual = {row.doc_id for row in marked_df.collect() if row.contaminated}

    def get_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(*(get_ngrams(item.text) for item in items))
    assert (
        actual
        == {doc.doc_id for doc in docs if get_ngrams(doc.text) & benchmark_ngrams}
        != set()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(marked_df)
    )
