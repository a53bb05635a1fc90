"""Tests that each pipeline stage changes only the documents it targets."""

from pathlib import Path

import pytest

import corpus_pipeline
from scorekit.llm.tables import DOCUMENT_COLUMNS
from scorekit.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.llm.vocabularies import WORD_BPE, get_reference_token_ids

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(1001, 60)
QUESTION = generate_text(1002, 15)
CLEAN_DOCUMENTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(40)}
LOW_QUALITY_DOCUMENTS = {
    doc_id: generate_text(doc_id, 80).replace(" ", "$$$ ") for doc_id in range(40, 60)
}
INJECTED_DOCUMENTS = {
    60: CLEAN_DOCUMENTS[1],
    61: CLEAN_DOCUMENTS[2] + " one more",
    62: f"{generate_text(62, 100)}:{PASSAGE}",
    63: f"{generate_text(63, 100)};{PASSAGE}",
    64: f"{generate_text(64, 100)} {QUESTION}",
}


def create_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return create_dataframe(spark, full_rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in CLEAN_DOCUMENTS), 0) for doc_id in range(10, 55)]
    tables = {
        "documents": create_documents_df(
            spark,
            (CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS | INJECTED_DOCUMENTS).items(),
        ),
        "labels": create_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_dataframe(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_run_applies_all_stages_and_reuses_completed_output(spark, data_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))

    def read_stage_texts(stage):
        stage_df = spark.read.parquet(str(tmp_path / stage))
        assert stage_df.columns == list(DOCUMENT_COLUMNS)
        assert stage_df.filter("n_chars <> length(text) OR source <> 'web'").isEmpty()
        return dict(stage_df.select("doc_id", "text").collect())

    expected = CLEAN_DOCUMENTS | INJECTED_DOCUMENTS
    assert read_stage_texts("quality_classifier") == expected
    del expected[60], expected[61]
    assert read_stage_texts("jaccard_join") == expected
    expected[63] = expected[63].removesuffix(PASSAGE)
    assert read_stage_texts("suffix_dedup") == expected
    del expected[64]
    assert read_stage_texts("decontamination") == expected
    n_tokens = {
        doc_id: len(get_reference_token_ids(WORD_BPE, text, 1))
        for doc_id, text in expected.items()
    }
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == n_tokens

    output_paths = set(Path(tmp_path).rglob("*"))
    assert to_multiset(
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    ) == to_multiset(packed_df)
    assert set(Path(tmp_path).rglob("*")) == output_paths


def test_run_resumes_without_overwriting_partial_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    partial_file = tmp_path / "packing" / "part-0.parquet"
    partial_file.parent.mkdir()
    # Simulate a file truncated by an interrupted run.
    partial_file.write_bytes(b"PAR1")
    for _ in range(2):
        packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
        assert {row.doc_id for row in packed_df.collect()} == set(
            CLEAN_DOCUMENTS | LOW_QUALITY_DOCUMENTS | INJECTED_DOCUMENTS
        )
    assert {path.name for path in tmp_path.iterdir()} == {"packing", "packing-2"}
    assert partial_file.read_bytes() == b"PAR1"


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [row for row in EDGE_CASE_DOCUMENTS if split(row[1])]),
        ("jaccard_join", list(dict.fromkeys(EDGE_CASE_DOCUMENTS))),
        ("suffix_dedup", list(dict.fromkeys(EDGE_CASE_DOCUMENTS))),
        ("decontamination", EDGE_CASE_DOCUMENTS),
        ("packing", EDGE_CASE_DOCUMENTS),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, stage, kept):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    result_df = run_stage(spark, docs_df, data_dir)
    empty_df = run_stage(spark, docs_df.limit(0), data_dir)
    columns = ["doc_id"] if stage == "packing" else ["*"]
    assert to_multiset(result_df.select(*columns)) == to_multiset(
        create_documents_df(spark, kept).select(*columns)
    )
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
