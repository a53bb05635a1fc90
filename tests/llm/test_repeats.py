"""Tests that substring deduplication matches a brute-force sliding-window scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorekit.llm import suffix_array
from scorekit.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
)


def remove_repeats_brute_force(rows, width):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        )
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), spans, retained_bytes


def collect_results(df):
    return to_multiset(
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def build_corpus_with_repeats():
    rng = random.Random(1)
    passage = generate_text(1, 90)
    line = generate_text(2, 40).encode()[:95].decode(errors="ignore")
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a" * 5000),
        (2, "ab" * 700),
        (3, "a" * 99),
        (4, "a" * 100),
    ]
    rows.append((5, generate_text(5, 30_000) + passage))
    for doc_id in range(10, 200):
        start = rng.randrange(300)
        shared_text = rng.choice(
            [passage, line, passage[start : start + rng.randrange(80, 130)]]
        )
        rows.append(
            (
                doc_id,
                generate_text(doc_id, rng.randrange(30))
                + shared_text
                + generate_text(-doc_id - 1000, 9),
            )
        )
    rows += [(doc_id, passage) for doc_id in range(200, 300)]
    rng.shuffle(rows)
    return rows


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255, 2**20]), max_size=12),
        min_size=1,
        max_size=3,
    ),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 30),
    st.sampled_from([1, 7, 1000]),
)
def test_suffix_order_groups_equal_windows(
    patterns, pattern_indices, width, batch_size
):
    text = [
        symbol
        for index in pattern_indices
        for symbol in patterns[index % len(patterns)]
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "BATCH_SUFFIXES", batch_size)
        is_start = np.arange(len(text)) + width <= len(text)
        starts, is_first_in_group = suffix_array.group_equal_windows(
            np.array(text, np.int64), is_start, width
        )
    windows = [text[start : start + width] for start in starts]
    assert sorted(starts) == list(np.flatnonzero(is_start))
    assert windows == sorted(windows)
    assert list(is_first_in_group) == [
        i == 0 or windows[i] != windows[i - 1] for i in range(len(windows))
    ]


@pytest.mark.parametrize(
    ("width", "layout"),
    [
        (100, {}),
        (100, {"chunk_bytes": 9000, "copies_per_shard": 3}),
        (8, {"chunk_bytes": 50_000}),
        (33, {"chunk_bytes": 50_000, "copies_per_shard": 20}),
    ],
)
def test_matches_brute_force_regardless_of_chunking_and_sharding(spark, width, layout):
    rows = build_corpus_with_repeats()
    result_df = remove_duplicate_substrings(documents(spark, rows), width, **layout)
    assert collect_results(result_df) == to_multiset(
        remove_repeats_brute_force(rows, width)
    )


def test_matches_do_not_span_document_boundaries(spark):
    text = "".join(chr(33 + i % 90) + str(i) for i in range(60))[:120]
    rows = [(1, text[:60]), (2, text[60:]), (3, text)]
    assert {
        row.n_removed
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    } == {0}


def test_keeps_one_copy_of_passage_across_texts_with_same_doc_id(spark):
    passage = generate_text(1, 60)
    rows = [(7, f"A{passage}B"), (7, f"C{passage}D")]
    removed_counts = [
        row.n_removed
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    ]
    assert sorted(removed_counts) == [0, len(passage.encode())]


def test_whole_characters_preserves_valid_utf8_and_passthrough_columns(spark):
    passage = generate_text(3, 50)
    # In UTF-8, the characters before the passage share a last byte, and those after it share leading bytes.
    docs_df = documents(spark, [(1, f"é{passage}🙂"), (2, f"ĩ{passage}🙃")])
    row = (
        remove_duplicate_substrings(docs_df, whole_characters=True, carry=["chunk"])
        .filter("doc_id = 2")
        .first()
    )
    assert bytes(row.kept).decode() == "ĩ🙃"
    assert row.carried.chunk == "stray"


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_text_shuffle_is_reused_across_three_passes(spark, sample_dir):
    result_df = remove_duplicate_substrings(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).select("n_removed")
    result_df.collect()
    assert (
        get_executed_plan(result_df).split("Initial Plan")[0].count("ReusedExchange")
        == 2
    )
