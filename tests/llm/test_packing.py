"""Test that sequence packing emits each token once, respects capacity and needs little padding."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorekit.llm import queries
from scorekit.llm.differencing import balance_bins, pack_bins
from scorekit.llm.packing import pack_documents, build_padded_sequences
from scorekit.llm.tokens import Encoding
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tests.llm.vocabularies import WORD_BPE, definition, get_reference_token_ids


def reference_karmarkar_karp(sizes, n_bins):
    partials = [[0] * (n_bins - 1) + [size] for size in sizes]
    while len(partials) > 1:
        partials.sort(key=lambda bin_sums: bin_sums[-1] - bin_sums[0])
        left, right = partials.pop(), partials.pop()
        partials.append(sorted(map(sum, zip(left, reversed(right)))))
    return partials[0]


@pytest.mark.parametrize("n_windows", [2, 3, 7, 60])
def test_bin_sums_match_reference_karmarkar_karp(n_windows):
    for seed in range(20):
        sizes = np.random.default_rng(seed).integers(1, 10**12, 40)
        bin_sums = np.bincount(balance_bins(sizes, n_windows), sizes, n_windows)
        assert sorted(bin_sums) == reference_karmarkar_karp(sizes.tolist(), n_windows)


def test_bin_count_increases_when_capacity_is_exceeded():
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(pack_bins(sizes, 16), sizes)) == [14, 16]
    assert sorted(np.bincount(pack_bins(sizes, 15), sizes)) == [8, 11, 11]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), max_size=80))
def test_bins_are_nonempty_and_within_capacity(sizes):
    bin_sums = np.bincount(pack_bins(np.array(sizes, np.int64), 100), sizes)
    assert ((bin_sums > 0) & (bin_sums <= 100)).all()


def test_packs_edge_case_documents_across_pools_without_losing_tokens(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (0, generate_text(0, 30_000)), (1, "a " * 95)]
    rows += [(doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(2, 300)]
    encoding = Encoding(definition(WORD_BPE), 1, by_words=True)
    pieces_df = pack_documents(
        documents(spark, rows), encoding, 96, pool_bytes=40_000
    ).cache()

    expected = []
    for doc_id, text in rows:
        ids = np.array(get_reference_token_ids(WORD_BPE, text, 1), "<u4")
        expected += [
            (doc_id, start, ids[start : start + 96].tobytes(), len(ids))
            for start in range(0, len(ids), 96)
        ]
    assert to_multiset(
        pieces_df.select("doc_id", "start", "token_ids", "doc_tokens")
    ) == to_multiset(expected)

    sequences = defaultdict(bytes)
    for piece in pieces_df.orderBy("offset").collect():
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.token_ids),
        )
        sequences[piece.sequence_id] += piece.token_ids
    for row in build_padded_sequences(pieces_df, 96, pad_id=258).collect():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        assert n_padding >= 0
        assert row.token_ids == sequences.pop(row.sequence_id) + b"\2\1\0\0" * n_padding
    assert not sequences
    pieces_df.unpersist()
    assert pack_documents(documents(spark, []), encoding).count() == 0


def test_sample_sequences_are_nearly_full(spark, sample_dir):
    lengths = (
        queries.packed_pieces(spark, sample_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    assert max(row[1] for row in lengths) == 2048
    assert np.mean([row[1] for row in lengths]) > 0.97 * 2048
