"""Tests that token IDs match the reference tokenizer and round-trip through the token store."""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scorekit.llm import tokens
from scorekit.llm.arrays import RaggedArray
from scorekit.llm.elias_fano import EliasFano
from scorekit.llm.token_store import Shard, read_token_store, write_token_store
from scorekit.llm.tokens import Encoding
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tests.llm.vocabularies import (
    BYTE_BPE,
    WORD_BPE,
    definition,
    get_reference_token_ids,
)
from tests.support import settings as spark_settings

FRAGMENTS = [
    *" \n\t\r.,!'aZs1é́\xa0\x85 \x1cΣ漢🙂",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = Encoding(definition(name), 7, by_words=True).encode(
        RaggedArray.of_bytes(pa.array(texts))
    )
    assert [ids.tolist() for ids in encoded] == [
        get_reference_token_ids(name, text, 7) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 5000)
    encoding = Encoding(definition(BYTE_BPE), 0, by_words=True)
    for seed in range(5):
        text = generate_text(seed, 1000)
        assert encoding.encode(RaggedArray.of_bytes(pa.array([text])))[
            0
        ].tolist() == get_reference_token_ids(BYTE_BPE, text, 0)


def test_per_word_encoding_rejects_context_dependent_tokenizer():
    tokenizer_config = json.loads(definition(BYTE_BPE))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="by_words=False"):
        Encoding(json.dumps(tokenizer_config), 0, by_words=True).encode(
            RaggedArray.of_bytes(pa.array(["a"]))
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)), st.sampled_from([1, 700])
)
def test_elias_fano_random_access_returns_original_values(values, n_copies):
    values = sorted(values * n_copies)
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert encoded.at(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    encoded = EliasFano.of(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < np.log2(1000) + 2.25
    with pytest.raises(IndexError):
        encoded.at([len(offsets)])
    with pytest.raises(ValueError, match="descend"):
        EliasFano.of(offsets[::-1])


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_documents_round_trip_across_shards(spark, tmp_path, end_id):
    rows = [*EDGE_CASE_DOCUMENTS, (903, "another"), (0, generate_text(0, 150_000))]
    rows += [
        (doc_id * 7 % 9001 + 1000, generate_text(doc_id, 3)) for doc_id in range(9000)
    ]
    encoding = Encoding(definition(BYTE_BPE), end_id, by_words=end_id == 0)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": end_id == 0}
    ):
        manifest_df = write_token_store(documents(spark, rows), str(tmp_path), encoding)
    assert manifest_df.count() > 1 or end_id == 0

    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode()))
    expected_ids = [get_reference_token_ids(BYTE_BPE, text, end_id) for _, text in rows]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert to_multiset(read_token_store(spark, str(tmp_path))) == to_multiset(
        (row[0], offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for row, offset, token_ids in zip(rows, offsets, expected_ids)
    )


def test_shard_reads_single_document_and_detects_truncation(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 9)) for doc_id in range(5)]
    )
    write_token_store(docs_df, str(tmp_path), Encoding(definition(BYTE_BPE), 0))
    (path,) = tmp_path.glob("*.tokens")
    shard = Shard(pa.BufferReader(path.read_bytes()))
    assert shard.token_ids(3, 4)[0].tolist() == get_reference_token_ids(
        BYTE_BPE, generate_text(3, 9), 0
    )
    path.write_bytes(path.read_bytes()[2:])
    with pytest.raises(PythonException, match="not a complete shard"):
        read_token_store(spark, str(tmp_path)).count()


def test_empty_table(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), Encoding(definition(BYTE_BPE), 0)
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0
