"""Test that chunking heavily duplicated synthetic rows bounds chunk size and loses no rows."""

from collections import Counter

import pytest

from scorekit.llm.chunks import assign_chunks
from scorekit.llm.jaccard import SimilarityConfig, find_similar_groups
from scorekit.llm.packing import pack_documents
from scorekit.llm.repeats import remove_duplicate_substrings
from scorekit.llm.tokens import Encoding
from scorekit.sources.tables import create_dataframe
from tests.llm.corpus import to_multiset, documents, generate_text
from tests.llm.vocabularies import WORD_BPE, definition

TEXT = generate_text(-1, 40)
CHUNK_BYTES = 20_000


@pytest.mark.parametrize("n_sources", [1, 601])
def test_distributes_duplicate_rows_across_chunks(spark, n_sources):
    rows = [(i, generate_text(i, 40), 0) for i in range(600)]
    rows += [(doc_id, TEXT, i % n_sources) for doc_id in (7, None) for i in range(601)]
    docs_df = create_dataframe(spark, rows, "doc_id long, text string, source long")
    chunks_df, _ = assign_chunks(
        docs_df, "doc_id", "text", CHUNK_BYTES, carry=["source"]
    )
    actual = chunks_df.selectExpr(
        "doc_id", "string(text) AS text", "carried.source", "chunk"
    ).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(rows)
    chunk_sizes = Counter()
    for row in actual:
        chunk_sizes[row.chunk] += len(row.text.encode())
    assert max(chunk_sizes.values()) < 2 * CHUNK_BYTES


def test_deduplication_and_packing_handle_duplicates_across_chunks(spark):
    docs_df = documents(
        spark, [(7, TEXT), (None, TEXT)] * 150 + [(8, generate_text(8, 40))]
    )
    deduped_df = remove_duplicate_substrings(
        docs_df, chunk_bytes=CHUNK_BYTES
    ).selectExpr("doc_id", "string(kept)")
    assert to_multiset(deduped_df) == {
        (7, TEXT): 1,
        (7, ""): 149,
        (None, ""): 150,
        (8, generate_text(8, 40)): 1,
    }
    groups_df = find_similar_groups(docs_df, SimilarityConfig(chunk_bytes=CHUNK_BYTES))
    assert to_multiset(groups_df.select("doc_id", "component_id")) == {
        (7, 7): 150,
        (None, 7): 150,
        (8, 8): 1,
    }
    encoding = Encoding(definition(WORD_BPE), end_id=1, by_words=True)
    pieces = pack_documents(docs_df, encoding, pool_bytes=CHUNK_BYTES).collect()
    assert Counter(piece.doc_id for piece in pieces) == {7: 150, None: 150, 8: 1}
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
