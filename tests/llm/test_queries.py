"""Tests that corpus queries with a SQL equivalent match the DuckDB results."""

import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest

from scorekit.llm import queries, queries_sql
from scorekit.llm.token_store import read_token_store
from scorekit.llm.warc import write_archives
from tests.llm.corpus import to_multiset, pages, generate_text
from tests.llm.vocabularies import BYTE_BPE, get_reference_token_ids


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(sql).fetchall()


@pytest.mark.parametrize("name", ["warc_roundtrip", "suffix_dedup", "jaccard_join"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_duckdb_query(sample_dir, getattr(queries_sql, name.upper()))
    assert to_multiset(getattr(queries, name)(spark, sample_dir)) == to_multiset(
        expected
    )


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text in run_duckdb_query(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        token_ids = np.array(get_reference_token_ids(BYTE_BPE, text, 0), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(queries.token_roundtrip(spark, sample_dir)) == to_multiset(
        expected
    )


def test_readme_example_runs(spark, tmp_path):
    rows = [
        (i, f"http://a.test/{i}", f"<nav>{i}</nav><p>{generate_text(i % 3, 60)}")
        for i in range(5)
    ]
    write_archives(pages(spark, rows), str(tmp_path / "archives"))
    readme = Path(queries.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example.replace('"crawl/', f'"{tmp_path}/'), {"spark": spark})
    assert read_token_store(spark, str(tmp_path / "tokens")).count() == 3
