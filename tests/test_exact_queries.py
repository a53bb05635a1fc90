"""Compare each query that has reference SQL against the result of running that SQL in DuckDB."""

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from scorekit.plans.catalog import named_queries
from scorekit.runtime import run_concurrently
from tests.support import assert_same_rows, assert_scalable_plan, run_duckdb_query

QUERIES = named_queries()


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


EXACT_QUERIES = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def assert_matches_reference(data_dir: str) -> None:
        expected = run_duckdb_query(data_dir, get_reference_sql(name))
        actual_df = QUERIES[name](spark, data_dir)
        assert actual_df.columns == [column[0] for column in expected.description]
        assert_same_rows(actual_df.collect(), expected.fetchall())
        assert_scalable_plan(actual_df)

    run_concurrently(
        spark,
        [
            partial(assert_matches_reference, path)
            for path in (sample_dir, awkward_dir, empty_dir)
        ],
    )
