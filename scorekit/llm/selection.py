"""Helpers for joining small tables of results, labels and patterns to a corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from scorekit.llm.chunks import row_key
from scorekit.operators.joins import broadcast_if_small
from scorekit.runtime import checkpoint_dataframe

ROW_KEYS = ("doc_id", "row_key")
_NUM_SALTS = 1024


def to_keyed_docs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return ``doc_id, row_key, text``, replacing null text with an empty string."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        row_key(id_column, text_column).alias("row_key"),
        coalesce(col(text_column).cast("string"), lit("")).alias("text"),
    )


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_column: str,
    **values: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add per-group aggregates (min, max or sum) to each row, using salting to handle skew.

    Rows are salted by ``salt_column``, so only a group's partial aggregates go to a single task.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_column), lit(_NUM_SALTS)))
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in values.items()]
    )
    window = Window.partitionBy(key)
    final_aggs = {
        name: agg_func(col(name)).over(window) for name, (agg_func, _) in values.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "_salt"]).drop(
        "_salt"
    )


def join_row_results(
    docs: DataFrame, results: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Left-join ``results`` on ``doc_id, row_key`` and return ``doc_id`` and the result columns."""
    doc_keys = to_keyed_docs(docs, id_column, text_column).select(
        struct(*ROW_KEYS).alias("row")
    )
    keyed_results = results.withColumn("row", struct(*ROW_KEYS)).drop(*ROW_KEYS)
    return doc_keys.join(keyed_results, "row", "left").select(
        "row.doc_id", *results.drop(*ROW_KEYS).columns
    )


def drop_listed_rows(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop rows whose ``doc_id, row_key`` appears in ``keys``. Reads ``keys`` twice."""
    return _join_on_row_keys(docs, keys, id_column, text_column, "left_anti").select(
        "whole.*"
    )


def select_distinct_listed_rows(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Keep one row for each ``doc_id, row_key`` that appears in ``keys``. Reads ``keys`` twice."""
    matched = _join_on_row_keys(docs, keys, id_column, text_column, "left_semi")
    min_hash_row = min_by("whole", xxhash64(to_json("whole")))
    return matched.groupBy("row").agg(min_hash_row.alias("whole")).select("whole.*")


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``doc_id, label, text`` for up to ``max_examples`` documents, sampled by hash.

    ``labels`` has the columns ``doc_id`` and ``label``; nulls in either are skipped. Conflicting
    labels resolve to the minimum. Ids shared by multiple documents are ambiguous and excluded.
    """
    keyed_docs = to_keyed_docs(docs, id_column, text_column)
    resolved_labels = (
        labels.groupBy("doc_id").agg(F.min("label").alias("label")).dropna()
    )
    unique_ids = keyed_docs.groupBy("doc_id").count().filter("count = 1")
    matched = resolved_labels.join(unique_ids, "doc_id", "left_semi")
    sampled = checkpoint_dataframe(
        matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return keyed_docs.join(broadcast(sampled), "doc_id").select(
        "doc_id", "label", "text"
    )


def _join_on_row_keys(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    join_key = struct(
        col(id_column).cast("long").alias("doc_id"),
        row_key(id_column, text_column).alias("row_key"),
    )
    lookup = broadcast_if_small(keys.select(struct(*ROW_KEYS).alias("row")))
    return docs.select(join_key.alias("row"), struct("*").alias("whole")).join(
        lookup, "row", how
    )
