"""Tokenization and feature hashing into a fixed number of buckets. No operator here shuffles."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    pmod,
    size,
    transform,
    unwrap_udt,
    when,
    zip_with,
)

from scorekit.functions.literals import sql_name

TOKEN_BUCKETS = 262_144
FIELD_BUCKETS = 100


def tokenize(rows: DataFrame, text_col: str, output_col: str = "words") -> DataFrame:
    """Add the lower-case tokens of ``text_col``, split on each ASCII whitespace character.

    Leading and inner empty tokens are kept; trailing ones are dropped. Null text yields null.
    """
    tokenized = _tokenize_or_empty(rows, text_col, output_col)
    return tokenized.withColumn(
        output_col, when(col(text_col).isNotNull(), col(output_col))
    )


def _tokenize_or_empty(rows: DataFrame, text_col: str, output_col: str) -> DataFrame:
    filled = rows.withColumn("_text", coalesce(text_col, lit("")))
    return (
        Tokenizer(inputCol="_text", outputCol=output_col)
        .transform(filled)
        .drop("_text")
    )


def with_token_vector(
    rows: DataFrame, text_col: str, buckets: int = TOKEN_BUCKETS
) -> DataFrame:
    """Add ``features``, a sparse ``pyspark.ml`` vector of raw token counts; empty for null text."""
    hasher = HashingTF(inputCol="_terms", outputCol="features", numFeatures=buckets)
    return hasher.transform(_tokenize_or_empty(rows, text_col, "_terms")).drop("_terms")


def with_token_buckets(rows: DataFrame, text_col: str) -> DataFrame:
    """Add ``buckets``: each token's hash bucket, including duplicates; empty for null text."""
    repeated_buckets = zip_with(
        "buckets", "counts", lambda bucket, n: array_repeat(bucket, n.cast("int"))
    )
    return (
        hash_tokens(rows, text_col)
        .withColumn("buckets", flatten(repeated_buckets))
        .drop("counts")
    )


def with_integer_buckets(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``buckets`` like :func:`with_token_buckets`, with integer fields as the tokens."""
    return rows.withColumn("buckets", array(*map(integer_bucket, fields)))


def integer_bucket(field: str) -> Column:
    """Return the hash bucket of an integer field, or null if the value is null."""
    value = col(field).cast("bigint")
    return when(value.isNotNull(), pmod(F.hash(value), lit(TOKEN_BUCKETS)))


def hash_tokens(
    rows: DataFrame, text_col: str, buckets: int = TOKEN_BUCKETS
) -> DataFrame:
    """Hash the tokens of ``text_col``, adding ascending ``buckets`` and their ``counts``."""
    vector = unwrap_udt("features")
    array_cols = {"buckets": vector["indices"], "counts": vector["values"]}
    return (
        with_token_vector(rows, text_col, buckets)
        .withColumns(array_cols)
        .drop("features")
    )


def field_buckets(fields: Sequence[str], buckets: int = FIELD_BUCKETS) -> Column:
    """Return the hash bucket of each field cast to string, sorted ascending with duplicates."""
    hashes = [
        f"pmod(hash(CAST({sql_name(field)} AS STRING)), {buckets})" for field in fields
    ]
    return expr(f"sort_array(array({', '.join(hashes)}))")


def hash_fields(
    rows: DataFrame, fields: Sequence[str], buckets: int = FIELD_BUCKETS
) -> DataFrame:
    """Hash each row's ``fields``, adding ascending ``buckets`` and their ``counts``."""

    def count_occurrences(bucket: Column) -> Column:
        return float(len(fields)) - size(array_remove("_each", bucket))

    return (
        rows.withColumn("_each", field_buckets(fields, buckets))
        .withColumn("buckets", array_distinct("_each"))
        .withColumn("counts", transform("buckets", count_occurrences))
        .drop("_each")
    )
