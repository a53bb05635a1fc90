"""Queries that turn typed rows into labels, feature texts and vectors."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from scorekit.domains import connections, elements, points, readings
from scorekit.functions.vectors import total
from scorekit.jobs.validation import validate_sparse_vectors
from scorekit.operators import categories, hashing
from scorekit.operators.datasets import filter_not_null, held_out_rows, training_rows
from scorekit.operators.ordering import with_row_number
from scorekit.operators.partitioning import repartition_small_input
from scorekit.runtime import run_concurrently, make_scratch_path
from scorekit.sources.schemas import LABELED_POINT_SIZE
from scorekit.sources.tables import read_table


def title_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-page row numbers and feature text to visible test-set elements that have text."""
    test_df = held_out_rows(read_table(spark, data_dir, "page_elements"))
    candidates = with_row_number(
        elements.title_candidates(test_df), ["page_id"], "element_id"
    )
    return candidates.select("element_id", "page_id", "id", "tag", "feature_text")


def overheating_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings to text examples, labelled by numeric and string temperature comparison."""
    deduplicated = readings.deduplicate_readings(
        read_table(spark, data_dir, "hvac_readings")
    )
    examples = readings.with_training_columns(deduplicated)
    return examples.select(
        "reading_id", "building_id", "system_info", "label", "label_as_text"
    )


def _union_categorical_sources(
    spark: SparkSession,
    data_dir: str,
    describe: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    def describe_source(name: str, table: str, fields: Sequence[str]) -> DataFrame:
        summary = describe(read_table(spark, data_dir, table), fields)
        return summary.select(lit(name).alias("source"), "*")

    element_summary, connection_summary = run_concurrently(
        spark,
        [
            partial(describe_source, "elements", "page_elements", elements.CATEGORICAL),
            partial(
                describe_source,
                "connections",
                "net_connections",
                connections.CATEGORICAL_FEATURES,
            ),
        ],
    )
    return element_summary.union(connection_summary)


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the value-to-code dictionary of every categorical feature from the training rows."""

    def build_dictionary(df: DataFrame, fields: Sequence[str]) -> DataFrame:
        return categories.build_category_dictionary(training_rows(df), fields)

    return _union_categorical_sources(spark, data_dir, build_dictionary)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often test rows contain category values absent from the training set."""
    return _union_categorical_sources(spark, data_dir, categories.unseen_categories)


def encode_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode page elements as labelled vectors, with category codes learned from training rows."""
    encoded = elements.encode(read_table(spark, data_dir, "page_elements"))
    return encoded.select("element_id", "dataset", "label", "features")


def encode_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode connections as labelled vectors.

    A missing outcome gets a default ``label`` and a null ``known_label``.
    """
    encoded = connections.encode(read_table(spark, data_dir, "net_connections"))
    return encoded.select(
        "connection_id", "dataset", "label", "known_label", "features"
    )


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid sparse points and return valid ones with sorted indices and no zeros."""
    sparse_points = read_table(spark, data_dir, "sparse_points")
    return validate_sparse_vectors(
        sparse_points, make_scratch_path(spark, "invalid_vectors")
    ).drop("dataset")


def unify_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union dense and sparse examples from the same feature space as dense vectors."""
    dense_points = read_table(spark, data_dir, "labeled_points")
    return points.union_as_dense(
        dense_points, read_table(spark, data_dir, "sparse_points"), LABELED_POINT_SIZE
    )


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the text of each system request into lower-case tokens."""
    tokenized = hashing.tokenize(
        read_table(spark, data_dir, "system_requests"), "system_info"
    )
    return tokenized.select(
        "request_id", "words", array_size("words").alias("n_tokens")
    )


def hash_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term frequencies over each document's full text."""
    documents = filter_not_null(read_table(spark, data_dir, "documents"), ["text"])
    hashed = hashing.hash_tokens(repartition_small_input(documents), "text")
    n_tokens = total(col("counts")).cast("bigint")
    return hashed.select("doc_id", n_tokens.alias("n_tokens"), "buckets", "counts")


def hash_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the nine features of each complete element into 100 term-frequency buckets."""
    complete_df = filter_not_null(
        read_table(spark, data_dir, "page_elements"), elements.FEATURES
    )
    hashed = hashing.hash_fields(elements.with_label(complete_df), elements.FEATURES)
    return hashed.select("element_id", "label", "buckets", "counts")
