"""Streaming ingestion and scoring of page elements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from scorekit.domains.elements import TOKEN_FIELDS, is_title_candidate, title_candidates
from scorekit.models.storage import load_model
from scorekit.operators.datasets import filter_not_null
from scorekit.sources.line_formats import (
    ELEMENTS,
    filter_valid_rows,
    validate_lines,
    rejected_lines,
)
from scorekit.sources.schemas import ELEMENT, TABLES
from scorekit.streaming.sinks import start_append_sink, read_append_sink


def start_ingest(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid element lines to a typed table and quarantine the malformed ones.

    Both outputs are partitions of one sink, so each line is parsed once and each micro-batch
    commits to both atomically.
    """
    output = when(col("reason").isNull(), "elements").otherwise("quarantine")
    routed_df = validate_lines(lines, ELEMENTS).withColumn("output", output)
    return start_append_sink(routed_df, folder, interval, partition_by=["output"])


def _read_output(spark: SparkSession, folder: str, output: str) -> DataFrame:
    schema = f"{TABLES['element_lines'].toDDL()}, {ELEMENT.toDDL()}, reason string, output string"
    return (
        read_append_sink(spark, folder, schema)
        .filter(col("output") == output)
        .drop("output")
    )


def read_loaded_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed elements loaded by :func:`start_ingest`."""
    return filter_valid_rows(_read_output(spark, folder, "elements"))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by :func:`start_ingest`, with their rejection reasons."""
    return rejected_lines(_read_output(spark, folder, "quarantine"), ELEMENTS)


def read_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each page's loaded lines, rejected lines and title candidates."""
    lines = read_loaded_elements(spark, folder).unionByName(
        read_quarantine(spark, folder), allowMissingColumns=True
    )
    return lines.groupBy("page_id").agg(
        count_if(col("reason").isNull()).alias("n_loaded"),
        count("reason").alias("n_rejected"),
        count_if(is_title_candidate()).alias("n_candidates"),
    )


def start_title_scoring(
    elements: DataFrame, model_path: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Score incoming title candidates with the token model saved at ``model_path``."""
    model = load_model(elements.sparkSession, model_path)
    scored_df = model.score(title_candidates(filter_not_null(elements, TOKEN_FIELDS)))
    columns = ("element_id", "page_id", "probability", "prediction")
    return start_append_sink(scored_df.select(*columns), folder, interval)


def read_title_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores written by :func:`start_title_scoring`."""
    schema = "element_id bigint, page_id bigint, probability double, prediction double"
    return read_append_sink(spark, folder, schema)
