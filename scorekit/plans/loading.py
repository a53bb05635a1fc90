"""Queries that read, validate and store raw input."""

from pyspark.sql import DataFrame, SparkSession

from scorekit.jobs import upserts, validation
from scorekit.operators.partitioning import repartition_small_input
from scorekit.runtime import make_scratch_path
from scorekit.sources import line_formats, text_files
from scorekit.sources.line_formats import ALL_FORMATS, ELEMENTS, LineFormat, parse_lines
from scorekit.sources.tables import read_table
from scorekit.sources.text_files import read_landed_feed


def _read_parsed_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat, *keep: str
) -> DataFrame:
    parsed = parse_lines(
        repartition_small_input(read_landed_feed(spark, data_dir, line_format)),
        line_format,
    )
    return parsed.select("line_id", *keep, *line_format.schema.names)


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, lines and empty lines per feed and dataset, before filtering."""
    element_lines = read_landed_feed(spark, data_dir, ELEMENTS)
    return text_files.compute_dataset_sizes(
        [element_lines, read_table(spark, data_dir, "feed_lines")]
    )


def read_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed element lines, preserving their source line numbers."""
    elements = text_files.parse_elements(read_table(spark, data_dir, "element_lines"))
    return elements.select(
        "line_id", "page_id", "line_no", "dataset", *ELEMENTS.schema.names
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed building reading lines, dropping header rows anywhere in the file."""
    return _read_parsed_lines(spark, data_dir, line_formats.READINGS, "file_name")


def read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed connection lines, with or without the trailing outcome."""
    return _read_parsed_lines(spark, data_dir, line_formats.CONNECTIONS, "dataset")


def read_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed labelled point lines into a label and a feature vector."""
    return _read_parsed_lines(spark, data_dir, line_formats.LABELED_POINTS)


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed point lines into feature vectors."""
    return _read_parsed_lines(spark, data_dir, line_formats.POINTS)


def read_element_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse element text JSON files into one row per object, quarantining unreadable files."""
    files = read_table(spark, data_dir, "page_texts")
    return validation.validate_element_texts(
        files, make_scratch_path(spark, "unreadable_texts")
    )


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from all feeds, each with its rejection reason."""
    feeds = [
        (read_landed_feed(spark, data_dir, line_format), line_format)
        for line_format in ALL_FORMATS
    ]
    result = validation.quarantine_lines(
        feeds, make_scratch_path(spark, "quarantine_lines")
    )
    return result.rows.drop("file_name")


def merge_element_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed element files into the element table, replacing matching pages."""
    lines = read_table(spark, data_dir, "element_lines")
    existing_elements = read_table(spark, data_dir, "page_elements")
    return upserts.merge_elements(
        lines, make_scratch_path(spark, "merged_elements"), existing_elements
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score log into a table that keeps the latest score per model and element."""
    scores = read_table(spark, data_dir, "score_log")
    latest_scores = upserts.write_predictions(
        scores, make_scratch_path(spark, "predictions")
    )
    return latest_scores.select(
        "model", "element_id", "scored_at", "probability", "prediction"
    )
