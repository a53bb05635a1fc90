"""Jobs that validate raw input and quarantine malformed records to avoid silent data loss."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scorekit.domains.points import (
    canonicalize_sparse,
    filter_invalid_sparse,
    filter_valid_sparse,
)
from scorekit.jobs.output import JobOutput, JobResult
from scorekit.operators.datasets import TRAINING
from scorekit.operators.partitioning import repartition_small_input
from scorekit.sources.element_text import (
    validate_text_files,
    element_texts,
    filter_unreadable_files,
)
from scorekit.sources.line_formats import (
    LineFormat,
    validate_lines,
    get_feed_format,
    rejected_lines,
)
from scorekit.sources.tables import write_table
from scorekit.sources.text_files import compute_dataset_sizes, scan_feed


def quarantine_lines(
    feeds: Iterable[tuple[DataFrame, LineFormat]], output: str
) -> JobResult:
    """Write the malformed lines of all feeds to ``quarantine``; count them by feed and reason."""
    columns = ("feed", "file_name", "line_id", "dataset", "reason", "line")
    rejected = reduce(
        DataFrame.union,
        [
            rejected_lines(validate_lines(lines, line_format), line_format).select(
                *columns
            )
            for lines, line_format in feeds
        ],
    )
    job = JobOutput(rejected.sparkSession, output)
    quarantine = job.write("quarantine", rejected)
    counts: dict[str, dict[str, int]] = {}
    for feed, reason, n_lines in quarantine.groupBy("feed", "reason").count().collect():
        counts.setdefault(feed, {})[reason] = n_lines
    job.report("rejected", counts)
    return job.finish(quarantine)


def validate_sparse_vectors(points: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid sparse points and return the valid ones in canonical form."""
    write_table(filter_invalid_sparse(points), quarantine_path)
    return canonicalize_sparse(filter_valid_sparse(points))


def validate_element_texts(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine unreadable text files and return the objects parsed from the readable ones."""
    validated = validate_text_files(repartition_small_input(files))
    write_table(filter_unreadable_files(validated), quarantine_path)
    return element_texts(validated)


def load_feed_from_files(
    spark: SparkSession, feed: str, files: str, output: str, dataset: str = TRAINING
) -> JobResult:
    """Load a feed's text files into a typed table.

    ``feed`` is one of elements, readings, connections, labeled_points or points. Writes the
    ``rows`` and ``quarantine`` tables.
    """
    line_format = get_feed_format(feed)
    lines = scan_feed(spark, line_format, **{dataset: files})
    job = JobOutput(spark, output)
    job.report(
        "files", [sizes.asDict() for sizes in compute_dataset_sizes([lines]).collect()]
    )
    with job.intake(lines, line_format) as rows:
        written = job.write("rows", rows)
    return job.finish(written)
