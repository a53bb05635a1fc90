"""Readers for raw lines and typed rows, from text files or landing tables.

Both sources yield the same columns: ``feed``, ``dataset``, ``file_name``, ``line_id`` and ``line``,
plus ``page_id`` for element files (one file per page).
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substr,
    when,
    xxhash64,
)

from scorekit.operators.ordering import with_row_number
from scorekit.runtime import make_scratch_path
from scorekit.sources import filesystem
from scorekit.sources.line_formats import (
    CONNECTIONS,
    ELEMENTS,
    LABELED_POINTS,
    POINTS,
    READINGS,
    LineFormat,
    parse_lines,
)
from scorekit.sources.tables import read_table, write_table

_URI_ROOT = r"^[^/]*(//[^/]*)?"
_EXTENSION = r"\.[^./]*(\.(gz|bz2|zst|lz4|snappy|deflate))?$"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory line by line. Fail if the path does not exist.

    ``line_id`` is unique and monotonically increasing within each file. It needs no shuffle, but
    has gaps and depends on how Spark splits the files, so it is not comparable between scans.
    """
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line"),
    )


def derive_page_id(spark: SparkSession, path: str, file_name: Column) -> Column:
    """Derive a page ID from a file's path relative to the input ``path``.

    The extension and any compression suffix are stripped, so ``a.b/17.txt`` and ``a.b/17.json.gz``
    get the same ID. The stem is hashed unless it is an integer in canonical form.
    """
    base_dir = filesystem.get_base_dir(spark, path)
    relative_path = substr(
        regexp_replace(file_name, _URI_ROOT, ""), lit(len(base_dir) + 1)
    )
    stem = regexp_replace(relative_path, _EXTENSION, "")
    numeric_id = stem.try_cast("bigint")
    return when(numeric_id.cast("string") == stem, numeric_id).otherwise(xxhash64(stem))


def scan_element_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`scan_lines` and add ``page_id``, which must be unique per file."""
    page_id = derive_page_id(spark, path, col("file_name"))
    files = spark.read.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS file_name"
    )
    pages = files.groupBy(page_id).agg(
        F.min("file_name").alias("a"), F.max("file_name").alias("b")
    )
    if collision := pages.filter("a <> b").first():
        raise ValueError(f"{collision.a} and {collision.b} name the same page")
    return scan_lines(spark, path).withColumn("page_id", page_id)


def scan_feed(spark: SparkSession, line_format: LineFormat, **paths: str) -> DataFrame:
    """Read a feed's files, given as ``dataset=path``, into a single DataFrame of lines."""
    scan_fn = scan_element_files if line_format.feed == ELEMENTS.feed else scan_lines
    dataset_dfs = [
        scan_fn(spark, paths[name]).withColumn("dataset", lit(name)) for name in paths
    ]
    return reduce(DataFrame.union, dataset_dfs).withColumn(
        "feed", lit(line_format.feed)
    )


def read_landed_feed(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Read a feed's lines from the ``element_lines`` or ``feed_lines`` table in ``data_dir``."""
    if line_format.feed == ELEMENTS.feed:
        return read_table(spark, data_dir, "element_lines").withColumns(
            {"feed": lit(ELEMENTS.feed), "file_name": col("page_id").cast("string")}
        )
    return read_table(spark, data_dir, "feed_lines").filter(
        col("feed") == line_format.feed
    )


def compute_dataset_sizes(feeds: Iterable[DataFrame]) -> DataFrame:
    """Count the files, lines and empty lines per feed and dataset, before any filtering."""
    columns = ("feed", "dataset", "file_name", "line")
    lines = reduce(DataFrame.union, [feed.select(*columns) for feed in feeds])
    return lines.groupBy("feed", "dataset").agg(
        count_distinct("file_name").alias("n_files"),
        count("*").alias("n_lines"),
        count_if(col("line") == "").alias("n_empty"),
    )


def parse_elements(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse element lines and add ``line_no``, the zero-based index among all of a page's lines."""
    return parse_lines(
        with_row_number(lines, ["page_id"], "line_id", "line_no"), ELEMENTS, strict
    )


def read_elements(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read page element files: ten fields separated by a comma and a space."""
    lines = scan_element_files(spark, path)
    # Row numbering scans the lines twice, so materialise them first to keep their IDs stable.
    return parse_elements(
        write_table(lines, make_scratch_path(spark, "element_lines")), strict
    )


def read_readings(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read HVAC reading files, dropping header lines wherever they occur."""
    return parse_lines(scan_lines(spark, path), READINGS, strict)


def read_connections(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read connection record files. The trailing ``outcome`` field is null when omitted."""
    return parse_lines(scan_lines(spark, path), CONNECTIONS, strict)


def read_labeled_points(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    size: int = LABELED_POINTS.vector_size,
) -> DataFrame:
    """Read space-separated lines of a 0/1 label followed by ``size`` features."""
    return parse_lines(
        scan_lines(spark, path), replace(LABELED_POINTS, vector_size=size), strict
    )


def read_points(
    spark: SparkSession, path: str, strict: bool = False, size: int = POINTS.vector_size
) -> DataFrame:
    """Read space-separated lines of ``size`` features."""
    return parse_lines(
        scan_lines(spark, path), replace(POINTS, vector_size=size), strict
    )
