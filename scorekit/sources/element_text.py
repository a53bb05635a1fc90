"""Readers for page element text, stored as one JSON array of objects per file.

A DataFrame of files has the columns ``page_id`` and ``body`` (the full file content).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    inline,
    lit,
    size,
    when,
)

from scorekit.functions.fields import parse_number
from scorekit.sources.text_files import derive_page_id

# Read offsets as strings because they may appear as 15, 15.0 or "15".
_OBJECTS_SCHEMA = (
    "array<struct<tag: string, offset_x: string, offset_y: string, text: string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EOF_MARKER = "end of the file"


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file or directory into one row per file. Raise if the path does not exist."""
    file_path = col("_metadata.file_path")
    return spark.read.text(path, wholetext=True).select(
        derive_page_id(spark, path, file_path).alias("page_id"),
        file_path.alias("file_name"),
        col("value").alias("body"),
    )


def validate_text_files(files_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``objects``, which is null unless it is a valid JSON array of objects.

    ``body`` is retained only for malformed files.
    """
    # By default, Spark accepts a single object as an array and ignores content after the first
    # value. Wrapping the body in an outer array with an EOF marker catches both cases.
    wrapped_json = concat(lit("["), "body", lit(f', [{{"text": "{_EOF_MARKER}"}}]]'))
    parsed = from_json(wrapped_json, f"array<{_OBJECTS_SCHEMA}>", _STRICT_JSON_OPTIONS)
    objects = get("_values", 0)
    eof_marker = get(get("_values", 1), 0)
    is_valid = (
        (size("_values") == 2)
        & (eof_marker["text"] == _EOF_MARKER)
        & forall(objects, lambda item: item.isNotNull())
    )
    # The explode prevents downstream filters from parsing the JSON again.
    return (
        files_df.withColumn("_values", explode(array(parsed)))
        .withColumn("objects", when(is_valid, objects))
        .withColumn("body", when(col("objects").isNull(), col("body")))
        .drop("_values")
    )


def filter_unreadable_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their original content."""
    return validated_df.filter(col("objects").isNull()).drop("objects")


def element_texts(validated_df: DataFrame) -> DataFrame:
    """Explode validated files into one row per object. Non-numeric offsets become null."""
    return validated_df.select("page_id", inline("objects")).withColumns(
        {
            offset_col: parse_number(col(offset_col))
            for offset_col in ("offset_x", "offset_y")
        }
    )


def read_element_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all valid JSON files at ``path`` into one row per object."""
    return element_texts(validate_text_files(scan_text_files(spark, path)))
