"""Idempotent jobs that upsert a new batch into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorekit.domains.title_scores import current_scores
from scorekit.operators.joins import lookup, measure_table_bytes
from scorekit.operators.ordering import with_row_number
from scorekit.operators.partitioning import repartition_small_input
from scorekit.runtime import checkpoint_dataframe, make_scratch_path
from scorekit.sources.deliveries import AppendOnlyTable
from scorekit.sources.line_formats import (
    ELEMENTS,
    filter_valid_rows,
    validate_lines,
    rejected_lines,
)
from scorekit.sources.schemas import ELEMENT, TABLES
from scorekit.sources.tables import write_table
from scorekit.sources.text_files import scan_feed
from scorekit.sources.versioned import VersionedTable, shard_by_id_range

_ELEMENT_SHARDING = shard_by_id_range("element_id", width=2**22)
_ELEMENT_SPLIT_EXPR = "pmod(element_id DIV 16384, 8)"
_ELEMENT_COLUMNS = ("origin", "dataset", *ELEMENT.names)
_QUARANTINE_COLUMNS = ("page_id", "line_no", "dataset", "reason", "line")


def write_predictions(
    scores: DataFrame, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Upsert logged scores, keeping the latest score for each model and element.

    Returns the updated table. The result does not depend on how the log is split into batches.
    """
    spark = scores.sparkSession
    predictions = VersionedTable(
        spark, table, _ELEMENT_SHARDING, file_format, _ELEMENT_SPLIT_EXPR
    )
    predictions.upsert(current_scores(scores), current_scores)
    return predictions.read()


def merge_elements(
    lines: DataFrame, folder: str, measured: DataFrame | None = None
) -> DataFrame:
    """Upsert every page that has a valid line, replacing it in full, and return the updated table.

    ``folder`` holds the ``elements`` and ``quarantine`` tables. The first merge seeds the table
    with the ``measured`` elements; otherwise, only incoming pages are written. ``origin`` records
    how a page relates to the seed data: ``kept``, ``replaced`` or ``added``.
    """
    spark = lines.sparkSession
    table = AppendOnlyTable(spark, f"{folder}/elements")
    validated = write_table(
        validate_lines(repartition_small_input(lines), ELEMENTS),
        make_scratch_path(spark, "delivery"),
    )
    # Line numbers within a file are stable across scans, whereas line ids are not.
    numbered = with_row_number(
        validated.drop(*ELEMENT.names), ["page_id"], "line_id", "line_no"
    )
    rejected = rejected_lines(numbered, ELEMENTS).select(*_QUARANTINE_COLUMNS)
    AppendOnlyTable(spark, f"{folder}/quarantine").add(rejected)

    if measured is not None and not table.exists:
        table.add(
            _to_table_schema(measured.withColumn("origin", lit("kept")), "element_id")
        )
    updates = filter_valid_rows(validated)
    if table.exists:
        seed_pages = (
            table.read_all()
            .filter("origin <> 'added' AND position = 0")
            .select("page_id")
        )
        replaced = (
            updates.select("page_id")
            .distinct()
            .join(seed_pages, "page_id", "left_semi")
        )
        origins = checkpoint_dataframe(replaced.withColumn("origin", lit("replaced")))
        updates = lookup(
            updates, origins, ["page_id"], measure_table_bytes(origins), "line_id"
        )
        updates = updates.fillna({"origin": "added"})
    else:
        updates = updates.withColumn("origin", lit("added"))
    table.add(_to_table_schema(updates, "line_id"))
    return read_merged_elements(spark, folder)


def read_merged_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of every page that has been merged into ``folder``."""
    return AppendOnlyTable(spark, f"{folder}/elements").read_newest(
        "page_id", row_id="position"
    )


def read_merge_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated malformed lines from all merges into ``folder``."""
    return (
        AppendOnlyTable(spark, f"{folder}/quarantine")
        .read_all()
        .drop("delivery")
        .distinct()
    )


def compact_elements(spark: SparkSession, folder: str) -> None:
    """Rewrite an element table without superseded page versions to speed up reads."""
    latest = read_merged_elements(spark, folder)
    AppendOnlyTable(spark, f"{folder}/elements").add(latest, supersede=True)


def _to_table_schema(elements: DataFrame, order_column: str) -> DataFrame:
    projected = elements.select("page_id", order_column, *_ELEMENT_COLUMNS)
    numbered = with_row_number(projected, ["page_id"], order_column, "position")
    return numbered.select("page_id", "position", *_ELEMENT_COLUMNS)


def merge_elements_from_files(
    spark: SparkSession, files: str, dataset: str, folder: str, measured: str = ""
) -> DataFrame:
    """Upsert element files into an element table, optionally seeded from a Parquet table."""
    seed_elements = (
        spark.read.schema(TABLES["page_elements"]).parquet(measured)
        if measured
        else None
    )
    return merge_elements(
        scan_feed(spark, ELEMENTS, **{dataset: files}), folder, seed_elements
    )


def write_predictions_from_files(
    spark: SparkSession, scores: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Upsert a Parquet batch of logged scores into a prediction table."""
    batch = spark.read.schema(TABLES["score_log"]).parquet(scores)
    return write_predictions(batch, table, file_format)
