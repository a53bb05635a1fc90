"""Batch and streaming access to Parquet tables, and DataFrame creation from local rows."""

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorekit.sources import filesystem
from scorekit.sources.schemas import TABLES


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables declared in :mod:`scorekit.sources.schemas`."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read a declared table as a stream of its existing and newly arriving files.

    A backlog is processed in micro-batches of about ``max_batch_bytes``, which limits the work
    lost if the query stops.
    """
    path = get_table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs; this glob matches just the file.
        path = get_table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    rows.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df
