"""Helpers for running NumPy code on Arrow batches and groups.

Each helper takes a function that returns columns by name. Missing columns are filled with nulls.
"""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorekit.llm.arrays import RaggedArray

Columns = Mapping[str, Any]

# UDFs allocate several per-byte or per-word NumPy arrays, so text is sliced to limit memory use.
SLICE_BYTES = 2 * 2**20


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def apply_text_udf(
    spark: SparkSession,
    column: str,
    func: Callable[[RaggedArray], Columns],
    schema: str,
) -> Column:
    """Apply ``func`` to a text column in slices and return the results as a struct column."""
    build_table = _table_builder(spark, schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        tables = [
            build_table(func(batch))
            for batch in RaggedArray.of_bytes(texts).slices(SLICE_BYTES)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    # Spark would inline a deterministic UDF into every filter on its result and re-evaluate it.
    return arrow_udf(process_texts, StructType.fromDDL(schema)).asNondeterministic()(
        to_utf8_bytes(column)
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's record batches through ``func``."""
    build_table = _table_builder(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from build_table(columns).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    build_table = _table_builder(rows.sparkSession, schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: build_table(func(group)), schema
    )


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func`` per key in ``left``. Group sizes must be bounded."""
    build_table = _table_builder(left.sparkSession, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return build_table(func(left_group, right_group) if len(left_group) else {})

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def _table_builder(
    spark: SparkSession, schema: StructType | str
) -> Callable[[Columns], pa.Table]:
    _add_package_to_worker_path(spark)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return partial(_to_arrow_table, to_arrow_schema(schema))


def _to_arrow_table(schema: pa.Schema, columns: Columns) -> pa.Table:
    nulls = pa.nulls(max(map(len, columns.values()), default=0))
    return pa.table({name: columns.get(name, nulls) for name in schema.names}, schema)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Make an uninstalled checkout importable on workers. Remote workers need ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
