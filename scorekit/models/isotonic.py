"""Per-group probability calibration using isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each range
partition of the probabilities is therefore pooled in its own task, and only the few remaining
blocks are shuffled for a final merge per group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from scorekit.models.kernels import pool_adjacent_violators
from scorekit.operators.joins import lookup, measure_table_bytes
from scorekit.runtime import checkpoint_dataframe

ROWS_PER_TASK = 500_000


def recalibrate(scored: DataFrame, group_col: str, row_id: str) -> DataFrame:
    """Add ``calibrated``, the isotonic regression of the 0/1 ``label`` on ``probability``.

    The fit is exact on each group's labelled rows, linearly interpolated between their
    probabilities and constant outside that range. It is null for groups without labels.
    """
    scored = checkpoint_dataframe(scored)
    n_salts = ceil(count("*") / ROWS_PER_TASK).alias("_parts")
    sizes = checkpoint_dataframe(scored.groupBy(group_col).agg(n_salts))
    salted = lookup(
        scored, sizes, [group_col], measure_table_bytes(sizes), row_id
    ).select(*scored.columns, pmod(xxhash64(row_id), "_parts").alias("_part"))
    salt = explode(sequence(lit(0), col("_parts") - 1))
    blocks = (
        _fit_isotonic_blocks(scored, group_col)
        .join(sizes, group_col)
        .withColumn("_part", salt)
    )

    def interpolate(rows: pa.Table, group_blocks: pa.Table) -> pa.Table:
        calibrated = pa.nulls(len(rows), pa.float64())
        if len(group_blocks):
            group_blocks = group_blocks.sort_by("low")
            knots = np.column_stack([group_blocks["low"], group_blocks["high"]]).ravel()
            rates = np.repeat(
                np.divide(group_blocks["n_positive"], group_blocks["n_rows"]), 2
            )
            calibrated = pa.array(np.interp(rows["probability"], knots, rates))
        return rows.drop_columns("_part").append_column("calibrated", calibrated)

    cogrouped = salted.groupBy(group_col, "_part").cogroup(
        blocks.groupBy(group_col, "_part")
    )
    return cogrouped.applyInArrow(
        interpolate, f"{scored.schema.toDDL()}, calibrated double"
    )


def _fit_isotonic_blocks(scored: DataFrame, group_col: str) -> DataFrame:
    counts = (
        scored.filter("label IS NOT NULL")
        .groupBy(
            group_col, col("probability").alias("low"), col("probability").alias("high")
        )
        .agg(
            count("*").alias("n_rows"), count_if(col("label") == 1).alias("n_positive")
        )
    )

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooled = []
        for batch in batches:
            pooled = pool_adjacent_violators(
                pa.Table.from_batches([*pooled, batch])
            ).to_batches()
        yield from pooled

    partial_blocks = counts.orderBy(group_col, "low").mapInArrow(
        pool_partition, counts.schema
    )
    return partial_blocks.groupBy(group_col).applyInArrow(
        lambda blocks: pool_adjacent_violators(blocks.sort_by("low")), counts.schema
    )
