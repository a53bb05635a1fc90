"""Partial sums computed per partition with NumPy and merged by Spark."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from scorekit.models.kernels import to_coordinate_matrix


def sum_batch_summaries(
    rows: DataFrame, summary_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``summary_fn`` to each Arrow batch of ``rows`` and sum the fixed-shape results.

    Only partial sums are shuffled, and the driver collects at most one summary's worth of data.
    """
    zeros = summary_fn(
        pa.RecordBatch.from_pylist([], to_arrow_schema(rows.schema))
    ).astype(float)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summary_fn, batches), zeros)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": total.ravel()[nonzero_indices]}
        )

    partial_sums_df = rows.mapInArrow(sum_partition, "cell bigint, total double")
    result = zeros.copy()
    for flat_index, total in partial_sums_df.groupBy("cell").sum("total").collect():
        result.flat[flat_index] = total
    return result


def sum_dense_summaries(
    df: DataFrame, size: int, summary_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``summary_fn`` over batches of dense ``features``, passed with one sample per column."""
    features_df = df.select("features")
    return sum_batch_summaries(
        features_df,
        lambda batch: summary_fn(to_coordinate_matrix(batch.column(0), size)),
    )
