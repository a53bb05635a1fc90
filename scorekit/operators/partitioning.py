"""Repartitioning for cases where Spark's default partitioning is a poor fit."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from scorekit.runtime import checkpoint_dataframe

# An input counts as small if its stored size per core is at most this many bytes.
SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20
MIN_BYTES_PER_TASK = 128 * 2**10
MIN_VALUES_PER_ITERATIVE_TASK = 2_000_000


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small, highly compressed input to use idle cores for expensive per-row work."""
    n_bytes = _estimate_size_bytes(rows)
    n_cores = _default_parallelism(rows)
    n_tasks = min(n_bytes // MIN_BYTES_PER_TASK, n_cores)
    if (
        n_tasks < 2
        or n_bytes > n_cores * SMALL_INPUT_BYTES_PER_CORE
        or rows.rdd.getNumPartitions() >= n_tasks
    ):
        return rows
    return rows.repartition(n_tasks)


def repartition_deterministically(rows: DataFrame, n_rows: int) -> DataFrame:
    """Partition and sort up to ``n_rows`` distinct rows by row hash, then checkpoint them.

    This makes seeded samples reproducible across clusters and storage layouts. Partition count
    and size grow at the same rate: 8 partitions for 100,000 rows, about 22,000 for a trillion.
    """
    row_hash = xxhash64(*rows.columns)
    partitioned = rows.repartition(1 + math.isqrt(n_rows // 2000), row_hash)
    return checkpoint_dataframe(partitioned.sortWithinPartitions(row_hash))


def coalesce_for_iterative_fit(vectors: DataFrame, n_values: int) -> DataFrame:
    """Coalesce small partitions so that task startup does not dominate an iterative fit."""
    return vectors.coalesce(1 + n_values // MIN_VALUES_PER_ITERATIVE_TASK)


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which for a scan comes from file sizes and runs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
