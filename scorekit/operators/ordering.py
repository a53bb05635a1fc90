"""Skew-tolerant row numbers, running totals and top-N rows per group.

A plain window sorts each group in a single task. Here a group is split into ordered blocks that
are sorted independently, and only the block sums are combined across the group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from scorekit.functions.literals import sql_name
from scorekit.runtime import checkpoint_dataframe

# Bit offsets at which a unique 64-bit id is split. For any id distribution, a block has at most
# 2^16 rows and a window over block sums at most 2^24.
_ID_BLOCK_SHIFTS = {"_region": 40, "_block": 16}


def with_row_number(
    rows: DataFrame, partition_by: Sequence[str], order_by: str, output_col: str = "id"
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, ordered by an integer unique in the group.

    ``rows`` is scanned twice, once for its keys only, and shuffled once.
    """
    sort_key = f"CAST({sql_name(order_by)} AS BIGINT)"
    block_exprs = [
        f"shiftright({sort_key}, {bits}) AS {block}"
        for block, bits in _ID_BLOCK_SHIFTS.items()
    ]
    with_blocks = rows.selectExpr("*", *block_exprs, "1L AS _one")
    numbered = _exclusive_prefix_sums(
        with_blocks, partition_by, [*_ID_BLOCK_SHIFTS, order_by], {"_one": output_col}
    )
    return numbered.drop(*_ID_BLOCK_SHIFTS, "_one")


def with_running_totals(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    total_cols: Mapping[str, str],
) -> DataFrame:
    """For each ``column: name`` in ``total_cols``, add the sum over the group's preceding rows.

    ``order_by`` may have any sortable type but must be unique in the group, as it is after
    aggregating by it. Blocks are Spark's range partitions. Their bounds come from a random sample,
    so the rows are checkpointed to prevent a retried task from seeing different bounds.
    """
    partitioned = rows.repartitionByRange(*partition_by, order_by)
    with_blocks = checkpoint_dataframe(
        partitioned.withColumn("_block", spark_partition_id())
    )
    return _exclusive_prefix_sums(
        with_blocks, partition_by, ["_block", order_by], total_cols
    ).drop("_block")


def _exclusive_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    total_cols: Mapping[str, str],
) -> DataFrame:
    """Compute exclusive prefix sums, ordered by ``levels`` from coarsest to finest.

    Each block's starting offset is unioned in as an extra first row of its window to avoid a join.
    """
    *block_cols, order_col = levels
    group_cols = [sql_name(name) for name in (*keys, *block_cols)]
    aliases = {sql_name(column): sql_name(name) for column, name in total_cols.items()}
    window_input = rows.selectExpr("*", "true AS _is_row")
    if block_cols:
        block_sums = rows.groupBy(*group_cols).agg(
            *[expr(f"sum({c}) AS {c}") for c in aliases]
        )
        block_offsets = (
            _exclusive_prefix_sums(block_sums, keys, block_cols, total_cols)
            .filter(" OR ".join(f"{name} <> 0" for name in aliases.values()))
            .selectExpr(
                *group_cols,
                *[f"{n} AS {c}" for c, n in aliases.items()],
                "false AS _is_row",
            )
        )
        window_input = window_input.unionByName(block_offsets, allowMissingColumns=True)
    window_spec = (
        f"PARTITION BY {', '.join(group_cols) or 'NULL'} ORDER BY _is_row, {sql_name(order_col)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    sums = [
        f"coalesce(sum({c}) OVER ({window_spec}), 0) AS {name}"
        for c, name in aliases.items()
    ]
    return window_input.selectExpr("*", *sums).filter("_is_row").drop("_is_row")


def top_n_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Keep each group's first ``limit`` rows and add their one-based ``rank``.

    For limits up to 1,000 Spark also applies the limit before the shuffle, so a skewed group
    shuffles only ``limit`` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def preview(rows: DataFrame, order_by: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows with their zero-based ``position``, without a full sort."""
    columns = [*order_by, *(name for name in rows.columns if name not in order_by)]
    top_rows = rows.orderBy(*order_by).limit(limit)
    sorted_rows = top_rows.agg(sort_array(collect_list(struct(*columns))).alias("rows"))
    numbered = sorted_rows.select(posexplode("rows").alias("position", "row"))
    return numbered.select("position", "row.*")
