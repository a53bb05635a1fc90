"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat_ws,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from scorekit.runtime import checkpoint_dataframe

MAX_BROADCAST_BYTES = 64 * 2**20
# Estimated size of a narrow row in a broadcast hash table, excluding string data.
_BYTES_PER_ROW = 64

_SALT_BITS = 12
_IDS_PER_SALT_BITS = 10


def table_bytes_expr(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates a narrow table's broadcast size in bytes."""
    text = concat_ws(
        "", *[name for name, data_type in table.dtypes if data_type == "string"]
    )
    return coalesce(F.sum(octet_length(text) + _BYTES_PER_ROW), lit(0))


def measure_table_bytes(table: DataFrame) -> int:
    """Evaluate :func:`table_bytes_expr` over the whole table."""
    return table.agg(table_bytes_expr(table)).first()[0]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's size, including nested columns, is within the limit."""
    as_json = table.select(to_json(struct("*")).alias("row"))
    return (
        broadcast(table)
        if measure_table_bytes(as_json) <= MAX_BROADCAST_BYTES
        else table
    )


def prefilter(rows: DataFrame, join_keys: DataFrame) -> DataFrame:
    """Filter ``rows`` ahead of a join, using a broadcast semi join against ``join_keys``.

    ``rows`` is not shuffled. It is returned unfiltered if the distinct keys are too large to
    broadcast.
    """
    keys = checkpoint_dataframe(join_keys.distinct())
    if measure_table_bytes(keys) > MAX_BROADCAST_BYTES:
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi")


def salt(row_id: str) -> Column:
    """Derive a salt from an integer row id to spread a skewed key over thousands of tasks.

    Adjacent ids share a salt, so a small group of consecutive rows is rarely split.
    """
    block_hash = xxhash64(shiftright(row_id, _IDS_PER_SALT_BITS))
    return shiftrightunsigned(block_hash, 64 - _SALT_BITS)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], n_bytes: int, row_id: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` of size ``n_bytes`` with one row per join key.

    A small table is broadcast; a larger one is joined with :func:`salted_left_join`.
    """
    if n_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), list(keys), "left")
    return salted_left_join(rows, table, keys, row_id)


def salted_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Left-join on salted keys, replicating each ``table`` row only for salts seen with its key."""
    salted = rows.withColumn("_salt", salt(row_id))
    replicated = (
        salted.select(*keys, "_salt").distinct().join(table.hint("merge"), list(keys))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], "left").drop("_salt")
