"""Hash-partition documents into chunks of bounded size and find keys shared across chunks.

A row's chunk and its position within it depend only on its id and text. Duplicate groups and hot
sources are therefore distributed evenly, task retries see identical input, and multiple passes
over the chunks in one plan reuse a single shuffle of the texts. Heavily duplicated rows (same id
and text) are salted by copy number to avoid skew.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)

from scorekit.llm.arrays import flag_run_starts, lookup_sorted, run_starts_and_sizes
from scorekit.llm.tasks import Columns, map_groups, to_utf8_bytes
from scorekit.operators.joins import broadcast_if_small
from scorekit.runtime import checkpoint_dataframe

CHUNK_BYTES = 2 * 2**20
_BUCKETS_PER_PARTITION = 8
# Duplicate rows are distributed in batches; this many batches fill one chunk.
_BATCHES_PER_CHUNK = 16

# Maps a sorted chunk to 64-bit keys and a small integer position for each key.
KeyExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class SharedKeyMatches(NamedTuple):
    """Indices, canonical locations and counts of a chunk's keys that repeat in the corpus."""

    places: np.ndarray
    homes: np.ndarray
    counts: np.ndarray


def row_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text to distinguish rows with duplicate or null ids but different texts."""
    return xxhash64(col(id_column).cast("long"), to_utf8_bytes(text_column))


def assign_chunks(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    chunk_bytes: int,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Return ``chunk, doc_id, row_key, text`` (as bytes), and the number of chunks.

    The columns named in ``carry`` are passed through in a trailing struct column, ``carried``.
    """
    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        row_key(id_column, text_column).alias("row_key"),
        to_utf8_bytes(text_column).alias("text"),
        *([struct(*carry).alias("carried")] if carry else []),
    )
    # Add a fixed overhead, since rows with empty text still take up space.
    row_bytes = octet_length("text").cast("long") + 64
    batch_bytes = chunk_bytes // _BATCHES_PER_CHUNK
    key_sizes = rows.groupBy("row_key").agg(
        count("*").alias("n"), F.sum(row_bytes).alias("n_bytes")
    )
    is_hot_key = (col("n") > 1) & (col("n_bytes") > batch_bytes)
    n_bytes, has_hot_keys = key_sizes.agg(F.sum("n_bytes"), bool_or(is_hot_key)).first()
    n_chunks = (n_bytes or 0) // chunk_bytes + 1
    chunked = rows.select(pmod("row_key", lit(n_chunks)).alias("chunk"), "*")
    if not has_hot_keys:
        return chunked, n_chunks
    hot_keys = broadcast_if_small(
        checkpoint_dataframe(key_sizes.filter(is_hot_key).select("row_key"))
    )
    rows_per_batch = greatest(floor(batch_bytes / row_bytes), lit(1))
    salted = _distribute_duplicates(
        rows.join(hot_keys, "row_key", "left_semi"), rows_per_batch, n_chunks
    )
    unsalted = chunked.join(hot_keys, "row_key", "left_anti")
    return unsalted.unionByName(salted).select(*chunked.columns), n_chunks


def _distribute_duplicates(
    rows: DataFrame, rows_per_batch: Column, n_chunks: int
) -> DataFrame:
    """Assign duplicates to chunks round-robin. Each batch is shuffled as one row, then exploded."""
    row_counts = rows.groupBy(*rows.columns).agg(count("*").alias("n"))
    batches = row_counts.withColumn(
        "lot", explode(sequence(lit(0), ceil(col("n") / rows_per_batch) - 1))
    )
    passthrough = [to_json("carried")] if "carried" in rows.columns else []
    first_chunk = pmod(xxhash64("row_key", *passthrough), lit(n_chunks))
    chunked = batches.withColumn("chunk", (first_chunk + col("lot")) % n_chunks)
    # Without an explicit count, AQE would coalesce these partitions, which are small until exploded.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_copies = least(rows_per_batch, col("n") - col("lot") * rows_per_batch)
    copy_number = explode(sequence(lit(1), n_copies))
    exploded = chunked.repartition(n_partitions, "row_key", "chunk").withColumn(
        "copy", copy_number
    )
    return exploded.select("chunk", *rows.columns)


def sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort a chunk deterministically by id (nulls last), then by row key."""
    return chunk.sort_by([("doc_id", "ascending"), ("row_key", "ascending")])


def get_chunk_id(chunk: pa.Table) -> int:
    return chunk["chunk"][0].as_py()


def find_shared_keys(chunks: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Return ``chunk, key, home, count`` for each chunk's keys that repeat in the corpus.

    ``home`` is the key's canonical location: one occurrence, the same for all chunks. Keys that
    always co-occur share it, so it can be the shuffle key to co-locate matching passages or
    documents.

    Keys are deduplicated within each chunk and packed into arrays for the shuffle.
    """
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_keys = map_groups(
        chunks,
        ["chunk"],
        partial(_group_keys_by_bucket, keys_of, _BUCKETS_PER_PARTITION * n_partitions),
        "bucket long, chunk long, key array<long>, place array<int>, n array<int>",
    )
    keys = bucketed_keys.repartition("bucket").select(
        "bucket", "chunk", inline(arrays_zip("key", "place", "n"))
    )
    key_window = Window.partitionBy("key", "bucket")
    return keys.select(
        "chunk",
        "key",
        F.min(shiftleft("chunk", 32) + col("place")).over(key_window).alias("home"),
        F.sum("n").over(key_window).alias("count"),
    ).filter("count > 1")


def lookup_shared_keys(keys: np.ndarray, shared_keys: pa.Table) -> SharedKeyMatches:
    """Look up a chunk's keys in that chunk's rows from :func:`find_shared_keys`."""
    shared_keys = shared_keys.sort_by("key")
    key_indices, rows = lookup_sorted(
        shared_keys["key"].to_numpy(), keys.view(np.int64)
    )
    return SharedKeyMatches(
        key_indices,
        shared_keys["home"].to_numpy()[rows],
        shared_keys["count"].to_numpy()[rows],
    )


def _group_keys_by_bucket(
    keys_of: KeyExtractor, n_buckets: int, chunk: pa.Table
) -> Columns:
    keys, positions = keys_of(sort_chunk(chunk))
    order = np.argsort(keys)
    run_starts, counts = run_starts_and_sizes(flag_run_starts(keys[order]))
    distinct_keys = keys[order[run_starts]]
    buckets = ((distinct_keys >> 32) * n_buckets) >> 32
    bucket_starts = np.flatnonzero(flag_run_starts(buckets))
    to_list_array = partial(
        pa.ListArray.from_arrays, np.append(bucket_starts, len(distinct_keys))
    )
    return {
        "bucket": buckets[bucket_starts],
        "chunk": np.full(len(bucket_starts), get_chunk_id(chunk)),
        "key": to_list_array(distinct_keys.view(np.int64)),
        "place": to_list_array(np.minimum.reduceat(positions[order], run_starts)),
        "n": to_list_array(counts),
    }
