"""Pack documents into fixed-length training sequences."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from scorekit.llm import arrays
from scorekit.llm.arrays import RaggedArray
from scorekit.llm.chunks import assign_chunks, sort_chunk, get_chunk_id
from scorekit.llm.differencing import pack_bins
from scorekit.llm.tasks import Columns, map_groups
from scorekit.llm.tokens import TOKEN_ID, Encoding

# A pool holds hundreds of sequences, so rounding up to whole sequences wastes negligible space.
POOL_BYTES = 4 * 2**20

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int = 2048,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens using multiway differencing.

    Only documents longer than ``capacity`` are split, into full sequences and a remainder.
    Documents are hash-partitioned into pools of about ``pool_bytes``, and each pool is packed
    independently.

    Returns ``doc_id, start, length, token_ids, doc_tokens, sequence_id, offset`` for each piece,
    with token ids encoded as little-endian unsigned 32-bit integers. Sequence ids are deterministic
    but not consecutive across pools. The pieces within a sequence are contiguous.

    Null text is treated as empty and yields only the end-of-document token. Every row is packed,
    including those with null or duplicate ids. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pools, _ = assign_chunks(docs, id_column, text_column, pool_bytes)
    return map_groups(
        pools, ["chunk"], partial(_pack_pool, encoding, capacity), _PIECES_SCHEMA
    )


def build_padded_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into ``sequence_id, n_tokens, lengths, token_ids`` rows.

    Sequences are padded to ``capacity``, except those whose length is a power of two, which can be
    batched without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    padded = rpad(token_ids, (padded_length * TOKEN_ID.itemsize).cast("int"), padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("lengths"),
        padded.alias("token_ids"),
    )


def _pack_pool(encoding: Encoding, capacity: int, pool: pa.Table) -> Columns:
    pool = sort_chunk(pool)
    token_ids = encoding.encode(RaggedArray.of_bytes(pool["text"]))
    n_pieces = -(-token_ids.sizes // capacity)
    rows = np.repeat(np.arange(len(token_ids)), n_pieces)
    starts = arrays.positions_within_rows(n_pieces) * capacity
    lengths = np.minimum(token_ids.sizes[rows] - starts, capacity)

    is_full = lengths == capacity
    bin_ids = np.cumsum(is_full) - 1
    bin_ids[~is_full] = is_full.sum() + pack_bins(lengths[~is_full], capacity)
    order = np.argsort(bin_ids, kind="stable")
    pool_offsets = arrays.sizes_to_bounds(lengths[order])[:-1]
    offsets = np.empty_like(lengths)
    offsets[order] = (
        pool_offsets
        - pool_offsets[arrays.flag_run_starts(bin_ids[order])][bin_ids[order]]
    )
    return {
        "doc_id": pool["doc_id"].take(rows),
        "start": starts,
        "length": lengths,
        "token_ids": RaggedArray.of_sizes(token_ids.values, lengths).as_bytes(),
        "doc_tokens": token_ids.sizes[rows],
        "sequence_id": (get_chunk_id(pool) << 32) + bin_ids,
        "offset": offsets,
    }
