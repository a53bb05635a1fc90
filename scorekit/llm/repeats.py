"""Exact substring deduplication of a corpus using suffix arrays.

The suffix array of a full corpus does not fit on one machine, so suffixes are partitioned into
shards in a way that guarantees identical windows are compared:

1. Each window is assigned an *anchor*, a long substring determined only by the window's content.
   A window whose anchor occurs once in the corpus is unique and does not need to be sorted.
2. The remaining windows are sharded by their anchor's home block. The anchors of a duplicated
   passage share a home block, so the passage is shuffled as a single segment.
3. Each shard's suffixes are sorted by bucket-pointer refinement. In each group of identical
   windows, all but the first occurrence are duplicates.
4. Very frequent anchors are salted across several shards to limit skew. An aggregation then
   compares the first occurrences from each of those shards.

Hashes are only used for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from scorekit.llm import arrays
from scorekit.llm.arrays import RaggedArray
from scorekit.llm.chunks import (
    CHUNK_BYTES,
    assign_chunks,
    sort_chunk,
    lookup_shared_keys,
    get_chunk_id,
    find_shared_keys,
)
from scorekit.llm.suffix_array import group_equal_windows
from scorekit.llm.tasks import Columns, map_group_pairs, map_groups
from scorekit.llm.words import char_start_mask

COPIES_PER_SHARD = 512
# Size of a home block, which also bounds the data that one block routes to a single shard.
_BLOCK_BYTES = 2048
_SCAN_BYTES = 2**16
_LAST_ID = np.iinfo(np.int64).max

_SEGMENTS_SCHEMA = (
    "shard long, doc_id long, chunk long, start long, is_split boolean, text binary"
)
_MATCHES_SCHEMA = "doc_id long, chunk long, start long, n_windows long, window binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "spans array<struct<start: long, length: long>>, kept binary"
)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with the anchor hash of each run."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    copies_per_shard: int = COPIES_PER_SHARD,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the
    same document. Substrings may overlap, never cross document boundaries, and are matched against
    the original input. With ``whole_characters``, spans shrink to UTF-8 character boundaries so
    that the remaining text is valid.

    Returns one row per input row: ``doc_id, n_bytes, n_removed, spans, kept`` (the remaining
    bytes), and a struct ``carried`` of the columns in ``carry``. Other columns are ignored.

    Null text is treated as empty. Texts shorter than ``min_bytes`` are unchanged, and long texts
    are scanned in full. Null ids sort last, and rows with the same id are ordered
    deterministically, so the second of two identical rows is the duplicate. Empty input produces
    empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    chunks, n_chunks = assign_chunks(docs, id_column, text_column, chunk_bytes, carry)
    shared = find_shared_keys(chunks, partial(_anchor_keys, min_bytes))
    extract_segments = partial(_extract_segments, min_bytes, n_chunks, copies_per_shard)
    segments = map_group_pairs(
        chunks, shared, ["chunk"], extract_segments, _SEGMENTS_SCHEMA
    )
    matches = map_groups(
        segments,
        ["shard"],
        partial(_find_duplicate_windows, min_bytes),
        _MATCHES_SCHEMA,
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    if carry:
        schema.add(chunks.schema["carried"])
    remove_spans = partial(_remove_spans, min_bytes, whole_characters)
    return map_group_pairs(
        chunks, _resolve_matches(matches), ["chunk"], remove_spans, schema
    )


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Keep all duplicate ranges, and select each window's earliest candidate as the original."""
    is_candidate = col("window").isNotNull()
    range_key = when(~is_candidate, struct("chunk", "start")).alias("range")
    earliest = F.min(struct("doc_id", "chunk", "start", "n_windows")).alias("earliest")
    resolved = matches.groupBy("window", range_key).agg(earliest)
    return resolved.select("earliest.*", is_candidate.alias("is_original")).drop(
        "doc_id"
    )


def _compute_anchor_runs(texts: RaggedArray, width: int) -> _AnchorRuns:
    """Select anchors by mod-sampling (Groot Koerkamp and Pibiri, 2024).

    The anchor's offset in the window is the offset of the minimum-hash 8-gram modulo the stride.
    With a stride of a third of the window, the anchor covers more than two thirds of the window.
    """
    n_windows = len(texts.values) - width + 1
    if n_windows <= 0:
        return _AnchorRuns(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
    grams = np.ndarray(len(texts.values) - 7, "<u8", texts.values, strides=1)
    stride = max((width - 7) // 3, 1)
    positions = np.empty(n_windows, np.int32)
    for begin in range(0, n_windows, _SCAN_BYTES):
        end = min(begin + _SCAN_BYTES, n_windows)
        ranks = (grams[begin : end + width - 8] * arrays.GOLDEN_RATIO) >> 32 << 32
        ranks |= np.arange(begin, begin + len(ranks), dtype=np.uint64)
        min_positions = arrays.sliding_reduce(np.minimum, ranks, width - 7).astype(
            np.int32
        )
        min_offsets = min_positions - np.arange(begin, end, dtype=np.int32)
        positions[begin:end] = min_positions - min_offsets // stride * stride
    positions[~texts.window_starts(width)[:n_windows]] = -1
    starts, sizes = arrays.run_starts_and_sizes(arrays.flag_run_starts(positions))
    is_valid = positions[starts] >= 0
    positions = positions[starts[is_valid]]
    last_offset = width - stride + 1 - 8
    anchors = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, last_offset, 8), last_offset):
        anchors = arrays.mix64(anchors ^ grams[positions + offset])
    return _AnchorRuns(starts[is_valid], sizes[is_valid], anchors)


def _anchor_keys(width: int, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    runs = _compute_anchor_runs(RaggedArray.of_bytes(chunk["text"]), width)
    return runs.anchors, runs.starts // _BLOCK_BYTES


def _extract_segments(
    width: int, n_shards: int, copies_per_shard: int, chunk: pa.Table, shared: pa.Table
) -> Columns:
    """Extract windows with shared anchors, merging adjacent ones assigned to the same shard."""
    chunk = sort_chunk(chunk)
    texts = RaggedArray.of_bytes(chunk["text"])
    runs = _compute_anchor_runs(texts, width)
    run_indices, home_blocks, counts = lookup_shared_keys(runs.anchors, shared)
    starts = runs.starts[run_indices]
    sizes = runs.sizes[run_indices]

    # Round up to a power of two so adjacent anchors with slightly different counts stay colocated.
    n_salts = 2 ** np.ceil(np.log2(np.ceil(counts / copies_per_shard))).astype(
        np.uint64
    )
    salts = arrays.mix64((get_chunk_id(chunk) << 32) + starts // _BLOCK_BYTES) % n_salts
    shard_keys = arrays.mix64(home_blocks) + salts
    is_split = n_salts > 1

    is_segment_start = arrays.flag_run_starts(shard_keys, is_split)
    is_segment_start[1:] |= starts[1:] != (starts + sizes)[:-1]
    first_runs = np.flatnonzero(is_segment_start)
    rows = np.searchsorted(texts.bounds, starts[first_runs], "right") - 1
    lengths = np.add.reduceat(sizes, first_runs) + width - 1
    return {
        "shard": shard_keys[first_runs] % n_shards,
        "doc_id": chunk["doc_id"].fill_null(_LAST_ID).take(rows),
        "chunk": chunk["chunk"].take(rows),
        "start": starts[first_runs],
        "is_split": is_split[first_runs],
        "text": arrays.cut(texts.values, starts[first_runs], lengths).as_bytes(),
    }


def _find_duplicate_windows(width: int, shard: pa.Table) -> Columns:
    """Return the ranges of duplicate windows, followed by first-occurrence candidates.

    A window with a salted anchor may occur earlier in another shard, so it is provisionally marked
    as a duplicate. If it is the first occurrence in this shard, it is also emitted with its bytes
    as a candidate for the global first occurrence.
    """
    shard = shard.sort_by(
        [(name, "ascending") for name in ("doc_id", "chunk", "start")]
    )
    segments = RaggedArray.of_bytes(shard["text"])
    is_start = segments.window_starts(width)
    starts, is_group_start = group_equal_windows(segments.values, is_start, width)
    is_earliest = np.zeros(len(is_start), bool)
    is_earliest[np.minimum.reduceat(starts, np.flatnonzero(is_group_start))] = True

    is_split = np.repeat(shard["is_split"].to_numpy(), segments.sizes)
    range_starts, sizes = _find_flagged_runs(
        is_start & (is_split | ~is_earliest), segments.bounds
    )
    candidates = np.flatnonzero(is_earliest & is_split)
    windows = np.lib.stride_tricks.sliding_window_view(segments.values, width)[
        candidates
    ]
    window_bytes = RaggedArray(
        windows.ravel(), np.arange(len(candidates) + 1) * width
    ).as_bytes()

    positions = np.concatenate([range_starts, candidates])
    rows = np.searchsorted(segments.bounds, positions, "right") - 1
    return {
        "doc_id": shard["doc_id"].take(rows),
        "chunk": shard["chunk"].take(rows),
        "start": shard["start"].to_numpy()[rows] + positions - segments.bounds[rows],
        "n_windows": np.concatenate([sizes, np.ones_like(candidates)]),
        "window": pa.concat_arrays(
            [pa.nulls(len(range_starts), window_bytes.type), window_bytes]
        ),
    }


def _remove_spans(
    width: int, whole_characters: bool, chunk: pa.Table, settled: pa.Table
) -> Columns:
    chunk = sort_chunk(chunk)
    texts = RaggedArray.of_bytes(chunk["text"])
    starts = settled["start"].to_numpy()
    sizes = settled["n_windows"].to_numpy()
    is_original = settled["is_original"].to_numpy()
    is_duplicate = np.zeros(len(texts.values), bool)
    for start, size in zip(starts[~is_original], sizes[~is_original], strict=True):
        is_duplicate[start : start + size] = True
    is_duplicate[starts[is_original]] = False
    is_removed = arrays.covering_window_max(is_duplicate, width)
    if whole_characters:
        _preserve_utf8_boundaries(is_removed, texts.values)

    starts, sizes = _find_flagged_runs(is_removed, texts.bounds)
    spans = RaggedArray(sizes, np.searchsorted(starts, texts.bounds))
    n_removed = spans.row_sums(sizes)
    fields = [starts - texts.bounds[spans.owners()], sizes]
    return {
        **{name: chunk[name] for name in chunk.column_names},
        "n_bytes": texts.sizes,
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(
            spans.bounds, pa.StructArray.from_arrays(fields, ["start", "length"])
        ),
        "kept": RaggedArray.of_sizes(
            texts.values[~is_removed], texts.sizes - n_removed
        ).as_bytes(),
    }


def _find_flagged_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of runs of true ``flags``, splitting runs at ``bounds``."""
    is_run_start = arrays.flag_run_starts(flags)
    is_run_start[bounds[bounds < len(flags)]] = True
    starts, sizes = arrays.run_starts_and_sizes(is_run_start)
    return starts[flags[starts]], sizes[flags[starts]]


def _preserve_utf8_boundaries(is_removed: np.ndarray, data: np.ndarray) -> None:
    """Clear ``is_removed`` in place for partially removed UTF-8 characters (up to four bytes)."""
    continuations = np.flatnonzero(~char_start_mask(data[1:])) + 1
    for _ in range(3):
        split_points = continuations[
            is_removed[continuations] != is_removed[continuations - 1]
        ]
        is_removed[split_points] = is_removed[split_points - 1] = False
