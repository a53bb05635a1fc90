"""Main text extraction from web pages, using per-host suffix arrays to detect boilerplate.

Each page is tokenized into words, with a layout slot token before and after each block. A host's
token streams are concatenated and their suffixes sorted to group equal substrings. Substrings found
on many distinct pages are treated as the host's template, and the words they cover are removed.
Unique runs are kept unless the markup identifies them as boilerplate, since repetition alone cannot
detect an ad or a user comment that appears only once.

Large hosts are sorted in shards, but repeat counts remain exact. Most token windows occur once, and
their hashes would be larger than the text itself, so shards first compare marks: truncated hashes
of the windows' anchors (minimizers). A window whose mark occurs once cannot be in another shard.
For the remaining windows, and for its local repeats, each shard emits the full window hash with its
page count and receives the host-wide total. Results identify a hash by its rank within the shard.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from scorekit.llm import arrays, rice
from scorekit.llm.arrays import RaggedArray
from scorekit.llm.html_blocks import Block, BlockRole, parse_blocks
from scorekit.llm.suffix_array import group_equal_windows
from scorekit.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_group_pairs,
    map_groups,
    to_utf8_bytes,
)
from scorekit.llm.words import hash_all, split_words
from scorekit.operators.joins import lookup, measure_table_bytes
from scorekit.runtime import checkpoint_dataframe

# A slot with fewer words may be just a heading, so it cannot be used to locate the article.
_MIN_BODY_WORDS = 25
# Sentinel hash, counted as a window that occurs on every page with text.
_WILDCARD_HASH = np.uint64(0)
# A window's anchor is its minimizer: the lowest hash among this many overlapping subwindows.
_ANCHOR_CHOICES = 3
# Size of the mark hash space per byte of a host's HTML. Higher values reduce collisions
# but make marks longer.
_MARKS_PER_BYTE = 4
# Each bucket receives about this many shards' worth of windows.
_SHARDS_PER_BUCKET = 4

# Header fields: the page's block count and the uncompressed payload size.
_PAGE_HEADER = struct.Struct("<IQ")
# Word count, slot, role, kinship and container, as unsigned 32-bit integers.
_BLOCK_FIELDS = 5

_SHARD_KEYS = ("host", "shard")
_BUCKET_KEYS = ("host", "bucket")
_HOST_SCHEMA = "host long, shard long, n_shards long"
_PAGE_SCHEMA = "page_key long, page_id long, url string, blocks binary"
_MARKS_SCHEMA = "host long, shard long, bucket long, first_rank long, marks binary"
_MATCHES_SCHEMA = "host long, shard long, ranks binary"
_COUNTS_SCHEMA = (
    "host long, shard long, bucket long, ranks binary, windows binary, counts binary"
)
_TOTALS_SCHEMA = "host long, shard long, ranks binary, counts binary"
_EXTRACTED_SCHEMA = "page_id long, url string, text string, n_repeated_words long, n_furniture_words long"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A repeat spans at least ``min_tokens`` tokens and occurs on at least ``min_pages`` pages of a
    host, regardless of host size. Repeated or unique runs shorter than ``min_run_words`` take their
    block's majority label. ``shard_bytes`` sets how much HTML is sorted at a time and does not
    affect the result.
    """

    min_tokens: int = 8
    min_pages: int = 2
    min_run_words: int = 12
    shard_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if self.min_pages < 2:
            raise ValueError("A repeat needs at least two pages")


def extract_main_text(
    pages_df: DataFrame, boilerplate: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each row of ``page_id, url, html``.

    Blocks are joined in page order with a single space. Two more columns count removed words:
    ``n_repeated_words`` for repeats, and ``n_furniture_words`` for others removed based on markup.

    Articles quote and copy each other, so two kinds of repeat are kept. Pages with identical text
    count as one page. In the elements that hold a page's body, text is removed only if it occurs on
    most of the host's non-empty pages. In their siblings, all repeats are removed, even if the
    markup is the same.

    Null or empty HTML yields empty text, and long HTML is not truncated. A page whose URL is null
    or has no host is processed independently. IDs may be null or duplicated; duplicate rows each
    get the same result. Other columns are ignored, and empty input yields an empty DataFrame.
    """
    shards = map_batches(
        _assign_shards(pages_df, boilerplate),
        _parse_pages,
        f"{_HOST_SCHEMA}, {_PAGE_SCHEMA}",
    )
    marks = map_groups(
        shards, _SHARD_KEYS, partial(_emit_anchor_marks, boilerplate), _MARKS_SCHEMA
    )
    matches = map_groups(marks, _BUCKET_KEYS, _match_anchor_marks, _MATCHES_SCHEMA)
    counts = map_group_pairs(
        shards,
        matches,
        _SHARD_KEYS,
        partial(_count_window_pages, boilerplate),
        _COUNTS_SCHEMA,
    )
    repeats = map_groups(
        counts, _BUCKET_KEYS, partial(_sum_window_counts, boilerplate), _TOTALS_SCHEMA
    )
    extracted = map_group_pairs(
        shards,
        repeats,
        _SHARD_KEYS,
        partial(_extract_shard_text, boilerplate),
        _EXTRACTED_SCHEMA,
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_repeated_words",
        "n_furniture_words",
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def _assign_shards(pages_df: DataFrame, boilerplate: BoilerplateConfig) -> DataFrame:
    keyed_pages = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        to_utf8_bytes("html").alias("html"),
    ).withColumn("page_key", xxhash64("page_id", "url", "html"))
    host = extract_host(col("url"))
    keyed_pages = keyed_pages.withColumn(
        "host", when(host.isNull(), col("page_key")).otherwise(xxhash64(host))
    )
    # Add a fixed per-row overhead, since pages without HTML still use memory.
    n_bytes = F.sum(octet_length("html").cast("long") + 256)
    shard_counts = keyed_pages.groupBy("host").agg(
        least(count("*"), ceil(n_bytes / boilerplate.shard_bytes)).alias("n_shards"),
    )
    large_hosts = checkpoint_dataframe(shard_counts.filter("n_shards > 1"))
    joined = lookup(
        keyed_pages, large_hosts, ["host"], measure_table_bytes(large_hosts), "page_key"
    )
    return joined.fillna({"n_shards": 1}).withColumn(
        "shard", pmod("page_key", "n_shards")
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        bounds = RaggedArray.of_bytes(batch["html"]).bounds
        for start, end in arrays.iter_batch_ranges(bounds, SLICE_BYTES):
            chunk = batch[start:end]
            pages = [
                parse_blocks(raw.decode(errors="replace"))
                for raw in chunk["html"].to_pylist()
            ]
            yield {
                **{name: chunk[name] for name in chunk.column_names},
                "blocks": [_compress_blocks(page) for page in pages],
            }


def _compress_blocks(page: list[Block]) -> bytes:
    """Compress a page's blocks with zstd for the shuffle. Spark's default codec is weak on text."""
    fields = [
        (
            block.text.count(" ") + 1,
            block.slot,
            block.role,
            block.kinship,
            block.container,
        )
        for block in page
    ]
    text = " ".join(block.text for block in page).encode()
    data = np.array(fields, np.int64).astype("<u4").tobytes("F") + text
    return _PAGE_HEADER.pack(len(page), len(data)) + pa.Codec("zstd", 3).compress(
        data, True
    )


def _decompress_blocks(page: bytes) -> tuple[np.ndarray, bytes]:
    """Return a page's block metadata (one row per field) and its text."""
    n_blocks, size = _PAGE_HEADER.unpack_from(page)
    data = pa.decompress(page[_PAGE_HEADER.size :], size, "zstd", asbytes=True)
    fields = np.frombuffer(data, "<u4", _BLOCK_FIELDS * n_blocks)
    return fields.reshape(_BLOCK_FIELDS, n_blocks), data[fields.nbytes :]


class _TokenStream:
    """The concatenated tokens of a shard's pages.

    Each page ends with a separator window filled with its content hash. The page count of that
    window is the number of pages with identical content.
    """

    def __init__(self, shard: pa.Table, width: int) -> None:
        fields, texts = zip(*map(_decompress_blocks, shard["blocks"].to_pylist()))
        self.words = split_words(
            RaggedArray.of_bytes(pa.array(texts, pa.large_binary()))
        )
        self.block_sizes, self.slots, self.roles, self.kinships, self.containers = (
            np.concatenate(fields, axis=1, dtype=np.int64)
        )
        n_blocks = np.array([page.shape[1] for page in fields])
        self.block_pages = np.repeat(np.arange(len(shard)), n_blocks)
        self.page_numbers = np.unique(
            shard["page_key"].to_numpy(), return_inverse=True
        )[1]

        hashes = self.words.hashes()
        word_bounds = arrays.sizes_to_bounds(self.block_sizes)
        n_delimiters_before = (
            2 * np.arange(len(self.slots)) + 1 + width * self.block_pages
        )
        self.word_places = np.arange(len(hashes)) + self.per_word(n_delimiters_before)
        bounds = arrays.sizes_to_bounds(self.words.codes.sizes + 2 * n_blocks + width)
        self.separators = bounds[1:] - width

        tokens = np.empty(bounds[-1], np.uint64)
        tokens[self.word_places] = hashes
        tokens[word_bounds[:-1] + n_delimiters_before - 1] = arrays.mix64(self.slots)
        tokens[word_bounds[1:] + n_delimiters_before] = arrays.mix64(~self.slots)
        is_content = self.per_word(self.roles != BlockRole.FURNITURE)
        contents = RaggedArray.of_sizes(
            hashes[is_content], self.words.codes.row_sums(is_content)
        )
        tokens[self.separators[:, None] + np.arange(width)] = hash_all(contents)[
            :, None
        ]
        self.tokens = RaggedArray(tokens, bounds)
        self.is_start = self.tokens.window_starts(width)
        self.width = width

    @cached_property
    def windows(self) -> np.ndarray:
        """The hash of the window starting at each token position."""
        return arrays.window_hashes(self.tokens.values, self.width)

    def anchors(self, starts: np.ndarray) -> np.ndarray:
        """Return minimizer hashes, always shared by equal windows and often by adjacent ones."""
        n_subwindows = min(_ANCHOR_CHOICES, self.width)
        subwindow_hashes = arrays.window_hashes(
            self.tokens.values, self.width - n_subwindows + 1
        )
        return arrays.mix64(
            arrays.sliding_reduce(np.minimum, subwindow_hashes, n_subwindows)[starts]
        )

    def per_word(self, block_values: np.ndarray) -> np.ndarray:
        return np.repeat(block_values, self.block_sizes)

    def count_pages(self, positions: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Count the distinct pages in each group of token positions."""
        pairs = np.sort(
            (group_ids << 32) + self.page_numbers[self.tokens.owners()[positions]]
        )
        return np.bincount(pairs[arrays.flag_run_starts(pairs)] >> 32)


def _emit_anchor_marks(boilerplate: BoilerplateConfig, shard: pa.Table) -> Columns:
    """Emit a mark (truncated hash) for each distinct anchor, skipping single-shard hosts."""
    n_shards = shard["n_shards"][0].as_py()
    # Filtering upstream would cause the pages to be parsed and shuffled a second time.
    if n_shards == 1:
        return {}
    stream = _TokenStream(shard, boilerplate.min_tokens)
    anchors = _sorted_distinct_hashes(stream.anchors(np.flatnonzero(stream.is_start)))
    marks = anchors // (
        2**64 // int(_MARKS_PER_BYTE * boilerplate.shard_bytes * n_shards)
    )
    keys, bounds = _split_into_buckets(shard, anchors)
    return {
        **keys,
        "first_rank": bounds[:-1],
        "marks": [*map(rice.pack_ascending, RaggedArray(marks, bounds))],
    }


def _match_anchor_marks(bucket: pa.Table) -> Columns:
    """Return, per shard, the ranks of the anchors whose marks occur more than once."""
    marks = _unpack_column(bucket["marks"], rice.unpack_ascending)
    sorted_marks = np.sort(marks.values)
    positions, _ = arrays.lookup_sorted(
        sorted_marks[~arrays.flag_run_starts(sorted_marks)], marks.values
    )
    rows = marks.owners()[positions]
    ranks = bucket["first_rank"].to_numpy()[rows] + positions - marks.bounds[rows]
    starts, sizes = arrays.run_starts_and_sizes(arrays.flag_run_starts(rows))
    return {
        **{name: bucket[name].take(rows[starts]) for name in _SHARD_KEYS},
        "ranks": [*map(rice.pack_ascending, RaggedArray.of_sizes(ranks, sizes))],
    }


def _count_window_pages(
    boilerplate: BoilerplateConfig, shard: pa.Table, matches: pa.Table
) -> Columns:
    """Sort a shard's suffixes and emit its page count for each window that may be a repeat."""
    stream = _TokenStream(shard, boilerplate.min_tokens)
    symbols = pa.array(stream.tokens.values).dictionary_encode().indices.to_numpy()
    starts, is_group_start = group_equal_windows(
        symbols, stream.is_start, boilerplate.min_tokens
    )
    n_nonempty_pages = len(np.unique(stream.page_numbers[stream.block_pages]))
    windows = np.append(stream.windows[starts[is_group_start]], _WILDCARD_HASH)
    counts = np.append(
        stream.count_pages(starts, np.cumsum(is_group_start) - 1), n_nonempty_pages
    )

    anchors = np.append(stream.anchors(starts[is_group_start]), _WILDCARD_HASH)
    matched = _sorted_distinct_hashes(anchors)[
        _unpack_column(matches["ranks"], rice.unpack_ascending).values
    ]
    is_matched = pc.is_in(anchors, value_set=pa.array(matched)).to_numpy(
        zero_copy_only=False
    )
    # For an unmatched window, the local count is already the host-wide total.
    candidates = np.flatnonzero(is_matched | (counts >= boilerplate.min_pages))
    candidates = candidates[np.argsort(windows[candidates])]
    windows = windows[candidates]
    counts = counts[candidates]
    ranks = np.searchsorted(
        _sorted_distinct_hashes(stream.windows[stream.is_start]), windows
    )
    keys, bounds = _split_into_buckets(shard, windows)
    return {
        **keys,
        "ranks": [*map(rice.pack_ascending, RaggedArray(ranks, bounds))],
        "windows": [*map(rice.pack_ascending, RaggedArray(windows, bounds))],
        "counts": [*map(rice.pack, RaggedArray(counts, bounds))],
    }


def _sum_window_counts(boilerplate: BoilerplateConfig, bucket: pa.Table) -> Columns:
    """Return host-wide page counts for each shard's windows, or 0 if below ``min_pages``."""
    windows = _unpack_column(bucket["windows"], rice.unpack_ascending)
    codes = pa.array(windows.values).dictionary_encode().indices.to_numpy()
    totals = np.bincount(
        codes, _unpack_column(bucket["counts"], rice.unpack).values
    ).astype(np.int64)
    totals[totals < boilerplate.min_pages] = 0
    return {
        **{name: bucket[name] for name in (*_SHARD_KEYS, "ranks")},
        "counts": [*map(rice.pack, RaggedArray(totals[codes], windows.bounds))],
    }


def _sorted_distinct_hashes(hashes: np.ndarray) -> np.ndarray:
    """Sort and deduplicate the hashes plus the wildcard, so ranks do not depend on page order."""
    hashes = np.sort(np.append(hashes, _WILDCARD_HASH))
    return hashes[arrays.flag_run_starts(hashes)]


def _split_into_buckets(
    shard: pa.Table, hashes: np.ndarray
) -> tuple[Columns, np.ndarray]:
    """Range-partition sorted ``hashes`` into one row per bucket; return row keys and bounds."""
    n_buckets = (shard["n_shards"][0].as_py() - 1) // _SHARDS_PER_BUCKET + 1
    buckets = ((hashes >> 32) * n_buckets) >> 32
    starts, sizes = arrays.run_starts_and_sizes(arrays.flag_run_starts(buckets))
    keys = {name: pa.repeat(shard[name][0], len(starts)) for name in _SHARD_KEYS}
    return {**keys, "bucket": buckets[starts]}, arrays.sizes_to_bounds(sizes)


def _unpack_column(
    column: pa.ChunkedArray, unpack: Callable[[bytes], np.ndarray]
) -> RaggedArray:
    rows = [unpack(data) for data in column.to_pylist()]
    return RaggedArray.of_sizes(
        np.concatenate([np.empty(0, np.uint64), *rows]), [*map(len, rows)]
    )


def _extract_shard_text(
    boilerplate: BoilerplateConfig, shard: pa.Table, repeats: pa.Table
) -> Columns:
    stream = _TokenStream(shard, boilerplate.min_tokens)
    ranks = _unpack_column(repeats["ranks"], rice.unpack_ascending).values
    windows = _sorted_distinct_hashes(stream.windows[stream.is_start])[ranks]
    totals = _unpack_column(repeats["counts"], rice.unpack).values.astype(np.int64)
    rows = (
        pc.index_in(stream.windows, value_set=pa.array(windows))
        .fill_null(-1)
        .to_numpy()
    )
    support = np.append(totals, 0)[rows] * stream.is_start
    # For each word, take the highest page count of any covering window, minus its page's duplicates.
    n_duplicates = np.maximum(support[stream.separators] - 1, 0)[stream.block_pages]
    page_counts = arrays.covering_window_max(support, boilerplate.min_tokens)[
        stream.word_places
    ]
    page_counts -= stream.per_word(n_duplicates)

    # On small hosts a majority can occur by chance, so declared articles get a higher threshold.
    n_pages = totals[windows == _WILDCARD_HASH].max(initial=0)
    majority = (n_pages - n_duplicates) // 2 + np.where(
        stream.roles == BlockRole.ARTICLE, 4, 1
    )
    weighted_counts = _weighted_word_counts(stream, page_counts)
    is_main = _flag_main_slot(stream, weighted_counts)
    is_body = _flag_body_blocks(stream, is_main, weighted_counts, page_counts < 2)
    thresholds = np.maximum(majority * is_body, boilerplate.min_pages)
    is_repeated = _smooth_short_runs(
        stream, page_counts >= stream.per_word(thresholds), boilerplate.min_run_words
    )
    is_non_content = (stream.roles == BlockRole.FURNITURE) | _flag_outside_article(
        stream, is_main
    )
    is_markup_boilerplate = stream.per_word(is_non_content) & ~is_repeated

    codes = stream.words.codes
    keep_mask = ~is_repeated & ~is_markup_boilerplate
    words = stream.words.vocabulary.cast(pa.string()).take(codes.values[keep_mask])
    words_by_page = pa.ListArray.from_arrays(
        arrays.sizes_to_bounds(codes.row_sums(keep_mask)), words
    )
    return {
        "page_id": shard["page_id"],
        "url": shard["url"],
        "text": pc.binary_join(words_by_page, " "),
        "n_repeated_words": codes.row_sums(is_repeated),
        "n_furniture_words": codes.row_sums(is_markup_boilerplate),
    }


def _weighted_word_counts(stream: _TokenStream, page_counts: np.ndarray) -> np.ndarray:
    """Count each block's words, weighting a word shared by ``n`` pages as ``1 / n``.

    ``FURNITURE`` blocks count as zero. With this weighting, an article with a few near-duplicates
    still outscores both the template and a short unique comment.
    """
    block_indices = stream.per_word(np.arange(len(stream.slots)))
    weighted_counts = np.bincount(
        block_indices, 1 / np.maximum(page_counts, 1), len(stream.slots)
    )
    return weighted_counts * (stream.roles != BlockRole.FURNITURE)


def _flag_main_slot(stream: _TokenStream, weighted_counts: np.ndarray) -> np.ndarray:
    """Flag the blocks in the slot with the highest weighted word count on each page."""
    slots, slot_indices = np.unique(
        (stream.block_pages << 32) + stream.slots, return_inverse=True
    )
    return (
        slot_indices
        == _argmax_per_page(slots >> 32, np.bincount(slot_indices, weighted_counts))[
            slot_indices
        ]
    )


def _flag_body_blocks(
    stream: _TokenStream,
    is_main: np.ndarray,
    weighted_counts: np.ndarray,
    is_unique: np.ndarray,
) -> np.ndarray:
    """Flag the main-slot blocks whose container holds all or part of the page's article.

    A container qualifies if it has the page's highest weighted word count, a mean word weight above
    two thirds of that top container's, or at least ``_MIN_BODY_WORDS`` unique words.
    """
    block_indices = np.flatnonzero(is_main)
    keys = (stream.block_pages[block_indices] << 32) + stream.containers[block_indices]
    containers, container_indices = np.unique(keys, return_inverse=True)
    unique_counts = RaggedArray.of_sizes(is_unique, stream.block_sizes).row_sums(
        is_unique
    )
    n_words, n_weighted, n_unique = (
        np.bincount(container_indices, n[block_indices])
        for n in (stream.block_sizes, weighted_counts, unique_counts)
    )
    mean_weights = n_weighted / n_words
    has_high_weight = (
        3 * mean_weights
        > 2 * mean_weights[_argmax_per_page(containers >> 32, n_weighted)]
    )
    is_body = np.zeros(len(is_main), bool)
    is_body[block_indices] = (has_high_weight | (n_unique >= _MIN_BODY_WORDS))[
        container_indices
    ]
    return is_body


def _argmax_per_page(pages: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """For each entry in the sorted ``pages``, return the index of that page's top-scoring entry."""
    starts, sizes = arrays.run_starts_and_sizes(arrays.flag_run_starts(pages))
    return np.repeat(np.lexsort((-scores, pages))[starts], sizes)


def _flag_outside_article(stream: _TokenStream, is_main: np.ndarray) -> np.ndarray:
    """Flag the blocks outside the lowest common ancestor of a page's headline and main slot."""
    pages = stream.block_pages[is_main]
    n_pages = len(stream.separators)
    depths = np.full(n_pages, np.iinfo(np.int32).max)
    np.minimum.at(depths, pages, stream.kinships[is_main])
    depths[
        np.bincount(pages, stream.block_sizes[is_main], n_pages) < _MIN_BODY_WORDS
    ] = 0
    return stream.kinships < depths[stream.block_pages]


def _smooth_short_runs(
    stream: _TokenStream, is_repeated: np.ndarray, min_run_words: int
) -> np.ndarray:
    """Give short runs (e.g. a date in a notice or a stock phrase) their block's majority label."""
    blocks = RaggedArray.of_sizes(is_repeated, stream.block_sizes)
    is_mostly_repeated = stream.per_word(
        2 * blocks.row_sums(is_repeated) > blocks.sizes
    )
    _, sizes = arrays.run_starts_and_sizes(
        arrays.flag_run_starts(is_repeated, blocks.owners())
    )
    return np.where(
        np.repeat(sizes >= min_run_words, sizes), is_repeated, is_mostly_repeated
    )
