"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared within candidate buckets called *tiles*. A tile holds the sets of one size band
that share a signature with the same set, and every similar pair shares at least one tile. Within a
tile, hashed bitmaps bound each pair's overlap before the sorted arrays are intersected. Identical
sets are deduplicated, and a tile too large for one task is split into blocks. No step introduces
false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scorekit.llm import arrays
from scorekit.llm.arrays import RaggedArray
from scorekit.llm.chunks import (
    CHUNK_BYTES,
    assign_chunks,
    sort_chunk,
    lookup_shared_keys,
    find_shared_keys,
)
from scorekit.llm.components import connected_components
from scorekit.llm.selection import (
    select_distinct_listed_rows,
    with_group_aggregates,
    drop_listed_rows,
)
from scorekit.llm.shingles import (
    shingle_sets,
    compute_signatures,
    find_similar_sets,
    max_skippable_signatures,
)
from scorekit.llm.tasks import Columns, map_group_pairs, map_groups
from scorekit.runtime import checkpoint_dataframe, make_scratch_path
from scorekit.sources.tables import write_table

_SETS_SCHEMA = "doc_id long, row_key long, n_shingles long, set_id binary, tiles array<long>, shingles binary"
_EDGES_SCHEMA = "left binary, right binary, similarity double"
_TASK_KEYS = ("tile", "first_block", "second_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents match if their sets of ``shingle_words``-word shingles have a similarity of at least
    ``threshold``. Text is shingled ``chunk_bytes`` at a time, and each task compares two blocks of
    about ``block_shingles`` shingles. Neither size affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_bytes: int = CHUNK_BYTES
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph.

    Text is split on ASCII whitespace, with A to Z lowercased, and is never truncated. A text
    shorter than a shingle yields one shingle. A null text or one without words yields none and
    matches nothing. Rows with duplicate or null ids are each compared by their own text, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    grouped = _assign_groups(docs, similarity, id_column, text_column)
    return grouped.select(
        "doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_similar_groups`.

    All columns are preserved. Identical rows are deduplicated, but rows without words are all kept.
    """
    duplicates = _assign_groups(docs, similarity, id_column, text_column).filter(
        "n_rows > 1"
    )
    is_leader = col("row_key") == col("leader.row_key")
    duplicates = checkpoint_dataframe(
        duplicates.select("doc_id", "row_key", is_leader.alias("is_leader"))
    )
    unique_docs = drop_listed_rows(docs, duplicates, id_column, text_column)
    return unique_docs.union(
        select_distinct_listed_rows(
            docs, duplicates.filter("is_leader"), id_column, text_column
        )
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The DataFrames have columns ``left, right, similarity`` and ``doc_id, set_id``; texts without
    words have a null ``set_id``. Unlike :func:`find_similar_groups`, this is quadratic in the size
    of a near-duplicate group.
    """
    sets = _build_shingle_sets(docs, similarity, id_column, text_column)
    members = _get_tile_members(sets, similarity).select(
        "*", col("set_id").alias("component"), lit(True).alias("is_outsider")
    )
    edges = _compute_edges(
        _pair_blocks(members, similarity), sets, similarity, every_link=True
    )
    return edges.distinct(), sets.select("doc_id", "set_id")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row with its group's size (``n_rows``) and representative row (``leader``)."""
    sets = _build_shingle_sets(docs, similarity, id_column, text_column)
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "row_key")
    rows = sets.select("doc_id", "row_key", "n_shingles", "set_id")
    nonempty_docs = _with_component(
        rows.filter("n_shingles > 0"), _find_components(sets, similarity)
    )
    grouped = with_group_aggregates(
        nonempty_docs,
        "component",
        "row_key",
        leader=(F.min, sort_key),
        n_rows=(F.sum, lit(1)),
    )
    empty_docs = rows.filter("n_shingles = 0").withColumns(
        {"leader": sort_key, "n_rows": lit(1)}
    )
    return grouped.drop("component").unionByName(empty_docs)


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find connected components without comparing all pairs in large near-duplicate groups.

    The first pass hashes each member of a large tile to two blocks, which connects such a group in
    linear time. Only members left outside the tile's largest component are then compared with all
    other members.
    """
    members = _get_tile_members(sets, similarity)
    blocks = array_distinct(array(_block("n_blocks", 1), _block("n_blocks", 2)))
    assignments = members.select(
        "tile", "set_id", explode(blocks).alias("first_block")
    ).withColumns(
        {"second_block": col("first_block"), "side": lit(0), "component": col("set_id")}
    )
    components = connected_components(_compute_edges(assignments, sets, similarity))
    large_tiles = members.filter("n_blocks > 1")
    if large_tiles.isEmpty():
        return components

    large_tiles = _with_component(large_tiles, components)
    component_sizes = large_tiles.groupBy("tile", "component").count()
    largest_components = component_sizes.groupBy("tile").agg(
        F.max(struct("count", "component")).alias("main")
    )
    is_outsider = col("component") != col("main.component")
    # Checkpoint before the join so that Spark can split the skewed partition of a very large tile.
    large_tiles = large_tiles.join(
        checkpoint_dataframe(largest_components), "tile"
    ).withColumn("is_outsider", is_outsider)
    edges = _compute_edges(
        _pair_blocks(checkpoint_dataframe(large_tiles), similarity), sets, similarity
    )
    return connected_components(edges.select("left", "right").union(components))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("set_id", "component"), "set_id", "left")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Materialise each row's set id and tiles, plus its shingles if it belongs to any tile."""
    chunks, _ = assign_chunks(docs, id_column, text_column, similarity.chunk_bytes)
    shared = find_shared_keys(chunks, partial(_signature_keys, similarity))
    sets = map_group_pairs(
        chunks, shared, ["chunk"], partial(_assign_tiles, similarity), _SETS_SCHEMA
    )
    return write_table(sets, make_scratch_path(docs.sparkSession, "shingle-sets"))


def _get_tile_members(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each tile's distinct sets and block count, excluding tiles with a single set."""
    members = sets.select(
        explode("tiles").alias("tile"), "set_id", "n_shingles"
    ).distinct()
    set_cost = _shingle_cost(lit(True))
    with_load = with_group_aggregates(members, "tile", "set_id", load=(F.sum, set_cost))
    n_blocks = ceil(col("load") / similarity.block_shingles)
    return checkpoint_dataframe(
        with_load.filter(col("load") > set_cost).withColumn("n_blocks", n_blocks)
    )


def _shingle_cost(condition: Column) -> Column:
    # Apply a minimum cost per set, which also bounds the number of pairs in a block.
    return when(condition, greatest("n_shingles", lit(64))).otherwise(0)


def _block(n_blocks_column: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "tile", "set_id"), col(n_blocks_column))


def _pair_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each ``is_outsider`` block once with every block in its tile, including itself."""
    is_outsider = col("is_outsider")
    cost_aggs = {
        "n_outer": (F.sum, _shingle_cost(is_outsider)),
        "n_inner": (F.sum, _shingle_cost(~is_outsider)),
    }
    with_block_counts = with_group_aggregates(
        members, "tile", "set_id", **cost_aggs
    ).withColumns(
        {name: ceil(col(name) / similarity.block_shingles) for name in cost_aggs}
    )
    n_outer = col("n_outer")
    block_id = when(is_outsider, _block("n_outer", 0)).otherwise(
        n_outer + _block("n_inner", 0)
    )
    n_paired_blocks = n_outer + when(is_outsider, col("n_inner")).otherwise(0)
    paired = with_block_counts.filter(n_outer > 0).select(
        "tile",
        "set_id",
        "component",
        block_id.alias("side"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("partner"),
    )
    block_columns = {
        "first_block": least("side", "partner"),
        "second_block": greatest("side", "partner"),
    }
    return paired.withColumns(block_columns).drop("partner")


def _compute_edges(
    assignments: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    every_link: bool = False,
) -> DataFrame:
    """Join the shingles to their task ``assignments`` and compare the sets within each task."""
    shingles = sets.filter(col("shingles").isNotNull()).select(
        "set_id", "n_shingles", "shingles"
    )
    task_inputs = assignments.join(shingles.dropDuplicates(["set_id"]), "set_id")
    return map_groups(
        task_inputs,
        _TASK_KEYS,
        partial(_compare_sets, similarity.ratio, every_link),
        _EDGES_SCHEMA,
    )


def _signature_keys(
    similarity: SimilarityConfig, chunk: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    sets = shingle_sets(RaggedArray.of_bytes(chunk["text"]), similarity.shingle_words)
    signatures = compute_signatures(sets, similarity.ratio)
    return signatures.keys, signatures.rows


def _assign_tiles(
    similarity: SimilarityConfig, chunk: pa.Table, shared: pa.Table
) -> Columns:
    chunk = sort_chunk(chunk)
    sets = shingle_sets(RaggedArray.of_bytes(chunk["text"]), similarity.shingle_words)
    signatures = compute_signatures(sets, similarity.ratio)
    indices, representatives, counts = lookup_shared_keys(signatures.keys, shared)
    rows, bands, keys = (column[indices] for column in signatures)

    # Skip each set's most frequent signatures: similar sets always share one of the rest too.
    order = np.lexsort((keys, -counts, bands, rows))
    ranks = arrays.positions_within_rows(
        arrays.run_starts_and_sizes(arrays.flag_run_starts(rows[order], bands[order]))[
            1
        ]
    )
    rare_indices = order[
        ranks >= max_skippable_signatures(bands[order], similarity.ratio)
    ]
    rows = rows[rare_indices]
    tiles = (
        arrays.mix64(representatives[rare_indices]).view(np.int64) ^ bands[rare_indices]
    )
    order = np.lexsort((tiles, rows))
    order = order[arrays.flag_run_starts(rows[order], tiles[order])]
    n_tiles = np.bincount(rows[order], minlength=len(sets))
    return {
        "doc_id": chunk["doc_id"],
        "row_key": chunk["row_key"],
        "n_shingles": sets.sizes,
        "set_id": [xxhash.xxh3_128_digest(row) if len(row) else None for row in sets],
        "tiles": pa.ListArray.from_arrays(
            arrays.sizes_to_bounds(n_tiles), tiles[order]
        ),
        "shingles": sets.as_bytes().take(
            pa.array(np.arange(len(sets)), mask=n_tiles == 0)
        ),
    }


def _compare_sets(threshold: Fraction, every_link: bool, seated: pa.Table) -> Columns:
    seated = seated.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
    sets = RaggedArray.of_bytes(seated["shingles"], np.uint64)
    sides = groups = None
    if seated["first_block"][0] != seated["second_block"][0]:
        sides = seated["side"].to_numpy()
    if not every_link:
        groups = (
            seated["component"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .copy()
        )
    set_ids = seated["set_id"].to_pylist()
    edges = [
        (*sorted((set_ids[left], set_ids[right])), score)
        for left, right, score in find_similar_sets(sets, sides, groups, threshold)
    ]
    return dict(
        zip(("left", "right", "similarity"), zip(*edges, strict=True), strict=False)
    )
