"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from scorekit.llm.arrays import find_roots
from scorekit.llm.tasks import Columns, map_groups
from scorekit.runtime import checkpoint_dataframe

EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for each node in ``links``, an edge list of ``left, right``.

    Each iteration relabels every node with the lowest-hashing node among itself and its neighbours.
    This shrinks any graph by a constant factor, so even long chains converge quickly. Neighbours
    are only combined through partial aggregation, and every iteration is checkpointed. Once at
    most ``edges_per_task`` edges remain, a single task contracts them without further shuffles.
    """
    links = checkpoint_dataframe(links.select("left", "right").filter("left <> right"))
    label_maps = []
    while links.count() > edges_per_task:
        label_maps.append(
            checkpoint_dataframe(_find_min_neighbours(links, seed=len(label_maps)))
        )
        links = _relabel_nodes(
            _relabel_nodes(links, "left", label_maps[-1]), "right", label_maps[-1]
        )
        links = checkpoint_dataframe(links.filter("left <> right").distinct())
    remaining_edges = links.withColumn("group", lit("rest"))
    components = map_groups(
        remaining_edges,
        ["group"],
        _contract_edges,
        links.toDF("node", "component").schema,
    )
    for label_map in reversed(label_maps):
        components = _relabel_nodes(label_map, "component", components)
    return checkpoint_dataframe(components)


def _find_min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    endpoints = ("left", "right")
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in endpoints
    ]
    candidates = links.select(
        explode(array(*endpoints)).alias("node"), least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _relabel_nodes(rows: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = rows.join(label_map.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*rows.columns)


def _contract_edges(links: pa.Table) -> Columns:
    nodes = pa.concat_arrays(
        [*links["left"].chunks, *links["right"].chunks]
    ).dictionary_encode()
    endpoints = nodes.indices.to_numpy().reshape(2, -1)
    parents = np.arange(len(nodes.dictionary))
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        parents = find_roots(parents)
        endpoints = parents[endpoints]
    return {"node": nodes.dictionary, "component": nodes.dictionary.take(parents)}
