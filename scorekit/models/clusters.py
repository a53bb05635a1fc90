"""Cluster assignment, cost and silhouette computation for sets of cluster centres.

Input ``features`` must be finite and have the same dimension as the centres. All models share a
single scan. Distances are computed on Arrow batches because, as column expressions, a dozen
centres generate more code than the JVM will compile and run many times slower.
"""

from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline

from scorekit.functions.literals import nested_literal
from scorekit.models.batch_sums import sum_dense_summaries
from scorekit.models.kernels import (
    cluster_sums,
    to_coordinate_matrix,
    nearest_centres,
    silhouettes,
)
from scorekit.sources.tables import create_dataframe

Key = TypeVar("Key", bound=Hashable)


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres, indexed by cluster ID. Each point is assigned to its nearest centre."""

    centres: list[list[float]]


@dataclass(frozen=True)
class Clustering:
    """A cluster model with per-cluster aggregates of the assigned points."""

    model: ClusterModel
    n_points: np.ndarray
    sum_distance: np.ndarray
    sum_squared_distance: np.ndarray
    sum_features: np.ndarray

    def means(self) -> np.ndarray:
        """Return the mean of each cluster's points, or its centre if the cluster is empty."""
        sizes = self.n_points[:, None]
        return np.where(
            sizes > 0, self.sum_features / np.maximum(sizes, 1), self.model.centres
        )

    def variances(self) -> np.ndarray:
        """Return the mean squared distance from each cluster's points to the cluster mean."""
        centre_mse = self.sum_squared_distance / np.maximum(self.n_points, 1)
        return np.maximum(
            centre_mse - np.square(self.means() - self.model.centres).sum(1), 0
        )


def assign_clusters(points: DataFrame, models: Mapping[int, ClusterModel]) -> DataFrame:
    """Assign each point to its nearest centre, returning one row per point and model.

    Adds ``model_id``, ``cluster``, ``centre`` and ``distance``.
    """
    centre_sets = [np.array(model.centres) for model in models.values()]
    offsets = np.cumsum([0, *map(len, centre_sets)])[:-1]
    all_centres = nested_literal(
        [
            {"model_id": model_id, "cluster": cluster, "centre": centre}
            for model_id, model in models.items()
            for cluster, centre in enumerate(model.centres)
        ],
        "array<struct<model_id: bigint, cluster: int, centre: array<double>>>",
    )
    nearest_type = "array<struct<_place: bigint, distance: double>>"

    @arrow_udf(nearest_type)
    def find_nearest_centres(features: pa.Array) -> pa.Array:
        batch = to_coordinate_matrix(features, centre_sets[0].shape[1])
        clusters, sq_distances = zip(
            *[nearest_centres(batch, c) for c in centre_sets], strict=True
        )
        columns = [
            np.column_stack(clusters) + offsets,
            np.sqrt(np.column_stack(sq_distances)),
        ]
        matches = pa.StructArray.from_arrays(
            [c.ravel() for c in columns], ["_place", "distance"]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(matches) + 1, len(centre_sets)), matches
        )

    nearest = find_nearest_centres("features") if models else array().cast(nearest_type)
    return (
        points.select("*", inline(nearest))
        .withColumn("_centre", all_centres[col("_place")])
        .select(*points.columns, "_centre.*", "distance")
    )


def evaluate_clusters(
    points: DataFrame, models: Mapping[Key, ClusterModel]
) -> dict[Key, Clustering]:
    """Assign points to clusters and compute per-cluster aggregates for each model."""
    if not models:
        return {}
    centre_sets = [np.array(model.centres) for model in models.values()]
    sums = sum_dense_summaries(
        points,
        centre_sets[0].shape[1],
        lambda batch: np.concatenate(
            [cluster_sums(batch, centres) for centres in centre_sets]
        ),
    )
    model_stats = np.split(
        sums, np.cumsum([len(centres) for centres in centre_sets])[:-1]
    )
    return {
        key: Clustering(
            model, stats[:, 0].astype(int), stats[:, 1], stats[:, 2], stats[:, 3:]
        )
        for (key, model), stats in zip(models.items(), model_stats, strict=True)
    }


def describe_clusters(
    spark: SparkSession, clusterings: Mapping[int, Clustering]
) -> DataFrame:
    """Return one row per model and cluster with its centre, point count and distance sums."""
    rows = []
    for model_id, clustering in clusterings.items():
        sums = (
            clustering.n_points,
            clustering.sum_distance,
            clustering.sum_squared_distance,
        )
        clusters = zip(clustering.model.centres, *sums, strict=True)
        rows += [
            (model_id, cluster_id, *cluster)
            for cluster_id, cluster in enumerate(clusters)
        ]
    return create_dataframe(
        spark,
        rows,
        "model_id bigint, cluster int, centre array<double>, n_points bigint, "
        "sum_distance double, sum_squared_distance double",
    )


def silhouette(points: DataFrame, models: Mapping[int, ClusterModel]) -> DataFrame:
    """Compute each model's exact mean silhouette score in two scans, using squared distance.

    The score is null with fewer than two non-empty clusters. Empty input produces no rows.
    """
    schema = "model_id bigint, n_points bigint, n_clusters int, silhouette double"
    clusterings = evaluate_clusters(points, models)
    if not any(clustering.n_points.any() for clustering in clusterings.values()):
        return create_dataframe(points.sparkSession, [], schema)
    summaries = [
        (np.array(c.model.centres), c.n_points, c.means(), c.variances())
        for c in clusterings.values()
    ]

    def sum_silhouettes(batch: np.ndarray) -> np.ndarray:
        return np.array(
            [
                silhouettes(batch, nearest_centres(batch, centres)[0], *moments).sum()
                for centres, *moments in summaries
            ]
        )

    totals = sum_dense_summaries(points, summaries[0][0].shape[1], sum_silhouettes)
    rows = []
    for (model_id, clustering), total in zip(clusterings.items(), totals, strict=True):
        n_points = clustering.n_points.sum()
        n_clusters = np.count_nonzero(clustering.n_points)
        rows.append(
            (
                model_id,
                n_points,
                n_clusters,
                total / n_points if n_clusters > 1 else None,
            )
        )
    return create_dataframe(points.sparkSession, rows, schema)
