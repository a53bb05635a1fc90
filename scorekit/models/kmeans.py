"""k-means that fits multiple models in shared scans.

Spark ML's estimator supports neither initial centres nor multiple restarts, so ten restarts would
need ten times as many scans. Here each iteration is one scan regardless of the number of models.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from scorekit.models.clusters import Clustering, ClusterModel, Key, evaluate_clusters
from scorekit.models.kernels import squared_distances
from scorekit.operators.partitioning import repartition_small_input
from scorekit.runtime import cached

MAX_ITERATIONS = 10
N_INIT = 10

# Sample size for choosing initial centres. The iterations themselves use all points.
_INIT_SAMPLE_SIZE = 2048
_TRIALS_PER_CENTRE = 4


def refine_centres(
    points: DataFrame,
    models: Mapping[Key, ClusterModel],
    max_iterations: int = MAX_ITERATIONS,
) -> dict[Key, Clustering]:
    """Run Lloyd's algorithm from the given centres until convergence or ``max_iterations``.

    Empty clusters keep their centres. The returned aggregates correspond to the final centres.
    """
    with cached(repartition_small_input(points.select("features"))) as features:
        return _run_lloyd_iterations(features, models, max_iterations)


def _run_lloyd_iterations(
    features: DataFrame, models: Mapping[Key, ClusterModel], max_iterations: int
) -> dict[Key, Clustering]:
    runs = evaluate_clusters(features, models)
    for _ in range(max_iterations):
        updated = {key: ClusterModel(run.means().tolist()) for key, run in runs.items()}
        unconverged = {
            key: model for key, model in updated.items() if model != runs[key].model
        }
        if not unconverged:
            break
        runs |= evaluate_clusters(features, unconverged)
    return runs


def fit_best_clusterings(
    points: DataFrame,
    cluster_counts: Sequence[int],
    starts: int = N_INIT,
    spread_starts: bool = False,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 0,
) -> dict[int, Clustering]:
    """For each cluster count, return the restart with the lowest sum of squared distances.

    Initial centres are distinct random points, chosen by k-means++ if ``spread_starts`` is set.
    They depend on the data and the seed, not on partitioning. A model has fewer centres than
    requested only if there are too few distinct points. Empty input gives an empty result.
    """
    random = np.random.default_rng(seed)
    init_centres = _init_kmeans_plus_plus if spread_starts else _init_random_centres
    with cached(repartition_small_input(points.select("features"))) as features:
        pool = _sample_init_points(features, max(cluster_counts) * starts, seed)
        if not len(pool):
            return {}
        initial_models = {
            (k, start): ClusterModel(init_centres(pool, k, random).tolist())
            for k in cluster_counts
            for start in range(starts)
        }
        runs = _run_lloyd_iterations(features, initial_models, max_iterations)

    def cost(run: Clustering) -> float:
        return run.sum_squared_distance.sum()

    return {
        k: min((runs[k, start] for start in range(starts)), key=cost)
        for k in cluster_counts
    }


def fit_kmeans(
    points: DataFrame, cluster_counts: Sequence[int], **settings: int
) -> dict[int, ClusterModel]:
    """Return the models from :func:`fit_best_clusterings`, with centres in ascending order."""
    best_runs = fit_best_clusterings(points, cluster_counts, **settings)
    return {k: ClusterModel(sorted(run.model.centres)) for k, run in best_runs.items()}


def _sample_init_points(features: DataFrame, min_points: int, seed: int) -> np.ndarray:
    """Sample at least ``min_points`` distinct points by lowest hash, or all if there are fewer.

    Filtering by hash first keeps the shuffle and sort small regardless of the number of tasks.
    The sampling fraction is increased if most points turn out to be duplicates.
    """
    # Hash in single precision to ignore rounding noise in features scaled by computed means.
    feature_hash = xxhash64(col("features").cast("array<float>"), lit(seed))
    sample_key = pmod(feature_hash, lit(2**53)) / 2**53
    sample_size = max(_INIT_SAMPLE_SIZE, min_points)
    fraction = sample_size / max(features.count(), 1)
    while True:
        sampled = features.filter(sample_key < fraction).distinct()
        rows = sampled.orderBy(sample_key, "features").limit(sample_size).collect()
        if len(rows) >= min_points or fraction >= 1:
            return np.array([row.features for row in rows])
        fraction *= 64


def _init_random_centres(
    pool: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    return random.choice(pool, min(k, len(pool)), replace=False)


def _init_kmeans_plus_plus(
    pool: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++.

    Each step samples a few candidates weighted by squared distance and adds the lowest-cost one.
    """
    centres = _init_random_centres(pool, 1, random)
    sq_distances = squared_distances(pool.T, centres)[0]
    while len(centres) < k and 0 < sq_distances.sum() < np.inf:
        candidates = random.choice(
            pool, _TRIALS_PER_CENTRE, p=sq_distances / sq_distances.sum()
        )
        candidate_sq_distances = np.minimum(
            sq_distances, squared_distances(pool.T, candidates)
        )
        best = candidate_sq_distances.sum(axis=1).argmin()
        centres = np.vstack([centres, candidates[best]])
        sq_distances = candidate_sq_distances[best]
    return centres if len(centres) == k else _init_random_centres(pool, k, random)
