"""Online learning: update models from a stream without reprocessing earlier rows."""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bitwise_not,
    col,
    count,
    explode,
    inline,
    lit,
    ln,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from scorekit.domains.elements import FEATURES, with_label
from scorekit.functions.vectors import euclidean_distance
from scorekit.models.batch_sums import sum_dense_summaries
from scorekit.models.bayes import LABELS, SMOOTHING
from scorekit.models.clusters import ClusterModel
from scorekit.models.kernels import weighted_cluster_sums
from scorekit.operators.datasets import filter_not_null
from scorekit.operators.ordering import with_row_number
from scorekit.runtime import cached
from scorekit.sources.tables import create_dataframe
from scorekit.streaming.sinks import (
    start_incremental_aggregation,
    open_table,
    start_foreach_batch_sink,
)

# Exponential decay half-life: a point's weight halves each time this many newer points arrive.
HALF_LIFE_POINTS = 1_000

_COUNT_COLUMNS = [f"count_{label}" for label in LABELS]
_CENTRES_SCHEMA = (
    "model_id bigint, cluster int, centre array<double>, weight double, n_points bigint, "
    "start array<double>"
)


def start_title_bayes(
    elements: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally train a naive Bayes title model by adding each micro-batch's term counts.

    An element's terms are its nine features cast to strings, unhashed. Elements with a null
    feature are skipped.
    """

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("term").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )

    terms = with_label(filter_not_null(elements, FEATURES)).select(
        explode(array(*[col(name).cast("string") for name in FEATURES])).alias("term"),
        *[
            (col("label") == label).cast("bigint").alias(_COUNT_COLUMNS[label])
            for label in LABELS
        ],
    )
    # Every micro-batch updates most of the vocabulary, so sharding only parallelises the write.
    return start_incremental_aggregation(
        terms, folder, merge_counts, merge_counts, "pmod(hash(term), 8)", interval
    )


def read_title_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log priors and log likelihoods from the stored counts for each observed label."""
    counts = open_table(spark, folder).read()
    n_terms, *totals = (
        counts.agg(count("*"), *map(F.sum, _COUNT_COLUMNS)).fillna(0).first()
    )
    n_rows = [total / len(FEATURES) for total in totals]
    observed_labels = [label for label in LABELS if totals[label]]
    parameters = [
        struct(
            lit(label),
            "term",
            col(_COUNT_COLUMNS[label]).alias("term_count"),
            ln(
                (col(_COUNT_COLUMNS[label]) + SMOOTHING)
                / (totals[label] + SMOOTHING * n_terms)
            ),
            ln(
                lit(
                    (n_rows[label] + SMOOTHING)
                    / (sum(n_rows) + SMOOTHING * len(observed_labels))
                )
            ),
        )
        for label in observed_labels
    ]
    parameter_array = array(*parameters).cast(
        "array<struct<label: double, term: string, term_count: bigint, "
        "log_likelihood: double, log_prior: double>>"
    )
    return counts.select(inline(parameter_array))


class _Centre(NamedTuple):
    """A row of the cluster centres table."""

    model_id: int
    cluster: int
    centre: list[float]
    weight: float
    n_points: int
    start: list[float]

    def moved(self, sums: np.ndarray, decay: float) -> "_Centre":
        """Return the centre after scaling its weight by ``decay`` and merging in new points.

        ``sums`` holds the new points' count, total weight and weighted feature sums.
        """
        n_new, batch_weight, *feature_sums = sums
        decayed_weight = self.weight * decay
        centre = self.centre
        weight = decayed_weight + batch_weight
        if batch_weight >= np.finfo(float).tiny:
            centre = (
                (decayed_weight * np.array(centre) + feature_sums) / weight
            ).tolist()
        return self._replace(
            centre=centre, weight=weight, n_points=self.n_points + int(n_new)
        )


def start_kmeans(
    points: DataFrame,
    models: Mapping[int, ClusterModel],
    folder: str,
    half_life: float = HALF_LIFE_POINTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Run streaming k-means on valid points, initialised from ``models`` on the first run.

    A centre is the weighted mean of its assigned points, and a point's weight halves for every
    ``half_life`` subsequent points. Within a micro-batch of any size, points are ordered by
    ``point_id`` and assigned to the nearest centre as of the start of the batch.
    """
    spark = points.sparkSession
    table = open_table(spark, folder)
    if not table.exists:
        initial_centres = [
            _Centre(model_id, cluster, centre, weight=0.0, n_points=0, start=centre)
            for model_id, model in models.items()
            for cluster, centre in enumerate(model.centres)
        ]
        table.replace_shards(create_dataframe(spark, initial_centres, _CENTRES_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the table has only one row per centre of the initial models.
        centres = sorted(_Centre(*row) for row in table.read().collect())
        if centres:
            with cached(batch_df):
                centres = _update_centres(centres, batch_df, half_life)
        table.replace_shards(
            create_dataframe(spark, centres, _CENTRES_SCHEMA), batch_id
        )

    return start_foreach_batch_sink(
        points.select("point_id", "features"), folder, table, process_batch, interval
    )


def _update_centres(
    centres: list[_Centre], points: DataFrame, half_life: float
) -> list[_Centre]:
    """Update the centres of all models in a single aggregation over the new points.

    ``centres`` must be sorted by model and cluster.
    """
    by_model = groupby(centres, key=lambda row: row.model_id)
    centre_matrices = [
        np.array([row.centre for row in model_rows]) for _, model_rows in by_model
    ]
    keyed_df = points.withColumn("_reverse", bitwise_not("point_id"))
    weight = F.pow(0.5, col("n_later") / half_life)
    weighted_df = with_row_number(keyed_df, [], "_reverse", "n_later").select(
        array_prepend("features", weight).alias("features")
    )
    sums = sum_dense_summaries(
        weighted_df,
        1 + centre_matrices[0].shape[1],
        lambda batch: np.concatenate(
            [weighted_cluster_sums(batch, matrix) for matrix in centre_matrices]
        ),
    )
    decay = 0.5 ** (sums[:, 0].sum() / len(centre_matrices) / half_life)
    return [
        row.moved(cluster_sums, decay)
        for row, cluster_sums in zip(centres, sums, strict=True)
    ]


def read_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current cluster centres.

    Each has its decayed ``weight``, the cumulative ``n_points`` assigned to it, and its ``shift``:
    the Euclidean distance from its initial position.
    """
    shift = euclidean_distance(col("centre"), col("start"))
    return open_table(spark, folder).read().withColumn("shift", shift).drop("start")
