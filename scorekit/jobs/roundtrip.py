"""Job that scores raw rows before and after a model save/load round trip for comparison."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scorekit.domains.connections import (
    INTRUSION_TREE_SPEC,
    filter_complete_rows,
    with_label,
)
from scorekit.domains.points import filter_valid_dense, filter_binary_labels
from scorekit.jobs.output import JobOutput, JobResult
from scorekit.jobs.points import DEFAULT_CLUSTERS
from scorekit.models.clusters import ClusterModel, assign_clusters
from scorekit.models.kmeans import fit_kmeans
from scorekit.models.linear import LinearModel, fit_svm, score_linear
from scorekit.models.storage import load_model
from scorekit.models.tree_fitting import fit_tree
from scorekit.models.trees import TreeModel
from scorekit.operators.datasets import held_out_rows, training_rows
from scorekit.runtime import run_concurrently
from scorekit.sources.line_formats import CONNECTIONS, LABELED_POINTS, POINTS
from scorekit.sources.schemas import LABELED_POINT_SIZE, POINT_SIZE

_LINE_FORMATS_BY_MODEL = {"tree": CONNECTIONS, "svm": LABELED_POINTS, "kmeans": POINTS}


def model_roundtrip(
    connections: DataFrame,
    labeled_points: DataFrame,
    unlabeled_points: DataFrame,
    output: str,
) -> JobResult:
    """Fit decision tree, SVM and k-means models, and score before saving and after reloading.

    Writes the models to ``tree``, ``svm`` and ``kmeans``, and both scores to ``predictions``.
    """
    spark = connections.sparkSession
    job = JobOutput(spark, output)
    valid_connections = with_label(filter_complete_rows(connections))
    valid_labeled = filter_valid_dense(labeled_points, LABELED_POINT_SIZE)
    valid_unlabeled = filter_valid_dense(unlabeled_points, POINT_SIZE)
    tree, svm, kmeans_models = run_concurrently(
        spark,
        [
            partial(fit_tree, training_rows(valid_connections), INTRUSION_TREE_SPEC),
            partial(
                fit_svm,
                filter_binary_labels(training_rows(valid_labeled)),
                LABELED_POINT_SIZE,
            ),
            partial(fit_kmeans, valid_unlabeled, [DEFAULT_CLUSTERS]),
        ],
    )
    cases = [
        ("tree", tree, held_out_rows(valid_connections), "connection_id"),
        ("svm", svm, held_out_rows(valid_labeled), "point_id"),
        *[
            ("kmeans", model, valid_unlabeled, "point_id")
            for model in kmeans_models.values()
        ],
    ]
    results = []
    for name, model, rows, id_col in cases:
        reloaded = load_model(
            spark, job.save(model, name, feed=_LINE_FORMATS_BY_MODEL[name].feed)
        )
        scored_before = _with_prediction(rows, model, "prediction_before")
        scored_after = _with_prediction(scored_before, reloaded, "prediction_after")
        key_cols = lit(name).alias("model"), col(id_col).alias("row_id")
        results.append(
            scored_after.select(*key_cols, "prediction_before", "prediction_after")
        )
    return job.finish(job.write("predictions", reduce(DataFrame.union, results)))


def _with_prediction(
    rows: DataFrame, model: TreeModel | LinearModel | ClusterModel, output_col: str
) -> DataFrame:
    if isinstance(model, TreeModel):
        return model.score(rows, output_col)
    if isinstance(model, LinearModel):
        scored = score_linear(rows, {0: model}, len(model.weights))
        return scored.select(*rows.columns, col("prediction").alias(output_col))
    assignments = assign_clusters(rows, {0: model})
    return assignments.select(
        *rows.columns, col("cluster").cast("double").alias(output_col)
    )
