"""Jobs that fit linear classifiers and clustering models on numeric point files."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from scorekit.jobs.output import JobOutput, JobResult
from scorekit.models import kmeans
from scorekit.models.clusters import ClusterModel, assign_clusters
from scorekit.models.linear import (
    LOGISTIC,
    MAX_ITERATIONS,
    PENALTY,
    SVM,
    fit_linear_models,
    fit_logistic,
    fit_svm,
    compute_linear_losses,
    score_linear,
)
from scorekit.operators.metrics import classification_metrics
from scorekit.operators.partitioning import repartition_small_input
from scorekit.runtime import run_concurrently
from scorekit.sources.line_formats import (
    LABELED_POINTS,
    POINTS,
    LineFormat,
    count_lines_by_dimension,
)
from scorekit.sources.schemas import LABELED_POINT_SIZE, POINT_SIZE
from scorekit.sources.tables import create_dataframe
from scorekit.sources.text_files import scan_feed

DEFAULT_CLUSTERS = 2
# Sentinel value: infer the vector size from the most common feature count.
ANY_SIZE = 0


def logistic_training_error(
    lines: DataFrame,
    output: str,
    size: int = LABELED_POINT_SIZE,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Fit logistic regression on all labelled lines and compute its training error.

    Writes a single-row ``summary``, ``quarantine`` and, if any line is valid, ``model``.
    """
    spark = lines.sparkSession
    job = JobOutput(spark, output)
    with job.intake(lines, replace(LABELED_POINTS, vector_size=size)) as points:
        model = fit_logistic(points, size, penalty, iterations)
        metrics = compute_linear_losses(
            score_linear(points, {0: model}, size), penalty=penalty
        ).first()
    summary_row = (0, 0, 0, None, None, None)
    if metrics is not None:
        job.save(
            model, feed=LABELED_POINTS.feed, penalty=penalty, iterations=iterations
        )
        counts = metrics.n_points, metrics.n_positive, metrics.n_wrong
        summary_row = (*counts, metrics.error_rate, metrics.objective, model.weights)
    summary = create_dataframe(
        spark,
        [summary_row],
        "n_rows bigint, n_positive bigint, n_wrong bigint, "
        "training_error double, objective double, weights array<double>",
    )
    job.report_row("summary", summary)
    return job.finish(job.write("summary", summary))


def fit_and_score_svm(
    lines: DataFrame,
    output: str,
    size: int = LABELED_POINT_SIZE,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Fit a linear support vector machine on all labelled lines and classify the same lines.

    Writes ``predictions``, ``quarantine`` and, if any line is valid, ``model``.
    """
    job = JobOutput(lines.sparkSession, output)
    with job.intake(lines, replace(LABELED_POINTS, vector_size=size)) as points:
        model = fit_svm(points, size, penalty, iterations)
        scored = score_linear(points, {0: model}, size)
        columns = ("file_name", "line_id", "label", "margin", "prediction")
        predictions = job.write("predictions", scored.select(*columns))
    metrics = classification_metrics(predictions).first()
    if metrics.n_rows:
        job.save(
            model, feed=LABELED_POINTS.feed, penalty=penalty, iterations=iterations
        )
    job.report("metrics", metrics.asDict())
    return job.finish(predictions)


def run_kmeans_clustering(
    lines: DataFrame,
    output: str,
    size: int = POINT_SIZE,
    clusters: int = DEFAULT_CLUSTERS,
    starts: int = kmeans.N_INIT,
    iterations: int = kmeans.MAX_ITERATIONS,
) -> JobResult:
    """Cluster all points using k-means with multiple random initializations.

    Writes ``clusters`` (non-empty clusters only), ``assignments``, ``model`` and ``quarantine``.
    """
    job = JobOutput(lines.sparkSession, output)
    with job.intake(lines, replace(POINTS, vector_size=size)) as points:
        models = kmeans.fit_kmeans(
            points, [clusters], starts=starts, max_iterations=iterations
        )
        columns = ("file_name", "line_id", "cluster", "centre", "distance")
        assignments = job.write(
            "assignments", assign_clusters(points, models).select(*columns)
        )
    if models:
        job.save(
            models[clusters], feed=POINTS.feed, starts=starts, iterations=iterations
        )
    costs = assignments.groupBy("cluster", "centre").agg(
        count("*").alias("n_points"),
        F.sum("distance").alias("sum_distance"),
        F.sum(col("distance") * col("distance")).alias("sum_squared_distance"),
    )
    result_df = job.write("clusters", costs)
    job.report_row(
        "total", result_df.agg(*[F.sum(name).alias(name) for name in costs.columns[2:]])
    )
    return job.finish(result_df)


def fit_with_inferred_size(
    labeled_lines: DataFrame | None,
    point_lines: DataFrame | None,
    output: str,
    labeled_size: int = ANY_SIZE,
    point_size: int = ANY_SIZE,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
    clusters: int = DEFAULT_CLUSTERS,
    starts: int = kmeans.N_INIT,
    kmeans_iterations: int = kmeans.MAX_ITERATIONS,
) -> JobResult:
    """Resolve each feed's vector size, then fit both linear models and k-means.

    Writes ``summary`` and, for each feed with valid lines, a subdirectory named after the feed
    containing its models, ``quarantine`` and report.
    """
    spark = (labeled_lines or point_lines).sparkSession
    job = JobOutput(spark, output)

    def fit_and_save_linear(
        feed_job: JobOutput, points: DataFrame, size: int
    ) -> list[tuple]:
        models = fit_linear_models(
            points, size, [(LOGISTIC, penalty), (SVM, penalty)], iterations
        )
        for model in models:
            feed_job.save(
                model,
                model.kind,
                feed=LABELED_POINTS.feed,
                penalty=penalty,
                iterations=iterations,
            )
        losses = compute_linear_losses(
            score_linear(points, dict(enumerate(models)), size), penalty=penalty
        )
        model_losses = zip(models, sorted(losses.collect()), strict=True)
        return [
            (model.kind, [model.weights], loss.objective)
            for model, loss in model_losses
        ]

    def fit_and_save_kmeans(
        feed_job: JobOutput, points: DataFrame, size: int
    ) -> list[tuple]:
        best_by_k = kmeans.fit_best_clusterings(
            points, [clusters], starts, max_iterations=kmeans_iterations
        )
        centres = sorted(best_by_k[clusters].model.centres)
        model = ClusterModel(centres + centres[-1:] * (clusters - len(centres)))
        feed_job.save(
            model,
            "kmeans",
            feed=POINTS.feed,
            starts=starts,
            iterations=kmeans_iterations,
        )
        return [
            ("kmeans", model.centres, best_by_k[clusters].sum_squared_distance.sum())
        ]

    def process_feed(
        lines: DataFrame, line_format: LineFormat, n_used: int
    ) -> list[tuple]:
        feed_job = JobOutput(spark, f"{output}/{line_format.feed}")
        size = line_format.vector_size
        with feed_job.intake(lines, line_format) as points:
            summaries = (
                fit_and_save_linear if line_format.label else fit_and_save_kmeans
            )(feed_job, points, size)
        n_lines = sum(
            stats["lines"] for stats in feed_job.finish(points).report["input"].values()
        )
        return [
            (name, size, n_used, n_lines - n_used, *fields)
            for name, *fields in summaries
        ]

    feeds = (labeled_lines, LABELED_POINTS, labeled_size), (
        point_lines,
        POINTS,
        point_size,
    )
    tasks, counts_by_feed = [], {}
    for lines, line_format, declared_size in feeds:
        if lines is not None:
            counts = counts_by_feed[line_format.feed] = count_lines_by_dimension(
                repartition_small_input(lines), line_format
            )
            if counts or declared_size:
                size = _resolve_feature_size(counts, declared_size)
                tasks.append(
                    partial(
                        process_feed,
                        lines,
                        replace(line_format, vector_size=size),
                        counts[size],
                    )
                )
    job.report("widths", counts_by_feed)
    summary = create_dataframe(
        spark,
        [row for rows in run_concurrently(spark, tasks) for row in rows],
        "model string, width int, n_used bigint, n_rejected bigint, "
        "parameters array<array<double>>, objective double",
    )
    return job.finish(job.write("summary", summary))


def _resolve_feature_size(counts: Mapping[int, int], declared_size: int) -> int:
    """Return the declared size if set, else the most common feature count (smallest on a tie)."""
    size = declared_size or max(sorted(counts), key=counts.get, default=None)
    if size not in counts:
        raise ValueError(
            f"No line has {declared_size or 'any'} features; lines by width: {counts}"
        )
    return size


def _read_lines_and_size(
    spark: SparkSession, line_format: LineFormat, path: str, size: int
) -> tuple[DataFrame, int]:
    lines = scan_feed(spark, line_format, training=path)
    return lines, _resolve_feature_size(
        count_lines_by_dimension(lines, line_format), size
    )


def logistic_training_error_from_files(
    spark: SparkSession,
    points: str,
    output: str,
    size: int = ANY_SIZE,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Fit logistic regression on labelled point files and report its training error.

    A size of 0 uses the most common feature count. Fails if no line matches the size.
    """
    lines, size = _read_lines_and_size(spark, LABELED_POINTS, points, size)
    return logistic_training_error(lines, output, size, penalty, iterations)


def svm_training_predictions_from_files(
    spark: SparkSession,
    points: str,
    output: str,
    size: int = ANY_SIZE,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Fit a support vector machine on labelled point files and classify the training points.

    A size of 0 uses the most common feature count. Fails if no line matches the size.
    """
    lines, size = _read_lines_and_size(spark, LABELED_POINTS, points, size)
    return fit_and_score_svm(lines, output, size, penalty, iterations)


def kmeans_clustering_from_files(
    spark: SparkSession,
    points: str,
    output: str,
    size: int = ANY_SIZE,
    clusters: int = DEFAULT_CLUSTERS,
    starts: int = kmeans.N_INIT,
    iterations: int = kmeans.MAX_ITERATIONS,
) -> JobResult:
    """Run k-means on point files and report the cluster centres and total distance.

    A size of 0 uses the most common feature count. Fails if no line matches the size.
    """
    lines, size = _read_lines_and_size(spark, POINTS, points, size)
    return run_kmeans_clustering(lines, output, size, clusters, starts, iterations)


def fit_any_width_from_files(
    spark: SparkSession,
    output: str,
    labeled_points: str = "",
    points: str = "",
    labeled_size: int = ANY_SIZE,
    point_size: int = ANY_SIZE,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
    clusters: int = DEFAULT_CLUSTERS,
    starts: int = kmeans.N_INIT,
    kmeans_iterations: int = kmeans.MAX_ITERATIONS,
) -> JobResult:
    """Fit linear models on labelled point files and k-means on unlabelled ones, of any dimension.

    A size of 0 uses the most common feature count. Fails if no line matches an explicit size.
    """
    if not (labeled_points or points):
        raise ValueError("Name labelled point files, plain point files or both")
    feeds = [
        scan_feed(spark, line_format, training=path) if path else None
        for line_format, path in ((LABELED_POINTS, labeled_points), (POINTS, points))
    ]
    hyperparams = penalty, iterations, clusters, starts, kmeans_iterations
    return fit_with_inferred_size(
        *feeds, output, labeled_size, point_size, *hyperparams
    )
