"""Job that trains an intrusion detection model on connection records and classifies new ones."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorekit.domains.connections import (
    INTRUSION_TREE_SPEC,
    filter_known_outcomes,
    with_label,
)
from scorekit.jobs.output import JobOutput, JobResult
from scorekit.models.tree_fitting import TreeSpec, fit_tree
from scorekit.models.trees import describe_tree
from scorekit.operators.datasets import held_out_rows, training_rows
from scorekit.operators.metrics import classification_metrics
from scorekit.sources.line_formats import CONNECTIONS
from scorekit.sources.text_files import scan_feed


def detect_intrusions(
    lines: DataFrame, output: str, spec: TreeSpec = INTRUSION_TREE_SPEC
) -> JobResult:
    """Fit the intrusion decision tree on the training set and classify the test set.

    Records with a null outcome are labelled as attacks, so metrics are also reported separately
    for records with a known outcome. Writes ``predictions``, ``tree``, ``model`` and
    ``quarantine``.
    """
    job = JobOutput(lines.sparkSession, output)
    with job.intake(lines, CONNECTIONS) as connections:
        labelled = with_label(connections)
        tree = fit_tree(training_rows(labelled), spec)
        job.save(tree, feed=CONNECTIONS.feed, **asdict(spec))
        scored = tree.score(held_out_rows(labelled)).select(
            "file_name",
            "line_id",
            "outcome",
            col("outcome").isNotNull().alias("has_outcome"),
            "label",
            "prediction",
        )
        with job.writing("tree", lambda: describe_tree(tree, training_rows(labelled))):
            predictions = job.write("predictions", scored)
    job.report_row("metrics", classification_metrics(predictions))
    job.report_row(
        "metrics_with_outcome",
        classification_metrics(filter_known_outcomes(predictions)),
    )
    return job.finish(predictions)


def detect_intrusions_from_files(
    spark: SparkSession,
    training: str,
    testing: str,
    output: str,
    depth: int = INTRUSION_TREE_SPEC.max_depth,
    bins: int = INTRUSION_TREE_SPEC.max_bins,
) -> JobResult:
    """Classify connection records as attack or normal with a decision tree."""
    lines = scan_feed(spark, CONNECTIONS, training=training, testing=testing)
    return detect_intrusions(
        lines, output, replace(INTRUSION_TREE_SPEC, max_depth=depth, max_bins=bins)
    )
