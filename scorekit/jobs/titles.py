"""Jobs that train title classifiers on labelled element files and detect titles on new pages."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorekit.domains.elements import (
    attach_text,
    is_title_candidate,
    with_feature_text,
    with_label,
)
from scorekit.domains.title_models import (
    FULL_TREE_SPEC,
    GEOMETRY_TREE_SPEC,
    fit_field_bayes,
    fit_token_model,
    with_hashed_features,
)
from scorekit.jobs.output import JobOutput, JobResult
from scorekit.models.storage import load_model
from scorekit.models.text import MAX_ITERATIONS, PENALTY
from scorekit.models.tree_fitting import TreeSpec, fit_tree
from scorekit.models.trees import TreeModel, describe_tree
from scorekit.operators.datasets import held_out_rows, training_rows
from scorekit.operators.metrics import classification_metrics, prediction_counts
from scorekit.operators.ordering import with_row_number
from scorekit.operators.partitioning import repartition_small_input
from scorekit.operators.predictions import filter_predicted, mark_correct
from scorekit.runtime import alongside, checkpoint_dataframe, make_scratch_path
from scorekit.sources import filesystem
from scorekit.sources.element_text import (
    validate_text_files,
    element_texts,
    scan_text_files,
    filter_unreadable_files,
)
from scorekit.sources.line_formats import ELEMENTS
from scorekit.sources.tables import write_table
from scorekit.sources.text_files import scan_feed


def extract_titles(
    lines: DataFrame,
    text_files: DataFrame,
    output: str,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Fit the token model, score the test pages and look up the text of predicted titles.

    Writes ``titles``, ``candidates``, ``model``, ``quarantine`` and ``unreadable_texts``.
    """
    spark = lines.sparkSession
    job = JobOutput(spark, output)

    def parse_texts() -> DataFrame:
        staged = write_table(
            validate_text_files(repartition_small_input(text_files)),
            make_scratch_path(spark, "texts"),
        )
        job.write("unreadable_texts", filter_unreadable_files(staged))
        return element_texts(staged)

    with alongside(spark, parse_texts) as texts_future, job.intake(
        lines, ELEMENTS
    ) as elements:
        candidates = held_out_rows(elements).filter(is_title_candidate())
        numbered_candidates = with_row_number(candidates, ["page_id"], "line_id")
        with alongside(
            spark, lambda: checkpoint_dataframe(numbered_candidates)
        ) as candidates_future:
            model = fit_token_model(training_rows(elements), penalty, iterations)
            job.save(model, feed=ELEMENTS.feed, penalty=penalty, iterations=iterations)
        scored = job.write(
            "candidates", model.score(with_feature_text(candidates_future.result()))
        )
    with alongside(
        spark, lambda: job.report_row("predictions", prediction_counts(scored))
    ):
        titles = attach_text(filter_predicted(scored), texts_future.result())
        columns = ("page_id", "line_id", "id", "tag", "text", "probability")
        result_df = job.write("titles", titles.select(*columns))
    return job.finish(result_df)


def title_tree(
    lines: DataFrame, output: str, spec: TreeSpec = FULL_TREE_SPEC
) -> JobResult:
    """Fit a decision tree on all features and evaluate it before saving and after reloading.

    Writes ``predictions``, ``model``, ``tree`` and ``quarantine``. Correctly classified rows are
    in the ``correct=true`` partition of ``predictions``.
    """
    spark = lines.sparkSession
    job = JobOutput(spark, output)
    with job.intake(lines, ELEMENTS) as elements:
        labelled = with_label(elements)
        tree = fit_tree(training_rows(labelled), spec)
        metrics_before = classification_metrics(tree.score(held_out_rows(labelled)))
        with alongside(
            spark, lambda: job.report_row("metrics_before_saving", metrics_before)
        ):
            reloaded = load_model(
                spark, job.save(tree, feed=ELEMENTS.feed, **asdict(spec))
            )
            predictions = _write_tree_outputs(job, reloaded, labelled)
    return job.finish(predictions)


def title_tree_geometry(
    lines: DataFrame, output: str, spec: TreeSpec = GEOMETRY_TREE_SPEC
) -> JobResult:
    """Fit a decision tree on tag code and geometry features and classify the test set.

    Writes the same tables as :func:`title_tree`.
    """
    job = JobOutput(lines.sparkSession, output)
    with job.intake(lines, ELEMENTS) as elements:
        labelled = with_label(elements)
        tree = fit_tree(training_rows(labelled), spec)
        job.save(tree, feed=ELEMENTS.feed, **asdict(spec))
        predictions = _write_tree_outputs(job, tree, labelled)
    return job.finish(predictions)


def _write_tree_outputs(
    job: JobOutput, tree: TreeModel, labelled: DataFrame
) -> DataFrame:
    """Write the tree summary and test predictions, report metrics and return the predictions."""
    with job.writing("tree", lambda: describe_tree(tree, training_rows(labelled))):
        scored = mark_correct(tree.score(held_out_rows(labelled)))
        predictions = job.write("predictions", scored, partition_by=["correct"])
        job.report_row("metrics", classification_metrics(predictions))
    return predictions


def title_naive_bayes(lines: DataFrame, output: str) -> JobResult:
    """Fit naive Bayes on each element's hashed fields and classify the test set.

    Writes ``predictions``, ``model`` and ``quarantine``.
    """
    job = JobOutput(lines.sparkSession, output)
    with job.intake(lines, ELEMENTS) as elements:
        labelled = with_label(elements)
        model = fit_field_bayes(training_rows(labelled))
        job.save(model, feed=ELEMENTS.feed)
        scored = model.score(with_hashed_features(held_out_rows(labelled)))
        predictions = job.write("predictions", scored.drop("indices", "entries"))
    job.report_row("metrics", classification_metrics(predictions))
    return job.finish(predictions)


def extract_titles_from_files(
    spark: SparkSession,
    training: str,
    testing: str,
    texts: str,
    output: str,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Detect titles on the test pages and extract their text.

    An element file is matched to a JSON file if their paths relative to the input roots differ
    only by extension, or if ``testing`` and ``texts`` each point to a single file.
    """
    lines = scan_feed(spark, ELEMENTS, training=training, testing=testing)
    text_files = scan_text_files(spark, texts)
    if filesystem.is_file(spark, testing) and filesystem.is_file(spark, texts):
        shared_page_id = lit(0).cast("bigint")
        lines, text_files = (
            df.withColumn("page_id", shared_page_id) for df in (lines, text_files)
        )
    return extract_titles(lines, text_files, output, penalty, iterations)


def title_tree_from_files(
    spark: SparkSession,
    training: str,
    testing: str,
    output: str,
    depth: int = FULL_TREE_SPEC.max_depth,
    bins: int = FULL_TREE_SPEC.max_bins,
) -> JobResult:
    """Detect titles with a decision tree trained on all features, and save the model."""
    lines = scan_feed(spark, ELEMENTS, training=training, testing=testing)
    return title_tree(
        lines, output, replace(FULL_TREE_SPEC, max_depth=depth, max_bins=bins)
    )


def title_tree_geometry_from_files(
    spark: SparkSession,
    training: str,
    testing: str,
    output: str,
    depth: int = GEOMETRY_TREE_SPEC.max_depth,
    bins: int = GEOMETRY_TREE_SPEC.max_bins,
) -> JobResult:
    """Detect titles with a decision tree trained on tag code and geometry features."""
    lines = scan_feed(spark, ELEMENTS, training=training, testing=testing)
    return title_tree_geometry(
        lines, output, replace(GEOMETRY_TREE_SPEC, max_depth=depth, max_bins=bins)
    )


def title_naive_bayes_from_files(
    spark: SparkSession, training: str, testing: str, output: str
) -> JobResult:
    """Detect titles with a naive Bayes model trained on hashed fields."""
    return title_naive_bayes(
        scan_feed(spark, ELEMENTS, training=training, testing=testing), output
    )
