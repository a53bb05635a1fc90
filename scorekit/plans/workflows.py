"""End-to-end jobs that run on the raw text files landed in a data directory."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorekit.jobs import (
    intrusions,
    overheating,
    points,
    roundtrip,
    scoring,
    selection,
    titles,
)
from scorekit.operators.datasets import held_out_rows, training_rows
from scorekit.runtime import run_concurrently, make_scratch_path
from scorekit.sources.line_formats import (
    CONNECTIONS,
    ELEMENTS,
    LABELED_POINTS,
    POINTS,
    READINGS,
)
from scorekit.sources.tables import read_table
from scorekit.sources.text_files import read_landed_feed

_ELEMENT_PREDICTION = ("line_id", "page_id", "label", "prediction")


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the title model, score the test pages and return the text of predicted titles."""
    lines_df = read_landed_feed(spark, data_dir, ELEMENTS)
    texts_df = read_table(spark, data_dir, "page_texts")
    return titles.extract_titles(
        lines_df, texts_df, make_scratch_path(spark, "extract_titles")
    ).rows


def title_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test element lines with a depth-5 tree that was saved and reloaded."""
    lines_df = read_landed_feed(spark, data_dir, ELEMENTS)
    result = titles.title_tree(lines_df, make_scratch_path(spark, "title_tree"))
    return result.rows.select(*_ELEMENT_PREDICTION, "correct")


def title_tree_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test element lines with a depth-4 tree using tag code and geometry features."""
    lines_df = read_landed_feed(spark, data_dir, ELEMENTS)
    result = titles.title_tree_geometry(
        lines_df, make_scratch_path(spark, "title_tree_geometry")
    )
    return result.rows.select(*_ELEMENT_PREDICTION, "correct")


def title_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test element lines with naive Bayes using hashed features."""
    lines_df = read_landed_feed(spark, data_dir, ELEMENTS)
    result = titles.title_naive_bayes(
        lines_df, make_scratch_path(spark, "title_naive_bayes")
    )
    return result.rows.select(*_ELEMENT_PREDICTION)


def detect_intrusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test connection lines as attack or normal with a decision tree."""
    lines_df = read_landed_feed(spark, data_dir, CONNECTIONS)
    result = intrusions.detect_intrusions(
        lines_df, make_scratch_path(spark, "detect_intrusions")
    )
    return result.rows.select("line_id", "has_outcome", "label", "prediction")


def predict_overheating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the overheating model to the raw HVAC readings and score the requested systems."""
    lines_df = read_landed_feed(spark, data_dir, READINGS)
    requests_df = read_table(spark, data_dir, "system_requests")
    result = overheating.predict_overheating(
        lines_df, requests_df, make_scratch_path(spark, "overheating")
    )
    return result.rows.select("request_id", "system_info", "prediction", "probability")


def logistic_training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to the labelled point lines and return its training error."""
    lines_df = read_landed_feed(spark, data_dir, LABELED_POINTS)
    return points.logistic_training_error(
        lines_df, make_scratch_path(spark, "logistic")
    ).rows


def predict_svm_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM to the labelled point lines and classify them."""
    lines_df = read_landed_feed(spark, data_dir, LABELED_POINTS)
    result = points.fit_and_score_svm(lines_df, make_scratch_path(spark, "svm"))
    return result.rows.select("line_id", "label", "margin", "prediction")


def kmeans_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=2) to the point lines and return each cluster's centre and total distance."""
    lines_df = read_landed_feed(spark, data_dir, POINTS)
    return points.run_kmeans_clustering(
        lines_df, make_scratch_path(spark, "kmeans")
    ).rows


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows with tree, SVM and k-means models before and after a save/load round trip."""
    table_names = ("net_connections", "labeled_points", "plain_points")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return roundtrip.model_roundtrip(
        *tables, make_scratch_path(spark, "model_roundtrip")
    ).rows


def score_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four training jobs, then score the test lines using only their saved models."""
    elements_df, connections_df = (
        read_landed_feed(spark, data_dir, feed) for feed in (ELEMENTS, CONNECTIONS)
    )
    empty_texts_df = read_table(spark, data_dir, "page_texts").filter("false")

    def fit_and_score(job_name: str, lines_df: DataFrame, fit: Callable) -> DataFrame:
        job_dir = make_scratch_path(spark, job_name)
        fit(training_rows(lines_df), output=f"{job_dir}/fit")
        result = scoring.score_lines(
            held_out_rows(lines_df), f"{job_dir}/fit/model", f"{job_dir}/new"
        )
        return result.rows.select(
            lit(job_name).alias("job"), "line_id", "prediction", "probability"
        )

    jobs = [
        (
            "extract_titles",
            elements_df,
            partial(titles.extract_titles, text_files=empty_texts_df),
        ),
        ("title_tree", elements_df, titles.title_tree),
        ("title_naive_bayes", elements_df, titles.title_naive_bayes),
        ("detect_intrusions", connections_df, intrusions.detect_intrusions),
    ]
    results = run_concurrently(spark, [partial(fit_and_score, *job) for job in jobs])
    return reduce(DataFrame.union, results)


def fit_with_inferred_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the feature dimension from the point lines, then fit both linear models and k-means."""
    feed_dfs = [
        read_landed_feed(spark, data_dir, feed) for feed in (LABELED_POINTS, POINTS)
    ]
    return points.fit_with_inferred_size(
        *feed_dfs, make_scratch_path(spark, "any_width")
    ).rows


def select_title_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six title models on held-out pages, then refit, evaluate and save the best."""
    lines_df = read_landed_feed(spark, data_dir, ELEMENTS)
    trials = selection.parse_trials(selection.DEFAULT_TRIALS)
    result = selection.select_title_model(
        lines_df, make_scratch_path(spark, "selection"), trials
    )
    return result.rows.drop("settings")
