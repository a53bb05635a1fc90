"""Queries that evaluate title models using their logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorekit.domains import elements, title_scores
from scorekit.functions.times import week_start
from scorekit.models.isotonic import recalibrate
from scorekit.operators import curves, metrics, predictions
from scorekit.operators.partitioning import repartition_small_input
from scorekit.runtime import checkpoint_dataframe
from scorekit.sources.element_text import validate_text_files, element_texts
from scorekit.sources.tables import read_table


def _load_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_scores.current_scores(read_table(spark, data_dir, "score_log"))


def _load_scored_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    score_log = read_table(spark, data_dir, "score_log")
    return title_scores.join_scores_to_elements(
        score_log, read_table(spark, data_dir, "page_elements")
    )


def _rename_class_counts(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.withColumnsRenamed(
        {"n_positive": "n_titles", "n_negative": "n_others"}
    )


def attach_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the text of every element that a model predicts to be a title."""
    texts = element_texts(
        validate_text_files(
            repartition_small_input(read_table(spark, data_dir, "page_texts"))
        )
    )
    predicted = predictions.filter_predicted(
        _load_scored_elements(spark, data_dir)
    ).select(
        "model", "element_id", "probability", "page_id", *elements.POSITION_COLUMNS
    )
    titles = elements.attach_text(checkpoint_dataframe(predicted), texts)
    return titles.select("model", "element_id", "page_id", "tag", "text", "probability")


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current scores to element labels and flag whether each prediction is correct."""
    labels = elements.with_label(read_table(spark, data_dir, "page_elements"))
    joined = predictions.join_labels(
        _load_current_scores(spark, data_dir), labels, "element_id"
    )
    return joined.select(
        "model", "element_id", "probability", "prediction", "label", "correct"
    )


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count title, non-title and total predictions per model."""
    return metrics.prediction_counts(_load_current_scores(spark, data_dir), ["model"])


def best_title_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most likely title per model and page, with the runner-up's probability."""
    return title_scores.select_top_titles(_load_scored_elements(spark, data_dir))


def worst_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's top 50 false positives and top 50 false negatives by confidence."""
    return title_scores.worst_mistakes(_load_scored_elements(spark, data_dir)).select(
        "model",
        "mistake",
        "rank",
        "element_id",
        "page_id",
        "tag",
        "kind",
        "probability",
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each model's weekly score distribution relative to its first week."""
    scores = predictions.filter_successful_scores(
        read_table(spark, data_dir, "score_log").distinct()
    )
    weekly_scores = scores.withColumn("week", week_start(col("scored_at")))
    return curves.score_drift(weekly_scores, ["model"], period="week")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, error rate and mean squared error."""
    return _rename_class_counts(
        metrics.classification_metrics(
            _load_scored_elements(spark, data_dir), ["model"]
        )
    )


def site_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, precision and recall per model and site."""
    counts = metrics.confusion_counts(
        _load_scored_elements(spark, data_dir), ["model", "site_id"]
    )
    return metrics.with_confusion_rates(counts)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold in steps of 0.01."""
    return curves.threshold_sweep(_load_scored_elements(spark, data_dir), ["model"])


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 among each model's predicted probabilities."""
    return curves.best_thresholds(_load_scored_elements(spark, data_dir), ["model"])


def roc_and_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision."""
    return _rename_class_counts(
        curves.ranking_metrics(_load_scored_elements(spark, data_dir), ["model"])
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's probabilities with the observed title rates, in ten bins."""
    bins = _rename_class_counts(
        curves.calibration_curve(_load_scored_elements(spark, data_dir), ["model"])
    )
    return bins.withColumnRenamed("positive_share", "title_share")


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's probabilities to the observed title rates with isotonic regression."""
    scores = pair_labels(spark, data_dir).select(
        "model", "element_id", "probability", "label"
    )
    return recalibrate(scores, "model", "element_id")


def title_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's F1 by resampling whole pages."""
    return title_scores.bootstrap_f1_intervals(_load_scored_elements(spark, data_dir))


def title_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how high each model ranks the true title among a page's scored elements."""
    return title_scores.compute_rank_metrics(_load_scored_elements(spark, data_dir))


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction correctness for each pair of models on the elements both scored."""
    return metrics.model_disagreement(
        _load_scored_elements(spark, data_dir), "element_id"
    )
