"""Batch inference job that scores new files with a previously saved model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorekit.domains.elements import is_title_candidate
from scorekit.domains.readings import with_training_columns
from scorekit.domains.title_models import with_hashed_features
from scorekit.jobs.output import JobOutput, JobResult
from scorekit.models.bayes import BayesModel
from scorekit.models.clusters import ClusterModel, assign_clusters
from scorekit.models.linear import LinearModel, score_linear
from scorekit.models.storage import Model, load_model, load_settings
from scorekit.models.text import FieldClassifier, TextClassifier
from scorekit.sources.line_formats import LineFormat, get_feed_format
from scorekit.sources.text_files import scan_feed


def score_lines(lines: DataFrame, model_path: str, output: str) -> JobResult:
    """Score lines from the feed the model was trained on, without modifying the model directory.

    Writes ``quarantine`` and ``predictions``. The latter contains the typed rows with their
    ``prediction`` (class or cluster) and ``probability`` (null if the model does not provide one).
    The title token model only scores title candidates.
    """
    spark = lines.sparkSession
    model, line_format = _load_model_and_format(spark, model_path)
    job = JobOutput(spark, output)
    with job.intake(lines, line_format) as rows:
        scored = _score_rows(model, rows)
        if "probability" not in scored.columns:
            scored = scored.withColumn("probability", lit(None).cast("double"))
        predictions = job.write(
            "predictions", scored.select(*rows.columns, "prediction", "probability")
        )
    counts = predictions.groupBy(col("prediction").cast("int")).count()
    job.report("predictions", dict(counts.collect()))
    return job.finish(predictions)


def score_files(spark: SparkSession, model: str, files: str, output: str) -> JobResult:
    """Score new files with a model saved by any job, without retraining."""
    _, line_format = _load_model_and_format(spark, model)
    return score_lines(scan_feed(spark, line_format, testing=files), model, output)


def _load_model_and_format(spark: SparkSession, path: str) -> tuple[Model, LineFormat]:
    model = load_model(spark, path)
    line_format = get_feed_format(load_settings(spark, path).get("feed"))
    if isinstance(model, LinearModel):
        return model, replace(line_format, vector_size=len(model.weights))
    if isinstance(model, ClusterModel):
        return model, replace(line_format, vector_size=len(model.centres[0]))
    return model, line_format


def _score_rows(model: Model, rows: DataFrame) -> DataFrame:
    match model:
        case FieldClassifier():
            return model.score(rows.filter(is_title_candidate()))
        case TextClassifier():
            return model.score(with_training_columns(rows))
        case BayesModel():
            return model.score(with_hashed_features(rows))
        case LinearModel():
            return score_linear(rows, {0: model}, len(model.weights))
        case ClusterModel():
            assignments = assign_clusters(rows, {0: model})
            return assignments.withColumn("prediction", col("cluster").cast("double"))
    return model.score(rows)
