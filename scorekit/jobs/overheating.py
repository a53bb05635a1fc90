"""Job that trains an overheating classifier on building system readings and scores requests."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorekit.domains.readings import fit_overheating_model
from scorekit.jobs.output import JobOutput, JobResult
from scorekit.models.text import MAX_ITERATIONS, PENALTY
from scorekit.operators.metrics import prediction_counts
from scorekit.sources.line_formats import READINGS
from scorekit.sources.schemas import TABLES
from scorekit.sources.tables import create_dataframe
from scorekit.sources.text_files import scan_feed

_REQUEST_TABLE = TABLES["system_requests"]


def predict_overheating(
    lines: DataFrame,
    requests: DataFrame | Iterable[tuple[int, str | None]],
    output: str,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Fit the overheating model on all readings and score the requests.

    ``requests`` is a DataFrame with ``request_id`` and ``system_info`` columns, or tuples such as
    ``(1, "12 7")`` for system 12 at age 7. Writes ``predictions``, ``model`` and ``quarantine``.
    """
    spark = lines.sparkSession
    if not isinstance(requests, DataFrame):
        requests = create_dataframe(spark, requests, _REQUEST_TABLE)
    job = JobOutput(spark, output)
    with job.intake(lines, READINGS) as readings:
        model = fit_overheating_model(readings, penalty, iterations)
    job.save(model, feed=READINGS.feed, penalty=penalty, iterations=iterations)
    predictions = job.write("predictions", model.score(requests))
    job.report_row("predictions", prediction_counts(predictions))
    return job.finish(predictions)


def predict_overheating_from_files(
    spark: SparkSession,
    readings: str,
    requests: str,
    output: str,
    penalty: float = PENALTY,
    iterations: int = MAX_ITERATIONS,
) -> JobResult:
    """Predict overheating for the systems in a Parquet table of requests."""
    lines = scan_feed(spark, READINGS, training=readings)
    requests_df = spark.read.schema(_REQUEST_TABLE).parquet(requests)
    return predict_overheating(lines, requests_df, output, penalty, iterations)
