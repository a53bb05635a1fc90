"""Streaming monitors for intrusion alerts, attack bursts, overheating and model accuracy."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from scorekit.domains.connections import NORMAL_OUTCOME
from scorekit.domains.elements import with_label
from scorekit.domains.readings import excess
from scorekit.functions.times import parse_month_day_year, time_bucket_start
from scorekit.models.trees import TreeModel, score_trees
from scorekit.operators.datasets import filter_not_null
from scorekit.operators.metrics import CONFUSION_CELLS, confusion_counts
from scorekit.operators.predictions import filter_successful_scores, with_prediction
from scorekit.operators.sessions import sessionize, merge_into_slots, events_to_spans
from scorekit.runtime import checkpoint_dataframe
from scorekit.sources.versioned import shard_by_week
from scorekit.streaming.sinks import (
    start_incremental_aggregation,
    deduplicate_stream,
    open_table,
)

BURST_GAP_MINUTES = 10


def start_intrusion_alerts(
    connections: DataFrame,
    trees: Mapping[int, TreeModel],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify incoming connections with every tree and count them by sensor and hourly window."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("model_id", "sensor_id", "hour_start").agg(
            F.sum("n_connections").alias("n_connections"),
            F.sum("n_flagged").alias("n_flagged"),
            F.min("first_flagged_at").alias("first_flagged_at"),
        )

    is_flagged = col("prediction") == 1
    predictions = score_trees(
        filter_not_null(connections, ["sensor_id", "seen_at"]), trees
    ).select(
        "model_id",
        "sensor_id",
        time_bucket_start(col("seen_at"), minutes=60).alias("hour_start"),
        lit(1).alias("n_connections"),
        is_flagged.cast("int").alias("n_flagged"),
        when(is_flagged, col("seen_at")).alias("first_flagged_at"),
    )
    return start_incremental_aggregation(
        predictions,
        folder,
        merge_counts,
        merge_counts,
        shard_by_week("hour_start"),
        interval,
    )


def read_intrusion_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly windows with at least one flagged connection.

    Windows with none are also stored, in case an attack arrives late.
    """
    return open_table(spark, folder).read().filter(col("n_flagged") > 0)


def start_attack_bursts(
    connections: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the attack count and the first and last timestamps per sensor and time slot."""
    attacks = filter_not_null(connections, ["sensor_id", "seen_at"]).filter(
        col("outcome") != NORMAL_OUTCOME
    )
    spans = events_to_spans(attacks, ["sensor_id"], "seen_at")
    merge_spans = partial(
        merge_into_slots, keys=["sensor_id"], gap_minutes=BURST_GAP_MINUTES
    )
    return start_incremental_aggregation(
        spans, folder, merge_spans, merge_spans, shard_by_week("first_at"), interval
    )


def read_attack_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the stored slots into bursts on read, so a late attack can merge two bursts."""
    bursts = sessionize(
        open_table(spark, folder).read(), ["sensor_id"], BURST_GAP_MINUTES
    )
    return bursts.withColumnRenamed("n_events", "n_connections")


def start_overheating_daily(
    readings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate readings, then count total and hot readings by building and reading date."""

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("building_id", "day").agg(
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_hot").alias("n_hot"),
            F.max("max_excess").alias("max_excess"),
        )

    day = parse_month_day_year(col("reading_date"))
    parsed_df = readings.select(
        "reading_id", "building_id", day.alias("day"), excess().alias("excess")
    )
    counts = deduplicate_stream(
        filter_not_null(parsed_df, parsed_df.columns)
    ).selectExpr(
        "building_id",
        "day",
        "1 AS n_readings",
        "int(excess > 0) AS n_hot",
        "excess AS max_excess",
    )
    return start_incremental_aggregation(
        counts, folder, merge_counts, merge_counts, shard_by_week("day"), interval
    )


def read_overheating_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily counts per building."""
    return open_table(spark, folder).read()


def start_model_accuracy(
    score_log: DataFrame, elements: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each model's daily confusion matrix against the labels in ``elements``.

    Identical log rows are deduplicated; distinct scores for the same element are all counted.
    Scores with no match in ``elements`` are dropped.
    """
    labels = with_label(elements).select("element_id", "label")

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("model", "day").agg(
            *[F.sum(c).alias(c) for c in CONFUSION_CELLS]
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        day = col("scored_at").cast("date").alias("day")
        scores = checkpoint_dataframe(
            batch_df.groupBy("element_id", "model", day, "prediction").count()
        )
        # New scores are mostly for new elements, so an ID range filter skips most label files.
        min_id, max_id = scores.agg(F.min("element_id"), F.max("element_id")).first()
        labels_in_range = labels.filter(col("element_id").between(min_id, max_id))
        return confusion_counts(
            scores.join(labels_in_range, "element_id"), ["model", "day"], "count"
        )

    new_scores = with_prediction(
        deduplicate_stream(filter_successful_scores(score_log))
    )
    return start_incremental_aggregation(
        new_scores,
        folder,
        aggregate_batch,
        merge_counts,
        shard_by_week("day"),
        interval,
    )


def read_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily confusion matrix counts and add an ``accuracy`` column."""
    counts = open_table(spark, folder).read()
    return counts.withColumn("accuracy", expr("(tp + tn) / (tp + fp + fn + tn)"))
