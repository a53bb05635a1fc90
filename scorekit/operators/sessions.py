"""Sessionization of events by inactivity gap.

Events are first aggregated into time slots as long as the gap, so a key's events in one slot
always share a session. Only slots are then sorted per key, which bounds the work for a key by its
time range rather than its event count. Slots can also be merged in any order, so a stream can
update them incrementally as late events arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, make_dt_interval

from scorekit.functions.times import time_bucket_start


def events_to_spans(events: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Convert each event to a span: the keys, ``first_at``, ``last_at`` and ``n_events``."""
    return events.select(
        *keys,
        col(time_col).alias("first_at"),
        col(time_col).alias("last_at"),
        lit(1).cast("bigint").alias("n_events"),
    )


def merge_into_slots(
    spans: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Aggregate single-event or previously merged spans into one span per key and time slot."""
    bucketed = spans.withColumn(
        "_part", time_bucket_start(col("first_at"), gap_minutes)
    )
    return _merge_spans(bucketed, keys)


def sessionize(slots: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Merge consecutive slots into one session if they are at most ``gap_minutes`` apart."""
    window_spec = Window.partitionBy(*keys).orderBy("first_at")
    session_expiry = lag("last_at").over(window_spec) + make_dt_interval(
        mins=lit(gap_minutes)
    )
    with_gap_flag = slots.withColumn("_after_gap", col("first_at") > session_expiry)
    with_session_id = with_gap_flag.withColumn(
        "_part", count_if("_after_gap").over(window_spec)
    )
    return _merge_spans(with_session_id, keys)


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = spans.groupBy(*keys, "_part").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_events").alias("n_events"),
    )
    return merged.drop("_part")
