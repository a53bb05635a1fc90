"""Streaming sinks that update tables with exactly-once semantics.

Aggregates are stored in a sharded table instead of Spark's state store. With no watermark to evict
old windows, this keeps executor memory bounded: a micro-batch loads only the shards it updates.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scorekit.sources import filesystem
from scorekit.sources.tables import create_dataframe
from scorekit.sources.versioned import VersionedTable

# Unless overridden by the session, keep state on disk in RocksDB and upload only its changelog.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[DataFrame], DataFrame]


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, stops once it has caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_append_sink(
    rows: DataFrame, folder: str, interval: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink commits each micro-batch exactly once."""
    writer = rows.writeStream.format("parquet").option("path", f"{folder}/table")
    return start(writer.partitionBy(*partition_by), folder, interval)


def read_append_sink(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the micro-batches committed by :func:`start_append_sink`."""
    return spark.read.schema(schema).parquet(f"{folder}/table")


def open_table(spark: SparkSession, folder: str, shard_by: str = "0") -> VersionedTable:
    """Open a job's output table, stored alongside its checkpoint."""
    return VersionedTable(spark, f"{folder}/table", shard_by)


def start_foreach_batch_sink(
    rows: DataFrame,
    folder: str,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` for every micro-batch not yet committed to ``table``."""
    if table.has_batch(0) and not filesystem.exists(
        rows.sparkSession, f"{folder}/checkpoint"
    ):
        raise FileNotFoundError(
            f"The table in {folder} cannot be continued without its checkpoint"
        )

    def process_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed micro-batch must still be evaluated for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    with _use_state_store_defaults(rows.sparkSession):
        writer = rows.writeStream.outputMode("update").foreachBatch(
            process_idempotently
        )
        return start(writer, folder, interval)


def start_incremental_aggregation(
    rows: DataFrame,
    folder: str,
    aggregate_fn: Transform,
    merge_fn: Transform,
    shard_by: str,
    interval: str | None,
) -> StreamingQuery:
    """Aggregate each micro-batch with ``aggregate_fn`` and upsert the result using ``merge_fn``.

    ``merge_fn`` must use only mergeable aggregates, such as sum, min and max, so that the results
    are independent of batch boundaries and arrival order.
    """
    spark = rows.sparkSession
    table = open_table(spark, folder, shard_by)
    if not table.exists:
        table.create(aggregate_fn(create_dataframe(spark, [], rows.schema)).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(aggregate_fn(batch_df), merge_fn, batch_id)

    return start_foreach_batch_sink(rows, folder, table, upsert_batch, interval)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, regardless of how late its duplicates arrive.

    Unlike ``dropDuplicates``, partial aggregation merges duplicates before the shuffle, so a
    heavily duplicated row does not cause skew. A row is new if it has appeared only in the current
    micro-batch. Batch timestamps are stored in the checkpoint, so replays are deterministic.
    """
    grouped = rows.withColumn("_batch_time", current_timestamp()).groupBy(*rows.columns)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults. Queries started in this block copy the config."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
