"""Helpers for running jobs safely on a cluster: shared storage, caching and bounded collects."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


class SizeLimitError(RuntimeError):
    """Raised when data that must fit on a single node, such as a model, is too large."""


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder, which is
    removed when the program ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = _get_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="scorekit-", ignore_cleanup_errors=True)


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark).rstrip('/')}/{app_id}/{name}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the ``with`` block. An already cached DataFrame stays cached on exit."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows``, raising without a full collect if the row count exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitError(f"Found more than {limit:,} {description}")
    return collected


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    An iterative fit leaves executors idle between steps, so concurrent fits improve utilization.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(
    spark: SparkSession, task: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``task``, such as a small write, in a background thread and wait for it on block exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(task))
        yield future
        future.result()
