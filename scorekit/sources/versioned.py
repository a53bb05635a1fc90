"""Versioned tables with atomic updates, without a table format such as Delta or Iceberg.

An update writes new data files alongside the old ones, then commits a small numbered JSON manifest
listing the current ones. A partial update is never visible to readers and can safely be retried.
Files are never overwritten or deleted; cleaning up old versions is left to the table's owner.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from scorekit.runtime import cached
from scorekit.sources import filesystem
from scorekit.sources.tables import create_dataframe

_SHARD_COLUMN = "shard"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options required for the text formats to round-trip data losslessly.
_FORMAT_OPTIONS = {
    "json": {"timestampNTZFormat": _TIMESTAMP_FORMAT},
    "csv": {
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
        "header": "true",
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def shard_by_id_range(column: str, width: int, n_shards: int = 1024) -> str:
    """Return a SQL expression that shards by ID range, since a batch's IDs tend to be adjacent."""
    return f"pmod({column} DIV {width}, {n_shards})"


def shard_by_week(column: str, n_shards: int = 1024) -> str:
    """Return a SQL expression that shards by the week of a date or timestamp column."""
    return shard_by_id_range(f"unix_date(CAST({column} AS date))", 7, n_shards)


class VersionLog:
    """A directory's log of numbered version manifests, as of the time it was opened."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/versions"
        latest_file = filesystem.find_last_matching_name(
            spark, f"{self._folder}/*.json"
        )
        self._number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.latest: dict[str, Any] = (
            json.loads(filesystem.read_text(spark, self._file(self._number)))
            if latest_file
            else {}
        )

    @staticmethod
    def new_data_folder() -> str:
        """Return a unique relative path for the next version's data files."""
        return f"data/{uuid.uuid4().hex}"

    def publish(self, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as the next version. Fail if a concurrent writer committed first."""
        filesystem.write_text_atomically(
            self._spark, self._file(self._number + 1), json.dumps(manifest)
        )
        self._number += 1
        self.latest = manifest

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


class VersionedTable:
    """A single-writer table whose updates rewrite only the affected shards.

    ``shard_by`` is a SQL expression over a row's key that returns a small non-negative integer.
    It and ``file_format`` are fixed when the table is first written, so readers need only the path.
    ``split_by`` is a similar expression that distributes a shard's write across multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shard_by: str = "0",
        file_format: str = "parquet",
        split_by: str = "0",
    ):
        self._spark = spark
        self._path = path
        self._split_by = split_by
        self._log = VersionLog(spark, path)
        self._shard_by = self._log.latest.get("shard_by", shard_by)
        self._format = self._log.latest.get("format", file_format)
        self._options = _FORMAT_OPTIONS.get(self._format, {})

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return bool(self._log.latest)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when Spark replays it."""
        last_batch_id = self._log.latest.get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self) -> DataFrame:
        """Return all rows of the current version."""
        return self._read(self._shard_folders.values())

    def read_shards_of(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows of every shard that ``rows`` map to."""
        shard_folders = self._shard_folders
        shards = rows.select(self._shard().alias(_SHARD_COLUMN)).distinct()
        affected_shards = shards.filter(
            col(_SHARD_COLUMN).isin(list(shard_folders))
        ).collect()
        return self._read(shard_folders[shard] for (shard,) in affected_shards)

    def create(self, schema: StructType) -> None:
        """Commit an empty initial version, so the table is readable before any data arrives."""
        self._publish(schema, {}, None)

    def replace_shards(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Commit a version in which ``rows`` replace the shards they map to."""
        folder = self._log.new_data_folder()
        sharded_df = rows.withColumns(
            {_SHARD_COLUMN: self._shard(), "_split": expr(self._split_by)}
        )
        # Rebalance to avoid every task writing to every shard, and to split skewed partitions.
        rebalanced_df = sharded_df.hint("rebalance", _SHARD_COLUMN, "_split").drop(
            "_split"
        )
        writer = rebalanced_df.write.format(self._format).options(**self._options)
        writer.partitionBy(_SHARD_COLUMN).save(f"{self._path}/{folder}")
        new_shards = {
            name.removeprefix(f"{_SHARD_COLUMN}="): f"{folder}/{name}"
            for name in filesystem.list_names(self._spark, f"{self._path}/{folder}")
            if name.startswith(f"{_SHARD_COLUMN}=")
        }
        self._publish(rows.schema, new_shards, batch_id)

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``updates_df``, which must have one row per key.

        ``merge_fn`` reduces the union of the updates and the existing rows to one row per key.
        """
        if not self._shard_folders:
            self.replace_shards(updates_df, batch_id)
            return
        with cached(updates_df):
            existing_df = self.read_shards_of(updates_df)
            self.replace_shards(merge_fn(updates_df.unionByName(existing_df)), batch_id)

    @property
    def _shard_folders(self) -> dict[str, str]:
        return self._log.latest.get("shards", {})

    def _shard(self) -> Column:
        return coalesce(expr(self._shard_by), lit(0)).cast("string")

    def _publish(
        self, schema: StructType, new_shards: dict[str, str], batch_id: int | None
    ) -> None:
        self._log.publish(
            {
                "format": self._format,
                "schema": schema.jsonValue(),
                "shard_by": self._shard_by,
                "shards": self._shard_folders | new_shards,
                "batch_id": (
                    self._log.latest.get("batch_id") if batch_id is None else batch_id
                ),
            }
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been written at {self._path}")
        schema = StructType.fromJson(self._log.latest["schema"])
        paths = [f"{self._path}/{folder}" for folder in folders]
        if not paths:
            return create_dataframe(self._spark, [], schema)
        return self._spark.read.load(paths, self._format, schema, **self._options)
