"""Direct binary file I/O from Spark tasks, in a directory shared by all executors."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from scorekit.sources import filesystem


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI using Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toString()


def require_empty_dir(spark: SparkSession, path: str) -> str:
    """Return the URI of an output directory, which must be missing or empty."""
    if filesystem.list_names(spark, path):
        raise FileExistsError(path)
    return qualify_path(spark, path)


def task_file_name(extension: str) -> str:
    """Return the current task's part file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}.{extension}"


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it, so a lost executor leaves no partial output."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="%/:@"))
