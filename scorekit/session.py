"""Recommended SparkSession configuration. The library also works with your own session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Fits and jobs run many similar plans, so reuse generated code instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Compress checkpoints and clean them up once no DataFrame references them.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session_builder(app_name: str = "scorekit") -> SparkSession.Builder:
    """Return a builder with the default config. Set master and resources via ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
