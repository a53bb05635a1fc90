"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from scorekit.sources.tables import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOXIC, JUNK, CLEAN = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels as ordinal grades: toxic, non-toxic junk, clean, or null if undetermined.

    Toxic is the lowest grade because each abusive word lowers the score further. A middle grade is
    bounded by two thresholds, which would make the weight of one such word too small to detect.
    """
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("label")
    )
