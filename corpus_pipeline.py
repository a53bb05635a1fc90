"""Pipeline from raw documents to packed training sequences, storing each stage as Parquet."""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from scorekit.llm import stages
from scorekit.llm.tables import read_corpus_table
from scorekit.runtime import make_scratch_path
from scorekit.session import create_session_builder
from scorekit.sources import filesystem
from scorekit.sources.tables import write_table

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("jaccard_join", stages.keep_one_of_each_group),
    ("suffix_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed output.

    Each stage writes a table under ``output``, which defaults to a new directory in
    ``spark.checkpoint.dir``. Stages already completed there are skipped. Partial output is left
    untouched, and retries write alongside it to ``<name>-2``, ``<name>-3`` and so on.
    """
    output = output or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = _resolve_stage_dir(spark, f"{output}/{name}")
        if filesystem.exists(spark, path):
            docs = spark.read.parquet(path)
        else:
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def _resolve_stage_dir(spark: SparkSession, base: str) -> str:
    """Return the directory of a stage's successful attempt, or the next unused path."""
    for attempt in count(1):
        path = base if attempt == 1 else f"{base}-{attempt}"
        if filesystem.exists(spark, f"{path}/_SUCCESS") or not filesystem.exists(
            spark, path
        ):
            return path


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder that receives a table for each stage")
    options = parser.parse_args()
    run(
        create_session_builder("corpus pipeline").getOrCreate(),
        options.data_dir,
        options.output,
    )
