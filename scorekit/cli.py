"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorekit.jobs import (
    intrusions,
    overheating,
    points,
    scoring,
    selection,
    titles,
    upserts,
    validation,
)
from scorekit.jobs.output import JobResult
from scorekit.plans.catalog import named_queries
from scorekit.session import create_session_builder
from scorekit.sources.tables import write_table


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a named query on a directory of tables and write its result as Parquet."""
    return write_table(named_queries()[name](spark, data_dir), output)


def run_stream(spark: SparkSession, name: str, data_dir: str, folder: str) -> DataFrame:
    """Run a streaming query on all available data in a directory, resuming from its last run."""
    return named_queries()[name](spark, data_dir, folder)


COMMANDS: dict[str, Callable] = {
    "extract-titles": titles.extract_titles_from_files,
    "title-tree": titles.title_tree_from_files,
    "title-tree-geometry": titles.title_tree_geometry_from_files,
    "title-naive-bayes": titles.title_naive_bayes_from_files,
    "detect-intrusions": intrusions.detect_intrusions_from_files,
    "predict-overheating": overheating.predict_overheating_from_files,
    "logistic": points.logistic_training_error_from_files,
    "svm": points.svm_training_predictions_from_files,
    "kmeans": points.kmeans_clustering_from_files,
    "fit-points": points.fit_any_width_from_files,
    "select-title-model": selection.select_title_model_from_files,
    "score": scoring.score_files,
    "load": validation.load_feed_from_files,
    "merge-elements": upserts.merge_elements_from_files,
    "compact-elements": upserts.compact_elements,
    "write-predictions": upserts.write_predictions_from_files,
    "query": run_query,
    "stream": run_stream,
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorekit")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=parameter.annotation,
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)r",
            )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report, if any."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, query in sorted(named_queries().items()):
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    valid_names = [
        name
        for name in named_queries()
        if command == "query" or name.startswith("stream_")
    ]
    if "name" in options and options["name"] not in valid_names:
        parser.error(
            f"there is no {command} {options['name']!r}; 'scorekit queries' lists them"
        )
    result = COMMANDS[command](
        create_session_builder(f"scorekit {command}").getOrCreate(), **options
    )
    if isinstance(result, JobResult):
        print(json.dumps(result.report, indent=2, sort_keys=True))
