"""Output directory handling, ingestion and reporting shared by all jobs."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorekit.models.storage import Model, save_model
from scorekit.operators.partitioning import repartition_small_input
from scorekit.runtime import alongside, collect_at_most, make_scratch_path
from scorekit.sources import filesystem
from scorekit.sources.line_formats import (
    LineFormat,
    filter_valid_rows,
    validate_lines,
    rejected_lines,
)
from scorekit.sources.tables import write_table

REPORT_FILE = "report.json"
MAX_REPORT_ROWS = 10_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main table, read back from its output directory, and its reported metrics."""

    rows: DataFrame
    report: dict[str, Any]


class JobOutput:
    """Writes a job's tables and report to a new or empty output directory.

    The report is written last, so a missing report indicates an incomplete run. Existing results
    are never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        if filesystem.list_names(spark, folder):
            raise FileExistsError(f"The output folder {folder} is not empty")
        self._spark = spark
        self._folder = folder
        self._report: dict[str, Any] = {}

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        return write_table(rows, self._path(name), partition_by)

    def writing(
        self, name: str, build_df: Callable[[], DataFrame]
    ) -> AbstractContextManager[None]:
        """Build and write an auxiliary table in the background while the ``with`` block runs."""
        return alongside(self._spark, lambda: self.write(name, build_df()))

    def save(self, model: Model, name: str = "model", **settings: Any) -> str:
        """Save a model and its settings, such as its training ``feed``, and return its path."""
        save_model(self._spark, model, self._path(name), settings=settings)
        return self._path(name)

    def report(self, name: str, metrics: Any) -> None:
        """Log metrics and add them to the report."""
        _log.info("%s: %s", name, metrics)
        self._report[name] = metrics

    def report_row(self, name: str, aggregate: DataFrame) -> None:
        """Add the single row of a global aggregate to the report."""
        self.report(name, aggregate.first().asDict())

    @contextmanager
    def intake(self, lines: DataFrame, line_format: LineFormat) -> Iterator[DataFrame]:
        """Parse lines once, report dataset counts, quarantine invalid lines and yield typed rows.

        Parsed lines are staged in the shared scratch directory, partitioned by dataset, so that
        downstream steps get partition and column pruning and executor loss causes no reparsing.
        """
        parsed = validate_lines(repartition_small_input(lines), line_format)
        staged = write_table(
            parsed, make_scratch_path(self._spark, "lines"), ["dataset"]
        )
        counts = staged.groupBy("dataset", "reason").count()
        with (
            alongside(self._spark, lambda: self._report_sizes(counts)),
            self.writing("quarantine", lambda: rejected_lines(staged, line_format)),
        ):
            yield filter_valid_rows(staged)

    def finish(self, rows: DataFrame) -> JobResult:
        """Write the report, which marks the run as complete."""
        report_json = json.dumps(self._report, indent=2, sort_keys=True)
        filesystem.write_text_atomically(
            self._spark, self._path(REPORT_FILE), report_json
        )
        return JobResult(rows, self._report)

    def _report_sizes(self, counts: DataFrame) -> None:
        stats_by_dataset: dict[str, dict[str, int]] = {}
        for dataset, reason, n_lines in collect_at_most(
            counts, MAX_REPORT_ROWS, "input sizes"
        ):
            stats = stats_by_dataset.setdefault(dataset, {"lines": 0, "well_formed": 0})
            stats["lines"] += n_lines
            stats[reason or "well_formed"] = n_lines
        self.report("input", stats_by_dataset)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}"
