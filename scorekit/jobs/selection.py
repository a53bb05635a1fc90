"""Model selection job that evaluates title models on validation pages and saves the best one."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorekit.domains.elements import with_label
from scorekit.domains.title_models import FULL_TREE_SPEC, fit_token_model
from scorekit.jobs.output import JobOutput, JobResult
from scorekit.models.text import FieldClassifier
from scorekit.models.tree_fitting import fit_tree
from scorekit.models.trees import TreeModel
from scorekit.models.validation import MAX_CONCURRENT_FITS
from scorekit.operators.datasets import held_out_rows, training_rows
from scorekit.operators.metrics import confusion_counts
from scorekit.runtime import run_concurrently
from scorekit.sources.line_formats import ELEMENTS
from scorekit.sources.tables import create_dataframe
from scorekit.sources.text_files import scan_feed

# Comma-separated trial specs, each logistic:PENALTY:ITERATIONS or tree:DEPTH:BINS.
DEFAULT_TRIALS = "logistic:0.01:10,logistic:0.001:100,logistic:1:10,tree:5:1000,tree:4:100,tree:8:1000"
VALIDATION_EVERY = 5


@dataclass(frozen=True)
class LogisticTrial:
    """Hyperparameters for the logistic regression token model."""

    model: ClassVar[str] = "logistic"
    penalty: float
    iterations: int

    def fit(self, labelled: DataFrame) -> FieldClassifier:
        return fit_token_model(labelled, self.penalty, self.iterations)


@dataclass(frozen=True)
class TreeTrial:
    """Hyperparameters for the decision tree trained on all features."""

    model: ClassVar[str] = "tree"
    max_depth: int
    max_bins: int

    def fit(self, labelled: DataFrame) -> TreeModel:
        return fit_tree(labelled, replace(FULL_TREE_SPEC, **asdict(self)))


Trial = LogisticTrial | TreeTrial


def parse_trials(text: str) -> list[Trial]:
    """Parse comma-separated trial specs in the format of :data:`DEFAULT_TRIALS`."""
    trials = []
    for spec in text.split(","):
        match spec.strip().split(":"):
            case [LogisticTrial.model, penalty, iterations]:
                trials.append(LogisticTrial(float(penalty), int(iterations)))
            case [TreeTrial.model, depth, bins]:
                trials.append(TreeTrial(int(depth), int(bins)))
            case _:
                raise ValueError(
                    f"{spec!r} is not logistic:PENALTY:ITERATIONS or tree:DEPTH:BINS"
                )
    return trials


def select_title_model(
    lines: DataFrame, output: str, trials: Sequence[Trial]
) -> JobResult:
    """Select the trial with the best validation F1 and refit it on the full training set.

    Every fifth training page is held out for validation, and ties go to the first trial. The test
    set is only used to evaluate the refitted model. Writes ``trials``, ``model`` and
    ``quarantine``.
    """
    spark = lines.sparkSession
    job = JobOutput(spark, output)
    with job.intake(lines, ELEMENTS) as elements:
        labelled = with_label(elements)
        training = training_rows(labelled)
        is_validation = col("page_id") % VALIDATION_EVERY == 0

        def evaluate_trial(trial: Trial) -> tuple:
            return _compute_trial_metrics(
                trial.fit(training.filter(~is_validation)).score(
                    training.filter(is_validation)
                )
            )

        metrics = run_concurrently(
            spark,
            [partial(evaluate_trial, trial) for trial in trials],
            MAX_CONCURRENT_FITS,
        )
        best_idx = max(range(len(trials)), key=lambda i: metrics[i][-1])
        model = trials[best_idx].fit(training)
        *_, test_f1 = _compute_trial_metrics(model.score(held_out_rows(labelled)))
    job.save(model, feed=ELEMENTS.feed, **asdict(trials[best_idx]))
    job.report(
        "chosen", {"trial": best_idx, "testing_f1": test_f1, **asdict(trials[best_idx])}
    )
    rows = [
        (
            i,
            trial.model,
            *metrics[i],
            i == best_idx,
            test_f1 if i == best_idx else None,
            asdict(trial),
        )
        for i, trial in enumerate(trials)
    ]
    schema = (
        "trial int, model string, n_rows bigint, n_titles bigint, tp bigint, fp bigint, f1 double, "
        "chosen boolean, testing_f1 double, settings map<string, double>"
    )
    return job.finish(job.write("trials", create_dataframe(spark, rows, schema)))


def select_title_model_from_files(
    spark: SparkSession,
    training: str,
    testing: str,
    output: str,
    trials: str = DEFAULT_TRIALS,
) -> JobResult:
    """Evaluate title models on validation pages and save the best one for scoring.

    Trials are comma-separated, each in the form logistic:PENALTY:ITERATIONS or tree:DEPTH:BINS.
    """
    lines = scan_feed(spark, ELEMENTS, training=training, testing=testing)
    return select_title_model(lines, output, parse_trials(trials))


def _compute_trial_metrics(scored: DataFrame) -> tuple[int, int, int, int, float]:
    tp, fp, fn, tn = confusion_counts(scored).first()
    return tp + fp + fn + tn, tp + fn, tp, fp, 2 * tp / max(2 * tp + fp + fn, 1)
