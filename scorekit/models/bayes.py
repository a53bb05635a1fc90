"""Multinomial naive Bayes for a 0/1 label, on sparse term counts in ``indices`` and ``entries``.

An index may repeat within a row. The model consists only of counts, so fitting takes a single
aggregation. The counts are exposed on the model, and a model trained on a single label always
predicts that label.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_min,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    raise_error,
    when,
)

from scorekit.functions.literals import nested_literal
from scorekit.functions.vectors import sparse_dot
from scorekit.runtime import collect_at_most
from scorekit.sources.tables import create_dataframe

LABELS = (0, 1)
SMOOTHING = 1.0


@dataclass(frozen=True)
class BayesModel:
    """A fitted model holding the row count and per-feature term counts for labels 0 and 1."""

    n_rows: list[int]
    term_counts: list[list[float]]
    smoothing: float = SMOOTHING

    @property
    def labels(self) -> list[int]:
        """The labels present in the training data."""
        return [label for label in LABELS if self.n_rows[label]]

    def log_prior(self, label: int) -> float:
        """Return the natural log of the label's smoothed prior probability."""
        total = sum(self.n_rows) + self.smoothing * len(self.labels)
        return float(np.log((self.n_rows[label] + self.smoothing) / total))

    def log_likelihoods(self, label: int) -> list[float]:
        """Return the natural log of each feature's smoothed probability given the label."""
        smoothed_counts = np.array(self.term_counts[label]) + self.smoothing
        return np.log(smoothed_counts / smoothed_counts.sum()).tolist()

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters, with one row per observed label and feature index."""
        rows = []
        for label in self.labels:
            log_prior = self.log_prior(label)
            term_stats = zip(
                self.term_counts[label], self.log_likelihoods(label), strict=True
            )
            rows += [
                (label, index, *stats, log_prior)
                for index, stats in enumerate(term_stats)
            ]
        schema = "label double, position int, term_count double, log_likelihood double, log_prior double"
        return create_dataframe(spark, rows, schema)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score_0``, ``score_1`` and ``prediction`` (the higher-scoring label, 0 on a tie).

        A label that was absent from training has a null score.
        """
        score_0 = col("score_0")
        score_1 = col("score_1")
        fallback_label = when(score_0.isNotNull(), 0.0).when(score_1.isNotNull(), 1.0)
        scored_df = rows.withColumns(
            {f"score_{label}": self._score(label) for label in LABELS}
        )
        return scored_df.withColumn(
            "prediction", coalesce((score_1 > score_0).cast("double"), fallback_label)
        )

    def _score(self, label: int) -> Column:
        if label not in self.labels:
            return lit(None).cast("double")
        weights = nested_literal(self.log_likelihoods(label), "array<double>")
        return self.log_prior(label) + sparse_dot(
            col("indices"), col("entries"), weights
        )


def fit_naive_bayes(
    train_df: DataFrame, size: int, smoothing: float = SMOOTHING
) -> BayesModel:
    """Fit a model on sparse vectors with ``size`` features. A negative term count fails the job."""
    entries = when(
        array_min("entries") < 0,
        raise_error("Naive Bayes needs non-negative term counts"),
    ).otherwise(col("entries"))
    # Append a constant term at index ``size`` to count rows in the same pass.
    terms = arrays_zip(array_append("indices", size), array_append(entries, 1.0))
    counts_df = (
        train_df.select("label", inline(terms).alias("position", "entry"))
        .groupBy("label", "position")
        .sum("entry")
    )
    counts = np.zeros((len(LABELS), size + 1))
    for label, index, total in collect_at_most(
        counts_df, counts.size, "label and position pairs"
    ):
        counts[LABELS.index(label), index] = total
    return BayesModel(
        counts[:, size].astype(int).tolist(), counts[:, :size].tolist(), smoothing
    )
