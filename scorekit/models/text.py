"""Logistic regression on hashed tokens: the words of a text, or the values of integer fields.

Model size is bounded by the number of hash buckets, regardless of vocabulary size. Empty buckets
always have weight 0, so only non-empty buckets are used as features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    size,
    sort_array,
    when,
)

from scorekit.functions.metrics import sigmoid
from scorekit.operators.hashing import (
    integer_bucket,
    with_integer_buckets,
    with_token_buckets,
)
from scorekit.operators.partitioning import coalesce_for_iterative_fit
from scorekit.operators.predictions import with_prediction
from scorekit.runtime import cached, checkpoint_dataframe
from scorekit.sources.tables import create_dataframe

PENALTY = 0.01
MAX_ITERATIONS = 10


@dataclass(frozen=True)
class TextClassifier:
    """A bag-of-words classifier for the column named by ``text``."""

    text: str
    regression: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` (of label 1) and ``prediction``; both are null for null text."""
        scored_df = self.regression.transform(
            _with_terms(with_token_buckets(rows, self.text))
        )
        probability = when(
            col(self.text).isNotNull(), vector_to_array(col("probability"))[1]
        )
        return with_prediction(
            scored_df.select(*rows.columns, probability.alias("probability"))
        )


@dataclass(frozen=True)
class FieldClassifier:
    """A classifier that uses the values of a few integer ``fields`` as a single bag of tokens.

    Equivalent to a text classifier with each value as a word. Scoring builds neither text nor
    vectors: it looks up one weight per field among the ``buckets`` with non-zero ``weights``.
    """

    fields: list[str]
    buckets: list[int]
    weights: list[float]
    intercept: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` (of label 1) and ``prediction``. Null fields are ignored."""
        weighted_df = self._with_weights(rows, self.fields)
        # Sum in sorted order so the floating-point result does not depend on field order.
        log_odds = (
            sum(col("_weights")[i] for i in range(len(self.fields))) + self.intercept
        )
        probability = sigmoid(log_odds).alias("probability")
        return with_prediction(weighted_df.select(*rows.columns, probability))

    def explain(self, tokens_df: DataFrame, token_col: str) -> DataFrame:
        """Add each token's ``weight`` in log odds per occurrence, and the model's ``intercept``."""
        weight = col("_weights")[0]
        intercept = lit(self.intercept)
        weighted_df = self._with_weights(tokens_df, [token_col])
        return weighted_df.select(
            *tokens_df.columns, weight.alias("weight"), intercept.alias("intercept")
        )

    def _with_weights(self, rows: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Add the fields' sorted ``_weights``. Broadcasts at most one row per bucket."""
        pairs = zip(self.buckets, self.weights, strict=True)
        weights_df = create_dataframe(
            rows.sparkSession, pairs, "bucket int, weight double"
        )
        field_weights = []
        for index, field in enumerate(fields):
            bucket_col = f"_bucket_{index}"
            weight_col = f"_weight_{index}"
            join_condition = integer_bucket(field) == col(bucket_col)
            rows = rows.join(
                broadcast(weights_df.toDF(bucket_col, weight_col)),
                join_condition,
                "left",
            )
            field_weights.append(coalesce(weight_col, lit(0.0)))
        return rows.withColumn("_weights", sort_array(array(*field_weights)))


def count_examples(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns`` and ``label``, recording each group's row count in ``copies``.

    Short texts are heavily duplicated, so this greatly reduces the rows that training iterates over.
    """
    return checkpoint_dataframe(
        rows.groupBy(*columns, "label").agg(count("*").alias("copies"))
    )


def fit_text_classifier(
    examples_df: DataFrame,
    text_col: str,
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> TextClassifier:
    """Fit to a 0/1 ``label``, with an intercept and an L2 penalty on standardised token counts.

    The ``copies`` column, if present, is used as the sample weight. If there are no examples, the
    model always predicts probability 0.
    """
    hashed_df = with_token_buckets(examples_df, text_col)
    return TextClassifier(text_col, fit_to_buckets(hashed_df, penalty, max_iterations))


def fit_field_classifier(
    examples_df: DataFrame,
    fields: Sequence[str],
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> FieldClassifier:
    """Fit like :func:`fit_text_classifier`, on non-null integer ``fields``."""
    model = fit_to_buckets(
        with_integer_buckets(examples_df, fields), penalty, max_iterations
    )
    return FieldClassifier([*fields], *bucket_weights(model))


def fit_to_buckets(
    hashed_df: DataFrame, penalty: float = PENALTY, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit like :func:`fit_text_classifier`, on examples already hashed into ``buckets``."""
    weight_expr = (
        "double(copies) AS weight" if "copies" in hashed_df.columns else "1D AS weight"
    )
    with cached(
        _with_terms(hashed_df).selectExpr("label", "_terms", weight_expr)
    ) as training_df:
        sums = [F.sum(size("_terms")), F.sum("weight"), F.sum(col("weight") ** 2)]
        n_rows, n_values, n, sum_of_squares = training_df.agg(count("*"), *sums).first()
        if n_rows == 0:
            schema = "buckets array<int>, label double"
            return fit_to_buckets(
                create_dataframe(hashed_df.sparkSession, [([0], 0)], schema)
            )
        if n_rows > 1:
            # Spark divides variances by n - sum(w^2) / n, whereas duplicate rows would give n - 1.
            # This scales all features equally, so rescaling the penalty restores the objective.
            penalty *= (n - sum_of_squares / n) / (n - 1)
        training_df = coalesce_for_iterative_fit(training_df, n_values)
        vectorizer = CountVectorizer(
            inputCol="_terms", outputCol="features", vocabSize=2**31 - 1
        )
        vectorizer_model = vectorizer.fit(training_df)
        estimator = LogisticRegression(
            family="binomial",
            maxIter=max_iterations,
            regParam=penalty,
            weightCol="weight",
        )
        return PipelineModel(
            [vectorizer_model, estimator.fit(vectorizer_model.transform(training_df))]
        )


def bucket_weights(model: PipelineModel) -> tuple[list[int], list[float], float]:
    """Return the buckets with non-zero weight (ascending), their weights, and the intercept."""
    vectorizer_model, lr_model = model.stages
    buckets = np.array(vectorizer_model.vocabulary, int)
    weights = lr_model.coefficients.toArray()
    nonzero_indices = [index for index in np.argsort(buckets) if weights[index]]
    return (
        buckets[nonzero_indices].tolist(),
        weights[nonzero_indices].tolist(),
        lr_model.intercept,
    )


def _with_terms(hashed_df: DataFrame) -> DataFrame:
    # Spark requires at least one feature. The sentinel term -1 is constant, so it gets weight 0.
    return hashed_df.withColumn(
        "_terms", array_append("buckets", -1).cast("array<string>")
    )
