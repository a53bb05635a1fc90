"""Binary classification metrics for 0/1 predictions and labels, overall or per group.

Every operator takes rows with ``label`` and ``prediction`` and needs one pre-aggregated shuffle.
Unlabelled rows are ignored, and a rate is null when its denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from scorekit.functions.metrics import rounded_ratio

# The four cells of a confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def prediction_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positive, negative and total predictions. No labels are needed."""
    prediction = col("prediction")
    return scored.groupBy(*by).agg(
        count_if(prediction > 0).alias("n_positive"),
        count_if(prediction <= 0).alias("n_negative"),
        count(prediction).alias("n_total"),
    )


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy (raw, percent and to four decimals), error rate and mean squared error."""
    label = col("label")
    prediction = col("prediction")
    n_rows = count(label)
    n_correct = count_if(label == prediction)
    return scored.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        count_if(label == 1).alias("n_positive"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_rows).alias("accuracy"),
        (100 * try_divide(n_correct, n_rows)).alias("accuracy_pct"),
        rounded_ratio(n_correct, n_rows).alias("accuracy_rounded"),
        try_divide(n_rows - n_correct, n_rows).alias("error_rate"),
        avg((label - prediction) * (label - prediction)).alias("mse"),
    )


def confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, optionally weighting rows by ``weight_col``."""

    def count_cell(label: int, prediction: int) -> Column:
        in_cell = (col("label") == label) & (col("prediction") == prediction)
        return coalesce(
            F.sum(when(in_cell, col(weight_col) if weight_col else 1)), lit(0)
        )

    return scored.groupBy(*by).agg(
        *[count_cell(*cell).alias(name) for name, cell in CONFUSION_CELLS.items()]
    )


def with_confusion_rates(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to confusion counts."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def model_disagreement(scored: DataFrame, row_id: str) -> DataFrame:
    """Compare the correctness of each pair of ``model`` values on the rows both scored.

    Each row is reduced to an array of outcomes, one per model, and identical arrays are counted.
    Model pairs are then generated from the few distinct arrays rather than from every row.
    """
    outcome = struct("model", (col("prediction") == col("label")).alias("right"))
    outcome_counts = (
        scored.groupBy(row_id)
        .agg(sort_array(collect_list(outcome)).alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    model_pairs = (
        outcome_counts.withColumn("a", explode("verdicts"))
        .withColumn("b", explode("verdicts"))
        .filter("a.model < b.model")
    )

    def count_where(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    return (
        model_pairs.groupBy(
            col("a.model").alias("model_a"), col("b.model").alias("model_b")
        )
        .agg(
            F.sum("count").alias("n_shared"),
            count_where("a.right AND b.right").alias("both_right"),
            count_where("a.right AND NOT b.right").alias("only_a_right"),
            count_where("b.right AND NOT a.right").alias("only_b_right"),
            count_where("NOT a.right AND NOT b.right").alias("both_wrong"),
        )
        .withColumn("disagreement", expr("(only_a_right + only_b_right) / n_shared"))
    )
