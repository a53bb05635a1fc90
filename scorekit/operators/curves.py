"""Metrics for predicted probabilities: threshold curves, ranking quality, calibration and drift.

Operators take rows with a ``probability`` in [0, 1] and, except for drift, a 0/1 ``label``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    ln,
    max_by,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    zip_with,
)

from scorekit.functions.labels import predict_from_probability
from scorekit.functions.metrics import probability_bin
from scorekit.functions.vectors import total
from scorekit.operators.joins import broadcast_if_small
from scorekit.operators.metrics import with_confusion_rates
from scorekit.operators.ordering import with_running_totals
from scorekit.runtime import checkpoint_dataframe


def _class_counts() -> list[Column]:
    label = col("label")
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def threshold_sweep(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rates for predicting 1 above each threshold 0%, 1%, ... 100%.

    Rows are pre-aggregated by the lowest threshold they do not exceed, so at most 101 rows per
    group are exploded across the thresholds.
    """
    probability = col("probability")
    nearest_pct = rint(100 * probability).cast("int")
    ceiling_pct = when(probability > nearest_pct / 100, nearest_pct + 1).otherwise(
        nearest_pct
    )
    bin_counts = scored.groupBy(*by, ceiling_pct.alias("first_missed")).agg(
        *_class_counts()
    )
    predicted_positive = col("threshold_pct") < col("first_missed")

    def sum_where(count_col: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    return with_confusion_rates(
        bin_counts.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(
            sum_where("positives", predicted_positive).alias("tp"),
            sum_where("negatives", predicted_positive).alias("fp"),
            sum_where("positives", ~predicted_positive).alias("fn"),
            sum_where("negatives", ~predicted_positive).alias("tn"),
        )
    )


def counts_by_probability(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each class at and above every distinct probability, without binning or sampling.

    Returns ``probability``, ``positives``, ``negatives``, ``positives_above`` and
    ``negatives_above``: the exact points of the ROC and precision-recall curves.
    """
    counts = scored.groupBy(*by, "probability").agg(*_class_counts())
    total_cols = {"positives": "positives_above", "negatives": "negatives_above"}
    with_sort_key = counts.withColumn("_order", -col("probability"))
    return with_running_totals(with_sort_key, by, "_order", total_cols).drop("_order")


def ranking_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, counting tied pairs as 0.5, and the average precision."""
    positives = col("positives")
    negatives = col("negatives")
    true_positives = col("positives_above") + positives
    precision = true_positives / (true_positives + col("negatives_above") + negatives)
    concordant_pairs = F.sum(negatives * (col("positives_above") + positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        counts_by_probability(scored, by)
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            try_divide(concordant_pairs, total_pairs).alias("roc_area"),
            try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def best_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the inclusive decision threshold, ``min_probability``, that maximises F1.

    Every distinct probability is evaluated, and ties go to the highest threshold.
    """
    candidates = counts_by_probability(scored, by).selectExpr(
        *by,
        "probability AS min_probability",
        "positives",
        "positives_above + positives AS tp",
        "negatives_above + negatives AS fp",
    )
    totals = checkpoint_dataframe(
        candidates.groupBy(*by).agg(F.sum("positives").alias("n_positive"))
    )
    counts = candidates.join(broadcast_if_small(totals), list(by)).selectExpr(
        "*", "n_positive - tp AS fn"
    )
    columns = ("min_probability", "tp", "fp", "fn", "precision", "recall", "f1")
    best = max_by(struct(*columns), struct("f1", "min_probability"))
    return (
        with_confusion_rates(counts)
        .groupBy(*by)
        .agg(best.alias("best"))
        .select(*by, "best.*")
    )


def calibration_curve(
    scored: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate in each bin."""
    label = col("label")
    probability = col("probability")
    return scored.groupBy(*by, probability_bin(probability, bins).alias("bin")).agg(
        count("*").alias("n_rows"),
        count_if(label == 1).alias("n_positive"),
        avg(label).alias("positive_share"),
        avg(probability).alias("mean_probability"),
        avg((label - probability) * (label - probability)).alias("brier"),
    )


def score_drift(
    scores: DataFrame, by: Sequence[str], period: str, bins: int = 10
) -> DataFrame:
    """Compute each period's population stability index (PSI) against the group's earliest period.

    Add-one smoothing keeps the index finite when a bin is empty.
    """
    probability = col("probability")
    bin_shares = [
        (count_if(col("_bin") == b) + 1) / (count("*") + bins) for b in range(bins)
    ]
    period_stats = (
        scores.withColumn("_bin", probability_bin(probability, bins))
        .groupBy(*by, period)
        .agg(
            count("*").alias("n_scores"),
            avg(predict_from_probability(probability)).alias("positive_share"),
            array(*bin_shares).alias("shares"),
        )
    )
    baseline = first("shares").over(Window.partitionBy(*by).orderBy(period))
    psi_terms = zip_with(
        "shares", "baseline", lambda cur, base: (cur - base) * ln(cur / base)
    )
    return (
        period_stats.withColumn("baseline", baseline)
        .withColumn("drift", total(psi_terms))
        .drop("shares", "baseline")
    )
