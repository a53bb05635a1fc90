"""Per-page ranking and evaluation of the latest element scores logged by title models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    row_number,
    sort_array,
    struct,
    when,
)

from scorekit.domains.elements import with_label
from scorekit.functions.labels import DECISION_THRESHOLD
from scorekit.operators.datasets import filter_not_null
from scorekit.operators.joins import salt
from scorekit.operators.ordering import top_n_per_group
from scorekit.operators.predictions import (
    filter_correct,
    get_latest_scores,
    with_prediction,
)

_PAGE_KEYS = ("page_id", "model")
_SALTED_PAGE_KEYS = (*_PAGE_KEYS, "part")


def current_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest successful score per model and element, adding ``prediction``."""
    return with_prediction(get_latest_scores(score_log, ["element_id", "model"]))


def join_scores_to_elements(score_log: DataFrame, elements: DataFrame) -> DataFrame:
    """Inner join the latest scores to labelled elements, dropping unmatched scores."""
    return current_scores(score_log).join(with_label(elements), "element_id")


def _repartition_by_salted_page(scored_df: DataFrame, payload_column: str) -> DataFrame:
    """Repartition scores by salted page key to spread very large pages across tasks.

    ``place`` is the sort key within a page: descending probability, with ties broken by element ID.
    """
    sort_key = struct(
        (-col("probability")).alias("doubt"),
        "element_id",
        "probability",
        payload_column,
    )
    salted_df = filter_not_null(scored_df, _PAGE_KEYS).select(
        *_PAGE_KEYS, salt("element_id"), sort_key
    )
    return salted_df.toDF(*_SALTED_PAGE_KEYS, "place").repartition(*_SALTED_PAGE_KEYS)


def select_top_titles(scored_df: DataFrame) -> DataFrame:
    """Return the most likely title per model and page, with the second-highest probability."""
    is_local_top_two = (
        row_number().over(Window.partitionBy(*_SALTED_PAGE_KEYS).orderBy("place")) <= 2
    )
    pages = (
        _repartition_by_salted_page(scored_df, "tag")
        .withColumn("leader", when(is_local_top_two, col("place")))
        .groupBy(*_PAGE_KEYS)
        .agg(
            sort_array(collect_list("leader")).alias("leaders"),
            count_if(col("place.probability") > DECISION_THRESHOLD).alias(
                "n_predicted"
            ),
        )
    )
    best = get("leaders", 0)
    runner_up = get("leaders", 1)
    return pages.select(
        "model",
        "page_id",
        *[best[name].alias(name) for name in ("element_id", "tag", "probability")],
        runner_up["probability"].alias("next_probability"),
        "n_predicted",
    )


def worst_mistakes(scored_df: DataFrame, limit: int = 50) -> DataFrame:
    """Rank each model's false positives and negatives by confidence, keeping ``limit`` of each."""
    is_title = col("label") == 1
    probability = col("probability")
    misclassified_df = filter_correct(scored_df, correct=False).withColumn(
        "mistake", when(is_title, "missed_title").otherwise("false_title")
    )
    sort_key = when(is_title, probability).otherwise(-probability)
    return top_n_per_group(
        misclassified_df, ["model", "mistake"], [sort_key, "element_id"], limit
    )


def compute_title_ranks(scored_df: DataFrame) -> DataFrame:
    """Compute the 1-based ``rank`` of the highest-scoring true title per page and model.

    Avoids sorting each page by counting the elements that precede that title and adding one.
    """
    salted_df = _repartition_by_salted_page(scored_df, "label")
    title_sort_keys = (
        salted_df.groupBy(*_SALTED_PAGE_KEYS)
        .agg(F.min(when(col("place.label") == 1, col("place"))).alias("title_place"))
        .withColumn(
            "title_place", F.min("title_place").over(Window.partitionBy(*_PAGE_KEYS))
        )
        .filter(col("title_place").isNotNull())
    )
    return (
        salted_df.join(title_sort_keys, list(_SALTED_PAGE_KEYS))
        .groupBy(*_PAGE_KEYS)
        .agg((count_if(col("place") < col("title_place")) + 1).alias("rank"))
    )


def compute_rank_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute top-1/top-3 accuracy and mean reciprocal rank per model, over pages with a title."""
    rank = col("rank")
    return (
        compute_title_ranks(scored_df)
        .groupBy("model")
        .agg(
            count("*").alias("n_pages"),
            avg((rank == 1).cast("double")).alias("top1_share"),
            avg((rank <= 3).cast("double")).alias("top3_share"),
            avg(1 / rank).alias("mean_reciprocal_rank"),
        )
    )


def bootstrap_f1_intervals(
    scored_df: DataFrame, n_resamples: int = 4000, seed: int = 0
) -> DataFrame:
    """Compute each model's F1 with a 95% confidence interval from a page-level bootstrap.

    Each page contributes only an F1 numerator and denominator, and most pages share a few such
    pairs. Pages are grouped by pair, so a resample is one multinomial draw over the distinct
    pairs, regardless of the number of pages.
    """
    label = col("label")
    prediction = col("prediction")
    pair_counts = (
        scored_df.groupBy(*_PAGE_KEYS)
        .agg(
            F.sum(2 * label * prediction).alias("hits"),
            F.sum(label + prediction).alias("tries"),
        )
        .groupBy("model", "hits", "tries")
        .count()
    )

    def bootstrap_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("hits", "ascending"), ("tries", "ascending")])
        numerators, denominators, counts = (
            group[name].to_numpy() for name in ("hits", "tries", "count")
        )
        rng = np.random.default_rng(seed)
        n_pages = counts.sum()

        def compute_f1(sample_counts: np.ndarray) -> float:
            return sample_counts @ numerators / max(sample_counts @ denominators, 1)

        scores = [
            compute_f1(rng.multinomial(n_pages, counts / n_pages))
            for _ in range(n_resamples)
        ]
        low, high = np.quantile(scores, [0.025, 0.975])
        metrics = {
            "n_pages": [n_pages],
            "f1": [compute_f1(counts)],
            "f1_low": [low],
            "f1_high": [high],
        }
        return pa.table({"model": group["model"][:1], **metrics})

    schema = "model string, n_pages bigint, f1 double, f1_low double, f1_high double"
    return pair_counts.groupBy("model").applyInArrow(bootstrap_group, schema)
