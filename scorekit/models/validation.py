"""Out-of-fold scoring for token models: cross-validation and walk-forward validation.

Examples must be deduplicated, with row counts in ``copies`` and hashed tokens in ``buckets``.
"""

import operator
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, xxhash64, zeroifnull

from scorekit.functions.metrics import sigmoid
from scorekit.models.text import bucket_weights, fit_to_buckets
from scorekit.operators.joins import lookup, measure_table_bytes
from scorekit.operators.predictions import with_prediction
from scorekit.runtime import run_concurrently, make_scratch_path
from scorekit.sources.tables import create_dataframe

MAX_CONCURRENT_FITS = 4


def cross_validate(examples_df: DataFrame, fold_col: str) -> DataFrame:
    """Score every fold with a model fitted to the other folds."""
    return _score_folds(examples_df, fold_col, operator.ne, skip=0)


def walk_forward_validate(examples_df: DataFrame, period_col: str) -> DataFrame:
    """Score every period but the first with a model fitted to all earlier periods."""
    return _score_folds(examples_df, period_col, operator.lt, skip=1)


def _score_folds(
    examples_df: DataFrame,
    fold_col: str,
    is_training_fold: Callable[[Any, Any], Any],
    skip: int,
) -> DataFrame:
    """Add ``probability``, ``prediction`` and ``n_fit_rows`` (training row count) to each fold.

    All fits read the same deduplicated examples, so the raw rows are scanned only once. Weights are
    written to one shared table, so neither memory nor the query plan grows with the fold count.
    """
    spark = examples_df.sparkSession
    fold_sizes = dict(examples_df.groupBy(fold_col).sum("copies").collect())
    fold_ddl = examples_df.select(fold_col).schema.toDDL()
    weights_path = make_scratch_path(spark, "weights")
    schema = f"{fold_ddl}, _bucket int, _weight double"

    def fit_fold(index: int, test_fold: Any) -> tuple:
        model = fit_to_buckets(
            examples_df.filter(is_training_fold(col(fold_col), test_fold))
        )
        buckets, weights, intercept = bucket_weights(model)
        rows = [(test_fold, *pair) for pair in zip(buckets, weights, strict=True)]
        create_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            f"{weights_path}/{index}"
        )
        return (
            test_fold,
            intercept,
            sum(
                size
                for fold, size in fold_sizes.items()
                if is_training_fold(fold, test_fold)
            ),
        )

    tasks = [
        partial(fit_fold, *indexed_fold)
        for indexed_fold in enumerate(sorted(fold_sizes)[skip:])
    ]
    fit_results = run_concurrently(spark, tasks, MAX_CONCURRENT_FITS)
    folds_df = create_dataframe(
        spark, fit_results, f"{fold_ddl}, _intercept double, n_fit_rows bigint"
    )
    weights_df = spark.read.schema(schema).parquet(
        *[f"{weights_path}/{i}" for i in range(len(tasks))]
    )

    tokens_df = examples_df.select(
        "*",
        xxhash64("buckets").alias("_row"),
        explode_outer("buckets").alias("_bucket"),
    )
    weight_sums_df = (
        lookup(
            tokens_df,
            weights_df,
            [fold_col, "_bucket"],
            measure_table_bytes(weights_df),
            "_row",
        )
        .groupBy(*examples_df.columns, "_row")
        .agg(zeroifnull(F.sum("_weight")).alias("_sum"))
    )
    scored_df = lookup(
        weight_sums_df, folds_df, [fold_col], measure_table_bytes(folds_df), "_row"
    ).filter("n_fit_rows >= 0")
    probability = sigmoid(col("_sum") + col("_intercept")).alias("probability")
    return with_prediction(
        scored_df.select(*examples_df.columns, probability, "n_fit_rows")
    )
