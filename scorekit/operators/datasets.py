"""Train/test filters, null filtering, fold assignment and unpivoting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from scorekit.functions.literals import sql_name, sql_string_literal

TRAINING = "training"
TESTING = "testing"


def training_rows(rows: DataFrame) -> DataFrame:
    """Return the training set."""
    return rows.filter(col("dataset") == TRAINING)


def held_out_rows(rows: DataFrame) -> DataFrame:
    """Return the held-out test set used for scoring and evaluation."""
    return rows.filter(col("dataset") == TESTING)


def filter_not_null(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep rows where all ``fields`` are non-null. Unlike ``dropna``, this is pushed down."""
    return rows.filter(
        " AND ".join(f"{sql_name(field)} IS NOT NULL" for field in fields)
    )


def with_fold(rows: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Drop rows with a null integer ``key`` and add ``fold``; equal keys get the same fold."""
    return filter_not_null(rows, [key]).withColumn(
        "fold", pmod(key, lit(n_folds)).cast("int")
    )


def unpivot_fields(
    rows: DataFrame, fields: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` into ``field, value`` rows, so that one scan covers all fields."""
    pairs = ", ".join(
        f"{sql_string_literal(f)}, CAST({sql_name(f)} AS {data_type})" for f in fields
    )
    return rows.selectExpr(
        *map(sql_name, keep), f"stack({len(fields)}, {pairs}) AS (field, value)"
    )
