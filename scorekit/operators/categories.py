"""Dictionary encoding of categorical columns as integer codes.

Dictionaries grow with the data, so they are built, indexed and applied as distributed tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, expr, lit, when

from scorekit.operators.datasets import (
    TESTING,
    TRAINING,
    unpivot_fields,
    filter_not_null,
)
from scorekit.operators.joins import lookup, table_bytes_expr
from scorekit.operators.ordering import with_running_totals
from scorekit.runtime import checkpoint_dataframe
from scorekit.sources.tables import create_dataframe


def build_category_dictionary(
    training_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``field, value, code``: each field's values, indexed from 0 in code point order."""
    values_df = filter_not_null(
        unpivot_fields(training_df, fields, "string"), ["value"]
    ).distinct()
    increments_df = values_df.withColumn("one", lit(1))
    indexed_df = with_running_totals(increments_df, ["field"], "value", {"one": "code"})
    return indexed_df.select("field", "value", col("code").cast("int"))


def encode_categories(
    rows: DataFrame, dictionary_df: DataFrame, fields: Sequence[str], row_id_col: str
) -> DataFrame:
    """Replace each field's values with codes. Null and unseen values get the next unused code."""
    dictionary_df = checkpoint_dataframe(
        dictionary_df.filter(col("field").isin(*fields))
    )
    sizes_df = dictionary_df.groupBy("field").agg(
        F.max("code") + 1, table_bytes_expr(dictionary_df)
    )
    sizes = {
        field: (n_codes, n_bytes) for field, n_codes, n_bytes in sizes_df.collect()
    }
    for field in fields:
        n_codes, n_bytes = sizes.get(field, (0, 0))
        codes_df = dictionary_df.filter(col("field") == field).select(
            col("value").try_cast(rows.schema[field].dataType).alias(field),
            col("code").alias("_code"),
        )
        rows = (
            lookup(rows, codes_df, [field], n_bytes, row_id_col)
            .withColumn(field, coalesce("_code", lit(n_codes)))
            .drop("_code")
        )
    return rows


def unseen_categories(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count, per field, the test rows whose value does not occur in the training set."""
    value_stats_df = (
        unpivot_fields(rows, fields, "string", keep=["dataset"])
        .groupBy("field", "value")
        .agg(
            bool_or(col("dataset") == TRAINING).alias("trained"),
            count_if(col("dataset") == TESTING).alias("n"),
        )
    )
    field_defaults_df = create_dataframe(
        rows.sparkSession,
        [(field, None, False, 0) for field in fields],
        value_stats_df.schema,
    )
    is_not_null = col("value").isNotNull()
    n = col("n")
    is_unseen = is_not_null & ~col("trained")
    return (
        value_stats_df.union(field_defaults_df)
        .groupBy("field")
        .agg(
            count_if(is_not_null & col("trained")).alias("dictionary_size"),
            F.sum(n).alias("n_testing"),
            F.sum(when(~is_not_null, n).otherwise(0)).alias("n_null"),
            F.sum(when(is_unseen, n).otherwise(0)).alias("n_unseen"),
            count_if(is_unseen).alias("n_unseen_values"),
        )
        .withColumn("unseen_share", expr("try_divide(n_null + n_unseen, n_testing)"))
    )
