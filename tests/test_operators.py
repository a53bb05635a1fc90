"""Edge-case tests for operators and column functions on small inputs."""

import math
import re
from datetime import datetime, timedelta
from itertools import product
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    least,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import DoubleType, IntegerType

from scorekit import runtime
from scorekit.functions.fields import cast_fields, select_fields, split_fields
from scorekit.functions.labels import label_exceeds
from scorekit.functions.metrics import rounded_ratio
from scorekit.functions.vectors import dot, euclidean_distance, sparse_ml_vector
from scorekit.operators import joins
from scorekit.operators.metrics import classification_metrics
from scorekit.operators.ordering import with_row_number, with_running_totals
from scorekit.operators.predictions import filter_correct, filter_predicted
from scorekit.operators.sessions import sessionize, merge_into_slots, events_to_spans
from scorekit.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    loading,
    loading_sql,
)
from scorekit.sources.tables import create_dataframe
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    settings,
    collect_sorted_tuples,
)

MANY_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_number_handles_multiple_blocks_and_null_keys(spark):
    rng = Random(1)
    ids = sorted(
        {rng.getrandbits(rng.choice([8, 18, 42, 63])) - 99 for _ in range(600)}
    )
    groups = {key: ids[start::3] for start, key in enumerate([None, "a", "b"])}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, value bigint"
    )
    expected = [
        (key, v, i) for key, values in groups.items() for i, v in enumerate(values)
    ]
    assert collect_sorted_tuples(with_row_number(df, ["key"], "value")) == expected


def test_row_number_distributes_large_group_across_partitions(spark):
    df = spark.range(2_000_000).withColumn("key", col("id") * 0)
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = with_row_number(df, ["key"], "id", "place")
        partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(expr("place = id"))
        )
        sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 2_000_000 and max(sizes) < 600_000


def test_running_totals_accumulate_across_range_partitions(spark):
    rows = [(key, f"{i:03}", i - 50, 1) for key in "ab" for i in range(300)]
    df = create_dataframe(spark, rows, "key string, name string, amount int, one int")
    with settings(spark, MANY_PARTITIONS_CONF):
        result_df = with_running_totals(
            df, ["key"], "name", {"amount": "before", "one": "place"}
        )
        expected = [
            (key, i, sum(range(-50, i - 50))) for key in "ab" for i in range(300)
        ]
        assert collect_sorted_tuples(result_df, "key", "place", "before") == expected


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.encode_elements, features_sql.ENCODE_ELEMENTS),
        (loading.merge_element_files, loading_sql.MERGE_ELEMENT_FILES),
        (evaluation.attach_text, evaluation_sql.ATTACH_TEXT),
    ],
    ids=["encode_elements", "merge_element_files", "attach_text"],
)
def test_lookups_above_broadcast_threshold_match_reference_sql(
    spark, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        query(spark, awkward_dir).collect(),
        run_duckdb_query(awkward_dir, statement).fetchall(),
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(400_000).withColumn("key", least("id", lit(5)))
    lookup_df = spark.range(1, 9).selectExpr("id AS key", "-id AS value")
    with settings(spark, MANY_PARTITIONS_CONF):
        joined_df = joins.lookup(
            skewed_df, lookup_df, ["key"], joins.MAX_BROADCAST_BYTES + 1, "id"
        )
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(expr("value = -key"))
        )
        sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 399_999 and max(sizes) < 100_000


def test_gap_equal_to_timeout_does_not_end_session(spark):
    start = datetime(2025, 3, 9, 23, 55)
    seconds = [0, 0, 600, 1200.000001]
    events_df = create_dataframe(
        spark,
        [(1, start + timedelta(seconds=s)) for s in seconds],
        "key int, at timestamp_ntz",
    )
    slots_df = merge_into_slots(events_to_spans(events_df, ["key"], "at"), ["key"], 10)
    assert [
        row[-1] for row in collect_sorted_tuples(sessionize(slots_df, ["key"], 10))
    ] == [3, 1]


def test_filters_and_metrics_distinguish_correct_misclassified_and_unlabelled_rows(
    spark,
):
    rows = [(1, 1, 1), (2, 0, 0), (3, 0, 1), (4, None, 0)]
    scored_df = create_dataframe(spark, rows, "id int, label double, prediction double")
    assert collect_sorted_tuples(filter_correct(scored_df), "id") == [(1,), (2,)]
    assert collect_sorted_tuples(filter_correct(scored_df, correct=False), "id") == [
        (3,)
    ]
    assert collect_sorted_tuples(filter_predicted(scored_df, positive=False), "id") == [
        (2,),
        (4,),
    ]
    metrics = classification_metrics(scored_df).first()
    assert (metrics.n_rows, metrics.accuracy_rounded, metrics.mse) == (3, 0.6667, 1 / 3)
    assert tuple(classification_metrics(scored_df.limit(0)).first()) == (
        0,
        0,
        0,
        *[None] * 5,
    )


def test_rounded_ratio_rounds_half_up(spark):
    counts_df = create_dataframe(
        spark, [(3, 20_000), (29, 20_000), (1, 3)], "part long, whole long"
    )
    ratios_df = counts_df.select(rounded_ratio(col("part"), col("whole")))
    assert collect_sorted_tuples(ratios_df) == [(0.0002,), (0.0015,), (0.3333,)]


def test_split_fields_treats_delimiter_as_literal(spark):
    fields = split_fields(lit("a.|.|c.d"), ".|")
    selected_cols = select_fields(
        fields, {"first": 0, "rest": range(1, 9), "absent": 3}
    )
    assert collect_sorted_tuples(spark.range(1).select(*selected_cols)) == [
        ("a", ["", "c.d"], None)
    ]


@pytest.mark.parametrize(
    ("data_type", "pattern"),
    [
        (IntegerType(), r" *[+-]?[0-9]+ *"),
        (DoubleType(), r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"),
    ],
)
def test_cast_fields_accepts_only_valid_decimal_strings(spark, data_type, pattern):
    texts = [
        "".join(chars) for n in range(6) for chars in product("+-.7e d\t", repeat=n)
    ]
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    cast_df = df.select(
        "text", cast_fields(array("text"), data_type)[0].alias("number")
    )
    expected = {text: float(text) for text in texts if re.fullmatch(pattern, text)}
    assert dict(cast_df.filter("number IS NOT NULL").collect()) == expected


def test_label_exceeds_rejects_unknown_comparison_mode(spark):
    with pytest.raises(ValueError, match="numeric"):
        label_exceeds(lit(1), lit(2), compare="alphabetic")


@pytest.mark.parametrize("size", [2, 100])
def test_dense_arithmetic_for_short_and_long_vectors(spark, size):
    vectors_df = create_dataframe(
        spark, [([2] * size, [5] * size)], "a array<double>, b array<double>"
    )
    result_df = vectors_df.select(
        dot("a", "b", size), euclidean_distance(col("a"), col("b"))
    )
    assert tuple(result_df.first()) == pytest.approx((10 * size, 3 * math.sqrt(size)))


def test_sparse_vectors_preserve_exact_values(spark):
    arrays_df = create_dataframe(
        spark, [([0, 9], [0.1 + 0.2, -1e-300])], "i array<int>, e array<double>"
    )
    (vector,) = arrays_df.select(sparse_ml_vector(10**9, col("i"), col("e"))).first()
    assert (vector.size, list(vector.indices)) == (10**9, [0, 9])
    assert list(vector.values) == [0.1 + 0.2, -1e-300]


def test_collecting_too_many_rows_fails(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(runtime.SizeLimitError, match="more than 3 rows"):
        runtime.collect_at_most(spark.range(4), 3, "rows")


def test_cache_is_unpersisted_only_by_owning_context(spark):
    with runtime.cached(spark.range(17)) as df:
        with runtime.cached(df.select("id")):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
