"""Fit Gini decision trees with Spark ML and express their splits in terms of the raw columns.

A tree depends only on the training rows and the seed, not on row order, storage layout or core
count. Category values are encoded in sorted order regardless of dictionary size. Small dictionaries
are embedded in the query plan as literals, while large ones remain distributed tables.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, explode, lit, xxhash64
from pyspark.sql.types import StringType

from scorekit.functions.labels import label_with_metadata
from scorekit.functions.literals import nested_literal
from scorekit.functions.vectors import assemble_features
from scorekit.models.trees import Node, TreeModel
from scorekit.operators.categories import encode_categories
from scorekit.operators.datasets import unpivot_fields, filter_not_null
from scorekit.operators.ordering import with_running_totals
from scorekit.operators.partitioning import repartition_deterministically
from scorekit.runtime import SizeLimitError, checkpoint_dataframe, collect_at_most
from scorekit.sources.tables import create_dataframe

MAX_LISTED_VALUES = 10_000

# Gains below this threshold are floating-point error rather than a real decrease in impurity.
_MIN_GAIN = 1e-14


@dataclass(frozen=True)
class TreeSpec:
    """Feature columns and hyperparameters for a decision tree.

    Attributes:
        categorical: Columns whose values are unordered categories.
        continuous: Numeric columns, which are split at thresholds.
        max_depth: Maximum number of splits from the root to a leaf.
        max_bins: Bins per column; increased if a categorical column needs more.
    """

    categorical: Sequence[str]
    continuous: Sequence[str]
    max_depth: int
    max_bins: int


def fit_tree(
    rows: DataFrame, spec: TreeSpec, label: str = "label", seed: int = 0
) -> TreeModel:
    """Fit a tree to a 0/1 label, or to a string label with one class per value.

    Labels and continuous values must not be missing. Fewer than two classes yield a single leaf.

    Values outside a column's dictionary form one unknown category. For a 0/1 label, values that
    occur with only one label are equally pure at every node, so no optimal split separates them.
    Values seen only with label 0 are omitted from the dictionary, and those seen only with label 1
    share a code. This matters because Spark's split search is quadratic in the number of codes.
    """
    is_string_label = isinstance(rows.schema[label].dataType, StringType)
    class_counts, encoder = _count_classes_and_fit_encoder(
        rows, label, spec.categorical, pool=not is_string_label
    )
    classes = sorted(class_counts) if is_string_label else []
    if len(class_counts) < 2:
        only_class = 0.0 if is_string_label else float(max(class_counts, default=0))
        return TreeModel([Node(0, leaf_class=only_class)], classes=classes)

    if is_string_label:
        rows = _with_category_index(rows, label, classes, "_class")
    else:
        rows = rows.withColumn("_class", col(label))
    feature_cols = [*map(_code_column_name, encoder.sizes), *spec.continuous]
    # Collapse duplicates into weighted rows so that heavily repeated rows do not cause skew.
    weighted_df = (
        encoder.encode(rows)
        .groupBy(*feature_cols, "_class")
        .agg(F.count("*").alias("_copies"))
    )
    distinct_df = repartition_deterministically(weighted_df, sum(class_counts.values()))
    # Spark rejects more categories than rows; in that case the unknown category is empty.
    n_distinct = distinct_df.count()
    cardinalities = [min(size + 1, n_distinct) for size in encoder.sizes.values()]
    estimator = DecisionTreeClassifier(
        impurity="gini",
        maxDepth=spec.max_depth,
        maxBins=max([spec.max_bins, *cardinalities]),
        minInfoGain=_MIN_GAIN,
        weightCol="_copies",
        seed=seed,
    )
    training_df = distinct_df.select(
        assemble_feature_vector(feature_cols, cardinalities),
        label_with_metadata("_class", len(class_counts)),
        "_copies",
    )
    nodes, left_codes = _extract_nodes(
        rows.sparkSession, estimator.fit(training_df), encoder.sizes, spec
    )
    return replace(encoder.decode(nodes, left_codes), classes=classes)


def assemble_feature_vector(
    columns: Sequence[str], cardinalities: Sequence[int]
) -> Column:
    """Build ``features``, marking the leading columns as nominal with the given cardinalities."""
    nominal = [
        {"idx": index, "num_vals": cardinality}
        for index, cardinality in enumerate(cardinalities)
    ]
    attributes = {
        "attrs": {"nominal": nominal} if nominal else {},
        "num_attrs": len(columns),
    }
    vector = array_to_vector(assemble_features(columns))
    return vector.alias("features", metadata={"ml_attr": attributes})


class _LiteralEncoder:
    """Category encoder for dictionaries small enough to embed in the query plan as literals."""

    def __init__(self, entries: Sequence[Row], columns: Sequence[str]):
        self._dictionaries, self._codes = {}, {}
        for column in columns:
            column_entries = sorted(
                (entry.is_pooled, entry.value)
                for entry in entries
                if entry.field == column
            )
            if column_entries:
                n_unpooled = sum(not is_pooled for is_pooled, _ in column_entries)
                self._codes[column] = {
                    value: min(index, n_unpooled)
                    for index, (_, value) in enumerate(column_entries)
                }
                self._dictionaries[column] = sorted(self._codes[column])
        self.sizes = {
            column: max(codes.values()) + 1 for column, codes in self._codes.items()
        }

    def encode(self, rows: DataFrame) -> DataFrame:
        for column, codes in self._codes.items():
            code_col = _code_column_name(column)
            codes_by_index = nested_literal(
                [*codes.values(), self.sizes[column]], "array<int>"
            )
            rows = _with_category_index(rows, column, list(codes), code_col)
            rows = rows.withColumn(code_col, codes_by_index[col(code_col).cast("int")])
        return rows

    def decode(
        self, nodes: dict[int, Node], left_codes: dict[int, set[int]]
    ) -> TreeModel:
        for node_id, codes in left_codes.items():
            codes_by_value = self._codes[nodes[node_id].field]
            categories = sorted(
                value for value, code in codes_by_value.items() if code in codes
            )
            nodes[node_id] = replace(nodes[node_id], categories=categories)
        return TreeModel(list(nodes.values()), self._dictionaries)


class _JoinEncoder:
    """Join-based encoder for dictionaries of any size. Only their sizes are collected."""

    def __init__(self, entries: DataFrame, columns: Sequence[str]):
        keyed_df = entries.selectExpr(
            "*", "(is_pooled, value) AS order", "int(NOT is_pooled) AS step"
        )
        indexed_df = with_running_totals(keyed_df, ["field"], "order", {"step": "code"})
        self._table = checkpoint_dataframe(
            indexed_df.selectExpr("field", "value", "int(code) AS code")
        )
        sizes = dict(self._table.groupBy("field").agg(F.max("code") + 1).collect())
        self.sizes = {column: sizes[column] for column in columns if column in sizes}

    def encode(self, rows: DataFrame) -> DataFrame:
        string_cols = {
            _code_column_name(column): col(column).cast("string")
            for column in self.sizes
        }
        code_col_names = nested_literal(
            {name: _code_column_name(name) for name in self.sizes},
            "map<string, string>",
        )
        dictionary_df = self._table.withColumn("field", code_col_names[col("field")])
        salted_df = rows.withColumns(string_cols | {"_row": xxhash64(*rows.columns)})
        return encode_categories(salted_df, dictionary_df, list(string_cols), "_row")

    def decode(
        self, nodes: dict[int, Node], left_codes: dict[int, set[int]]
    ) -> TreeModel:
        splits_df = create_dataframe(
            self._table.sparkSession,
            [
                (node_id, nodes[node_id].field, list(codes))
                for node_id, codes in left_codes.items()
            ],
            "node_id int, field string, codes array<int>",
        )
        left_splits_df = (
            splits_df.withColumn("code", explode("codes"))
            .groupBy("field", "code")
            .agg(collect_list("node_id").alias("left_at"))
        )
        categories_df = self._table.join(
            left_splits_df, ["field", "code"], "left"
        ).drop("code")
        return TreeModel(
            list(nodes.values()), category_table=checkpoint_dataframe(categories_df)
        )


def _count_classes_and_fit_encoder(
    rows: DataFrame, label: str, columns: Sequence[str], pool: bool
) -> tuple[dict[str, int], _LiteralEncoder | _JoinEncoder]:
    """Count rows per class and fit a category encoder, in one scan for small dictionaries."""
    flagged_df = rows.withColumn("_positive", col(label) == 1 if pool else lit(True))
    is_class = col("field") == label
    entries_df = (
        filter_not_null(
            unpivot_fields(flagged_df, [label, *columns], "string", keep=["_positive"]),
            ["value"],
        )
        .groupBy("field", "value")
        .agg(F.count("*").alias("n_rows"), count_if("_positive").alias("n_positive"))
        .filter(is_class | (col("n_positive") > 0))
        .withColumn("is_pooled", (col("n_positive") == col("n_rows")) & lit(pool))
    )
    try:
        collected_entries = collect_at_most(
            entries_df, MAX_LISTED_VALUES, "classes and category values"
        )
        encoder = _LiteralEncoder(collected_entries, columns)
    except SizeLimitError:
        entries_df = checkpoint_dataframe(entries_df)
        collected_entries = entries_df.filter(is_class).collect()
        encoder = _JoinEncoder(entries_df.filter(~is_class), columns)
    return {
        entry.value: entry.n_rows for entry in collected_entries if entry.field == label
    }, encoder


def _code_column_name(column: str) -> str:
    return f"_code_{column}"


def _with_category_index(
    rows: DataFrame, column: str, values: list[str], name: str
) -> DataFrame:
    """Add each row's index in ``values``; null and unseen values get index ``len(values)``."""
    return StringIndexerModel.from_labels(values, column, name, "keep").transform(rows)


def _extract_nodes(
    spark: SparkSession,
    model: DecisionTreeClassificationModel,
    sizes: dict[str, int],
    spec: TreeSpec,
) -> tuple[dict[int, Node], dict[int, set[int]]]:
    """Return the nodes with raw column names, and each categorical split's left-branch codes."""
    feature_cols = [*sizes, *spec.continuous]
    nodes, left_codes, id_counter = {}, {}, count()

    def add_subtree(java_node: JavaObject) -> int:
        node_id = next(id_counter)
        majority_class = java_node.prediction()
        if java_node.getClass().getSimpleName() == "LeafNode":
            nodes[node_id] = Node(node_id, leaf_class=majority_class)
            return node_id
        split = java_node.split()
        left = java_node.leftChild()
        right = java_node.rightChild()
        feature_index = split.featureIndex()
        threshold = None
        if feature_index >= len(sizes):
            threshold = split.threshold()
        else:
            unknown_code = sizes[feature_cols[feature_index]]
            codes_json = spark._jvm.java.util.Arrays.toString(split.leftCategories())
            codes = set(map(int, json.loads(codes_json)))
            if unknown_code in codes:
                # Unknown values cannot be enumerated, so swap the branches to send them right.
                left, right, codes = right, left, set(range(unknown_code)) - codes
            left_codes[node_id] = codes
        child_ids = add_subtree(left), add_subtree(right)
        nodes[node_id] = Node(
            node_id,
            feature_cols[feature_index],
            threshold,
            None,
            *child_ids,
            majority_class,
        )
        return node_id

    # PySpark has no accessor for the nodes, which are public in the JVM model.
    add_subtree(model._java_obj.rootNode())
    return dict(sorted(nodes.items())), left_codes
