"""Decision trees as column expressions over raw rows.

Splits reference raw column names and category values, so scoring needs no encoding step and reads
only the columns that the tree uses. High-cardinality categories are stored in a lookup table.
"""

import dataclasses
import operator
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scorekit.functions.literals import nested_literal, sql_name, sql_string_literal
from scorekit.functions.metrics import gini
from scorekit.operators.joins import lookup, measure_table_bytes
from scorekit.sources.schemas import TREE_NODE
from scorekit.sources.tables import create_dataframe

# Trees up to this size become nested CASE expressions, which Spark compiles. Larger trees would
# overwhelm the optimiser, so they are traversed iteratively.
MAX_COMPILED_NODES = 255
MAX_COMPILED_DEPTH = 16


@dataclasses.dataclass(frozen=True)
class Node:
    """A tree node: a split, or a leaf if it has no children.

    A row goes left if its ``field`` is at most ``threshold`` or, as a string, is in ``categories``.
    Everything else goes right, including null, NaN and values never seen in training.
    A fitted split also has a ``leaf_class``: its prediction if the tree is pruned at that node.
    A split with neither threshold nor categories stores its values in the tree's category table.
    """

    node_id: int
    field: str | None = None
    threshold: float | None = None
    categories: list[str] | None = None
    left_id: int | None = None
    right_id: int | None = None
    leaf_class: float | None = None

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.left_id is None

    def as_leaf(self) -> "Node":
        """Return a copy of the node without its split condition and children."""
        return Node(self.node_id, leaf_class=self.leaf_class)


@dataclasses.dataclass(frozen=True)
class TreeModel:
    """A decision tree rooted at node 0.

    Attributes:
        nodes: All nodes, in any order.
        dictionaries: The values encoded during training, per categorical column.
        classes: Names of classes 0, 1, ... if the tree was fitted to a string label.
        category_table: Lookup table that replaces large dictionaries. Maps each ``field`` and
            ``value`` to ``left_at``, the ids of the splits that send it left. Trees that have one
            must be applied with :meth:`score`.
    """

    nodes: list[Node]
    dictionaries: dict[str, list[str]] = dataclasses.field(default_factory=dict)
    classes: list[str] = dataclasses.field(default_factory=list)
    category_table: DataFrame | None = None

    @cached_property
    def depths(self) -> dict[int, int]:
        """Node depths keyed by node id, with parents ordered before their children."""
        depths, stack = {0: 0}, [0]
        while stack:
            node = self.node(stack.pop())
            for child_id in () if node.is_leaf else (node.left_id, node.right_id):
                if child_id in depths:
                    raise ValueError(f"Not a tree: node {child_id} is reached twice")
                depths[child_id] = depths[node.node_id] + 1
                stack.append(child_id)
        return depths

    def node(self, node_id: int) -> Node:
        """Return the node with this id."""
        return self.nodes[self._places[node_id]]

    def cut_off(self, max_depth: int) -> "TreeModel":
        """Return the fitted tree truncated to ``max_depth``."""
        nodes = [
            node if self.depths[node.node_id] < max_depth else node.as_leaf()
            for node in self.nodes
            if self.depths[node.node_id] <= max_depth
        ]
        return dataclasses.replace(self, nodes=nodes)

    def score(
        self,
        rows: DataFrame,
        output_col: str = "prediction",
        output_expr: Column | None = None,
    ) -> DataFrame:
        """Add each row's predicted class, or a custom ``output_expr`` such as :meth:`leaf`."""
        lookup_fields = {
            n.field for n in self.nodes if n.threshold is n.categories is None
        } - {None}
        for field in sorted(lookup_fields):
            categories_df = self.category_table.filter(col("field") == field).dropna()
            left_splits_df = categories_df.select(
                col("value").alias("_value"),
                col("left_at").alias(_left_splits_column_name(field)),
            )
            key_cols = {
                "_value": col(field).cast("string"),
                "_row": xxhash64(*rows.columns),
            }
            rows = lookup(
                rows.withColumns(key_cols),
                left_splits_df,
                ["_value"],
                measure_table_bytes(left_splits_df),
                "_row",
            )
            rows = rows.drop(*key_cols)
        scored_df = rows.withColumn(
            output_col, self.prediction() if output_expr is None else output_expr
        )
        return scored_df.drop(*map(_left_splits_column_name, lookup_fields))

    def leaf(self) -> Column:
        """Return the leaf that each row reaches, as a struct of ``leaf_id`` and ``prediction``."""
        leaves = [
            {"leaf_id": node.node_id, "prediction": node.leaf_class}
            for node in self.nodes
        ]
        depth = max(self.depths.values())
        is_small = len(self.nodes) <= MAX_COMPILED_NODES and depth <= MAX_COMPILED_DEPTH
        if is_small or self.category_table is not None:
            leaf_index = expr(self._nested_case(self.node(0)))
        else:
            leaf_index = self._walk(depth)
        return nested_literal(
            leaves, "array<struct<leaf_id: int, prediction: double>>"
        )[leaf_index]

    def prediction(self) -> Column:
        """Return each row's predicted class index."""
        return self.leaf()["prediction"]

    def predicted_class(self) -> Column:
        """Return each row's predicted class name."""
        return get(
            nested_literal(self.classes, "array<string>"), self.prediction().cast("int")
        )

    @cached_property
    def _places(self) -> dict[int, int]:
        return {node.node_id: index for index, node in enumerate(self.nodes)}

    def _nested_case(self, node: Node) -> str:
        if node.is_leaf:
            return str(self._places[node.node_id])
        if node.threshold is not None:
            goes_left = f"{sql_name(node.field)} <= {node.threshold!r}D"
        elif node.categories is None:
            goes_left = f"array_contains({sql_name(_left_splits_column_name(node.field))}, {node.node_id})"
        else:
            literals = [
                sql_string_literal(value)
                for value in node.categories
                if value is not None
            ]
            goes_left = f"CAST({sql_name(node.field)} AS STRING) IN ({', '.join(literals) or 'NULL'})"
        left, right = (
            self._nested_case(self.node(i)) for i in (node.left_id, node.right_id)
        )
        return f"CASE WHEN {goes_left} THEN {left} ELSE {right} END"

    def _walk(self, depth: int) -> Column:
        """Return the node index after ``depth`` steps from the root; leaves point to themselves."""
        node_array = nested_literal(
            [
                {
                    **vars(node),
                    "left": self._places.get(node.left_id, index),
                    "right": self._places.get(node.right_id, index),
                }
                for index, node in enumerate(self.nodes)
            ],
            "array<struct<field: string, threshold: double, categories: array<string>, "
            "left: int, right: int>>",
        )
        splits = [node for node in self.nodes if not node.is_leaf]
        numeric_fields = {
            split.field for split in splits if split.threshold is not None
        }
        categorical_fields = {
            split.field for split in splits if split.threshold is None
        }

        def descend(index: Column, _: Column) -> Column:
            node = node_array[index]
            numeric_value = _select_column_by_name(
                node["field"], numeric_fields, "double"
            )
            string_value = _select_column_by_name(
                node["field"], categorical_fields, "string"
            )
            goes_left = (numeric_value <= node["threshold"]) | array_contains(
                node["categories"], string_value
            )
            return when(goes_left, node["left"]).otherwise(node["right"])

        return aggregate(array_repeat(lit(0), depth), lit(self._places[0]), descend)


def _left_splits_column_name(field: str) -> str:
    return f"_left_at_{field}"


def _select_column_by_name(name: Column, columns: set[str], data_type: str) -> Column:
    """Return the value of the column named by ``name``, or null if it is not in ``columns``."""
    values = [
        when(name == c, col(sql_name(c)).cast(data_type)) for c in sorted(columns)
    ]
    return coalesce(*values, lit(None).cast(data_type))


def score_trees(rows: DataFrame, trees: Mapping[int, TreeModel]) -> DataFrame:
    """Score with every tree in one scan, adding ``model_id``, ``leaf_id`` and ``prediction``."""
    input_cols, leaves = rows.columns, []
    for model_id, tree in trees.items():
        leaf = tree.leaf()
        if tree.category_table is not None:
            rows = tree.score(rows, f"_leaf_{len(leaves)}", leaf)
            leaf = f"_leaf_{len(leaves)}"
        leaves.append(struct(lit(model_id), leaf))
    leaf_array = array(*leaves).cast(
        "array<struct<model_id: bigint, _leaf: struct<leaf_id: int, prediction: double>>>"
    )
    return rows.select("*", inline(leaf_array)).select(
        *input_cols, "model_id", "_leaf.*"
    )


def node_counts(
    trees: Mapping[int, TreeModel], rows: DataFrame, conditions: Sequence[Column]
) -> dict[int, dict[int, list[int]]]:
    """Count the rows that reach each node of each tree, with one count per condition.

    Rows are aggregated per leaf, so the data collected to the driver is bounded by tree size.
    """
    grouped_by_leaf = score_trees(rows, trees).groupBy("model_id", "leaf_id")
    counts = {
        key: dict.fromkeys(tree.depths, [0] * len(conditions))
        for key, tree in trees.items()
    }
    for model_id, leaf_id, *leaf_counts in grouped_by_leaf.agg(
        *map(count_if, conditions)
    ).collect():
        counts[model_id][leaf_id] = leaf_counts
    for model_id, tree in trees.items():
        tree_counts = counts[model_id]
        for node in map(tree.node, reversed(tree.depths)):
            if not node.is_leaf:
                tree_counts[node.node_id] = list(
                    map(
                        operator.add,
                        tree_counts[node.left_id],
                        tree_counts[node.right_id],
                    )
                )
    return counts


def describe_trees(trees: Mapping[int, TreeModel], labelled: DataFrame) -> DataFrame:
    """List every node with its depth, row counts and Gini impurity."""
    counts = node_counts(trees, labelled, [lit(True), col("label") == 1])
    rows = []
    for model_id, tree in trees.items():
        for node_id, depth in tree.depths.items():
            node = tree.node(node_id)
            row_counts = counts[model_id][node_id]
            rows.append(
                (model_id, *dataclasses.astuple(node), depth, node.is_leaf, *row_counts)
            )
    schema = (
        f"model_id bigint, {TREE_NODE.toDDL()}, depth int, is_leaf boolean, "
        "n_rows bigint, n_positive bigint"
    )
    nodes_df = create_dataframe(labelled.sparkSession, rows, schema)
    return nodes_df.withColumn("gini", gini(col("n_positive"), col("n_rows")))


def describe_tree(tree: TreeModel, labelled: DataFrame) -> DataFrame:
    """List the nodes of one tree; see :func:`describe_trees`."""
    return describe_trees({0: tree}, labelled).drop("model_id")


def feature_importance(nodes_df: DataFrame) -> DataFrame:
    """Compute impurity-based feature importance from the output of :func:`describe_trees`.

    ``gain`` is the impurity decrease at a field's splits, weighted by row count, and ``importance``
    is its fraction of the tree's total gain.
    """
    weighted_impurity = coalesce(col("n_rows") * col("gini"), lit(0.0))
    children_df = nodes_df.select(
        "model_id", "node_id", weighted_impurity.alias("after")
    )
    branches_df = nodes_df.filter(~col("is_leaf")).select(
        "model_id",
        "field",
        explode(array("left_id", "right_id")).alias("node_id"),
        (weighted_impurity / 2).alias("before"),
    )
    model_window = Window.partitionBy("model_id")
    return (
        branches_df.join(children_df, ["model_id", "node_id"])
        .groupBy("model_id", "field")
        .agg(expr("count(*) DIV 2 AS n_splits"), expr("sum(before - after) AS gain"))
        .withColumn("importance", try_divide("gain", F.sum("gain").over(model_window)))
    )
