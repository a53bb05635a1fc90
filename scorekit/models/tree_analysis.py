"""Decision tree pruning and per-feature contributions to predictions.

Row counts for all nodes are computed in one scan. The remaining analysis scales with tree size.
"""

from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scorekit.models.trees import TreeModel, node_counts, score_trees
from scorekit.operators.datasets import TESTING, TRAINING
from scorekit.operators.joins import broadcast_if_small
from scorekit.sources.tables import create_dataframe


class _PruningCandidate(NamedTuple):
    """A pruned subtree. Among candidates with the same leaf count, the best sorts first."""

    n_wrong_training: int
    leaf_ids: list[int]
    n_wrong_testing: int


def best_prunings(trees: Mapping[int, TreeModel], labelled: DataFrame) -> DataFrame:
    """For each leaf count, find the pruning that misclassifies the fewest training rows.

    A leaf predicts the majority class of its training rows, or 0 on a tie. Ties between prunings
    go to the one whose ascending ``leaf_ids`` sort first.
    """
    dataset_labels = product((TRAINING, TESTING), (0, 1))
    conditions = [
        (col("dataset") == name) & (col("label") == label)
        for name, label in dataset_labels
    ]
    counts = node_counts(trees, labelled, conditions)
    rows = [
        (
            model_id,
            len(best.leaf_ids),
            best.leaf_ids,
            best.n_wrong_training,
            best.n_wrong_testing,
        )
        for model_id, tree in trees.items()
        for best in _find_best_prunings(tree, counts[model_id])
    ]
    schema = (
        "model_id bigint, n_leaves int, leaf_ids array<int>, "
        "n_wrong_training bigint, n_wrong_testing bigint"
    )
    return create_dataframe(labelled.sparkSession, rows, schema)


def explain_positives(
    trees: Mapping[int, TreeModel], labelled: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return one row per tree, input row predicted as class 1, and ``field`` on its decision path.

    A node's rate is the fraction of ``labelled`` rows reaching it that have label 1; an empty node
    inherits its parent's rate. A field's ``contribution`` is the change in rate at its splits, so
    the contributions sum to ``leaf_rate - base_rate``.
    """
    counts = node_counts(trees, labelled, [lit(True), col("label") == 1])
    contributions_df = create_dataframe(
        rows.sparkSession,
        [
            (model_id, *row)
            for model_id, tree in trees.items()
            for row in _iter_feature_contributions(tree, counts[model_id])
        ],
        "model_id bigint, leaf_id int, field string, contribution double, "
        "base_rate double, leaf_rate double",
    )
    return score_trees(rows, trees).join(
        broadcast_if_small(contributions_df), ["model_id", "leaf_id"]
    )


def _find_best_prunings(
    tree: TreeModel, counts: Mapping[int, list[int]]
) -> list[_PruningCandidate]:
    """Find the best pruning per leaf count by combining the best subtree prunings bottom-up."""
    prunings_by_node: dict[int, list[_PruningCandidate]] = {}
    for node in map(tree.node, reversed(tree.depths)):
        training_counts = counts[node.node_id][:2]
        testing_counts = counts[node.node_id][2:]
        minority_class = int(training_counts[1] <= training_counts[0])
        best = {
            1: _PruningCandidate(
                training_counts[minority_class],
                [node.node_id],
                testing_counts[minority_class],
            )
        }
        for left, right in product(
            prunings_by_node.pop(node.left_id, []),
            prunings_by_node.pop(node.right_id, []),
        ):
            n_leaves = len(left.leaf_ids) + len(right.leaf_ids)
            n_errors = left.n_wrong_training + right.n_wrong_training
            if n_leaves not in best or n_errors <= best[n_leaves].n_wrong_training:
                leaf_ids = sorted(left.leaf_ids + right.leaf_ids)
                candidate = _PruningCandidate(
                    n_errors, leaf_ids, left.n_wrong_testing + right.n_wrong_testing
                )
                best[n_leaves] = min(candidate, best.get(n_leaves, candidate))
        prunings_by_node[node.node_id] = list(best.values())
    return prunings_by_node[0]


def _iter_feature_contributions(
    tree: TreeModel, counts: Mapping[int, list[int]]
) -> Iterator[tuple]:
    def get_positive_rate(node_id: int, default: float) -> float:
        n_rows, n_positive = counts[node_id]
        return n_positive / n_rows if n_rows else default

    base_rate = get_positive_rate(0, 0.0)
    stack = [(tree.node(0), base_rate, {})]
    while stack:
        node, rate, contributions = stack.pop()
        if node.is_leaf and node.leaf_class == 1:
            yield from (
                (node.node_id, *item, base_rate, rate) for item in contributions.items()
            )
        for child_id in () if node.is_leaf else (node.left_id, node.right_id):
            contribution = (
                contributions.get(node.field, 0.0)
                + get_positive_rate(child_id, rate)
                - rate
            )
            stack.append(
                (
                    tree.node(child_id),
                    get_positive_rate(child_id, rate),
                    contributions | {node.field: contribution},
                )
            )
