"""Validates a decision tree's node table by applying its splits to the training rows."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Row


def _weighted_gini_impurity(labels: pd.Series) -> float:
    return 2 * labels.sum() * (1 - labels.mean())


def validate_tree_and_get_accuracy(
    nodes: Sequence[Row], rows: pd.DataFrame, max_depth: int
) -> float:
    """Validate each node against the rows routed to it and return the training accuracy."""
    unvisited = {node.node_id: node for node in nodes}

    def validate_and_count_correct(
        node_id: int, node_rows: pd.DataFrame, depth: int
    ) -> int:
        node = unvisited.pop(node_id)
        assert node[-3:] == (
            len(node_rows),
            node_rows.label.sum(),
            node_rows.label.mean() > 0.5,
        )
        assert node.depth == depth <= max_depth
        if node.left_id is None:
            assert (
                node.field is node.threshold is node.categories is node.right_id is None
            )
            return (node_rows.label == node.prediction).sum()
        if node.categories is None:
            left_mask = node_rows[node.field] <= node.threshold
        else:
            assert node.threshold is None and node.categories == sorted(node.categories)
            left_mask = node_rows[node.field].astype(str).isin(node.categories)
        left = node_rows[left_mask]
        right = node_rows[~left_mask]
        assert _weighted_gini_impurity(left.label) + _weighted_gini_impurity(
            right.label
        ) < _weighted_gini_impurity(node_rows.label)
        return validate_and_count_correct(
            node.left_id, left, depth + 1
        ) + validate_and_count_correct(node.right_id, right, depth + 1)

    accuracy = validate_and_count_correct(0, rows, 0) / len(rows)
    assert not unvisited
    return accuracy
