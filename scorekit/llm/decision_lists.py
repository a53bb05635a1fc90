"""Decision lists learned by sequential covering, based on Cohen's IREP* (1995).

Each rule is grown on two thirds of the examples that no earlier rule covers, by adding the
threshold with the best FOIL gain until it covers no good example. Its trailing conditions are then
pruned on the held-out third. Learning stops when a rule's held-out error rate reaches 50%.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from scorekit.functions.literals import sql_name

Statistics = Mapping[str, np.ndarray]

_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray:
        return (statistics[self.statistic] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{sql_name(self.statistic)} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a row, with coverage and false positive counts."""

    conditions: tuple[Condition, ...]
    n_covered: int
    n_wrong: int

    def sql(self) -> str:
        return " AND ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A row is rejected by the first matching rule, or accepted if none matches."""

    rules: tuple[Rule, ...]

    def sql(self) -> str:
        """Return Spark SQL for the 1-based index of the first matching rule, or null if none."""
        cases = [
            f"  WHEN {rule.sql()} THEN {number}"
            for number, rule in enumerate(self.rules, 1)
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "CAST(NULL AS INT)"

    def first_rule(self) -> Column:
        return expr(self.sql())


def learn_decision_list(
    statistics: Statistics, is_bad: np.ndarray, min_covered: int = 3
) -> DecisionList:
    """Learn rules that each cover at least ``min_covered`` bad examples.

    The examples should be shuffled. No rules are learned unless both classes are present.
    """
    rules = []
    while rule := _learn_next_rule(statistics, is_bad, min_covered):
        rules.append(rule)
        uncovered = ~_coverage_mask(rule.conditions, statistics)
        statistics = _rows(statistics, uncovered)
        is_bad = is_bad[uncovered]
    return DecisionList(tuple(rules))


def _learn_next_rule(
    statistics: Statistics, is_bad: np.ndarray, min_covered: int
) -> Rule | None:
    held_out = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % _FOLDS == 0
    unpruned = _grow_rule(_rows(statistics, ~held_out), is_bad[~held_out])
    conditions = _prune_rule(unpruned, _rows(statistics, held_out), is_bad[held_out])
    if not conditions:
        return None
    covered_labels = is_bad[_coverage_mask(conditions, statistics)]
    if covered_labels.sum() < min_covered or covered_labels.mean() <= 0.5:
        return None
    return Rule(conditions, len(covered_labels), int((~covered_labels).sum()))


def _grow_rule(statistics: Statistics, is_bad: np.ndarray) -> tuple[Condition, ...]:
    conditions = []
    while is_bad.any() and not is_bad.all():
        splits = [
            _find_best_split(name, values, is_bad)
            for name, values in statistics.items()
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(statistics)
        statistics, is_bad = _rows(statistics, covered), is_bad[covered]
    return tuple(conditions)


def _find_best_split(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, normalised margin and condition of a statistic's best split."""
    unique_values, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    n_below = np.cumsum(counts)[:-1]
    n_bad_below = np.cumsum(np.bincount(inverse, is_bad))[:-1]
    n_covered = np.stack([n_below, len(values) - n_below])
    n_bad = np.stack([n_bad_below, is_bad.sum() - n_bad_below])
    gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
    above, split_index = np.unravel_index(np.argmax(gains), gains.shape)
    low, high = unique_values[split_index : split_index + 2].tolist()
    condition = Condition(name, bool(above), _rounded_midpoint(low, high))
    return gains[above, split_index], (high - low) / values.std(), condition


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of ``low`` and ``high`` with few significant digits."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if abs(x - midpoint) <= (high - low) / 4 and x < high), low
    )


def _prune_rule(
    conditions: tuple[Condition, ...], statistics: Statistics, is_bad: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix with the best held-out score, or ``()`` if none scores above 0."""
    best_prefix, best_score = (), 0.0
    for length in range(1, len(conditions) + 1):
        covered_labels = is_bad[_coverage_mask(conditions[:length], statistics)]
        score = (2 * covered_labels.sum() - len(covered_labels)) / (
            len(covered_labels) + 2
        )
        if score > best_score:
            best_prefix = conditions[:length]
            best_score = score
    return best_prefix


def _coverage_mask(
    conditions: tuple[Condition, ...], statistics: Statistics
) -> np.ndarray:
    return reduce(and_, (condition.holds(statistics) for condition in conditions))


def _rows(statistics: Statistics, mask: np.ndarray) -> Statistics:
    return {name: values[mask] for name, values in statistics.items()}
