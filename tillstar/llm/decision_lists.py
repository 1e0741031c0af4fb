"""Decision lists: ordered threshold rules learned by sequential covering.

Each rule is grown on two thirds of the examples using FOIL information gain and pruned on the other
third. The examples it covers are removed, and the next rule is learned from the rest. See
Cohen, "Fast effective rule induction" (1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each feature name to an array with one value per example.
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A rejection rule that matches when all of its conditions are true."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features: Mapping):
        return reduce(
            operator.and_, [condition.holds(features) for condition in self.conditions]
        )


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression returning the first matching rule as text, or null if none match."""
    case_expr = F.when(F.lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(examples: Examples, is_bad: np.ndarray, min_cover: int) -> list[Rule]:
    """Learn rules that reject the bad examples. Examples must be in random order.

    Stops at the first rule whose coverage margin (bad minus good examples) is below `min_cover`, or
    that rejects more good examples than bad ones in the pruning set.
    """
    rules = []
    pruning_mask = np.arange(len(is_bad)) % 3 == 2
    uncovered = np.ones(len(is_bad), bool)
    while conditions := _grow_rule(examples, is_bad, uncovered & ~pruning_mask):
        rule = _prune_rule(conditions, examples, is_bad, uncovered & pruning_mask)
        covered = uncovered & rule.holds(examples)
        if (
            _coverage_margin(is_bad, covered) < min_cover
            or _coverage_margin(is_bad, covered & pruning_mask) < 0
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _coverage_margin(is_bad: np.ndarray, covered: np.ndarray) -> int:
    """Return the number of covered bad examples minus the number of covered good examples."""
    return 2 * np.count_nonzero(is_bad & covered) - np.count_nonzero(covered)


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Add the highest-gain condition until no good examples are covered or no gain is positive."""
    conditions = []
    while is_bad[covered].any() and not is_bad[covered].all():
        candidates = [
            _find_best_split(feature_name, above, values[covered], is_bad[covered])
            for feature_name, values in examples.items()
            for above in (True, False)
        ]
        gain, condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_split(
    feature_name: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the best gain and its condition, trying the midpoints between adjacent values."""
    sort_order = np.argsort(-values if above else values, kind="stable")
    values = values[sort_order]
    cumulative_bad = np.cumsum(is_bad[sort_order])
    split_indices = np.flatnonzero(
        (values[:-1] != values[1:]) & (cumulative_bad[:-1] > 0)
    )
    if not len(split_indices):
        return 0.0, None
    gains = cumulative_bad[split_indices] * np.log2(
        cumulative_bad[split_indices] / (split_indices + 1) / is_bad.mean()
    )
    best_index = split_indices[gains.argmax()]
    return gains.max(), Condition(
        feature_name, above, float(values[best_index : best_index + 2].mean())
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_bad: np.ndarray,
    pruning_mask: np.ndarray,
) -> Rule:
    """Drop trailing conditions if that improves the coverage margin on the pruning set."""
    rules_longest_first = [
        Rule(tuple(conditions[:length])) for length in range(len(conditions), 0, -1)
    ]
    return max(
        rules_longest_first,
        key=lambda rule: _coverage_margin(is_bad, pruning_mask & rule.holds(examples)),
    )
