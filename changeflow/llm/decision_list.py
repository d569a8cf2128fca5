"""Interpretable decision lists of threshold rules, learned by sequential covering.

As in incremental reduced-error pruning (Fuernkranz and Widmer, 1994), each rule is grown on two
thirds of the examples and pruned on the remaining third. The examples it covers are then removed.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = Mapping[str, np.ndarray] | Mapping[str, Column]

_MIN_EXAMPLES = 2


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Values) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = values[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rejection rule that matches when all of its conditions hold."""

    conditions: tuple[Condition, ...]

    def holds(self, values: Values) -> np.ndarray | Column:
        """Evaluate the conjunction of all conditions on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(values) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` that returns the first matching rule as a string, or null."""
    case = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.holds(statistics), str(rule))
    return case


def learn_rules(
    values: Mapping[str, np.ndarray],
    is_bad: np.ndarray,
    weights: np.ndarray,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules that cover the bad examples. The input must be in random order.

    Stops at the first rule that covers fewer than two bad examples, or at least as much good
    weight as bad. That rule is discarded.
    """
    examples = _Examples(values, weights * is_bad, weights * ~is_bad)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grow_set, prune_set = examples.split()
        conditions = _grow_rule(grow_set, max_conditions)
        if not conditions:
            break
        rule = _prune_rule(conditions, prune_set)
        covered = examples.where(rule.holds(examples.values))
        if np.count_nonzero(covered.bad) < _MIN_EXAMPLES or covered.margin() <= 0:
            break
        rules.append(rule)
        examples = examples.where(~rule.holds(examples.values))
    return rules


@dataclass(frozen=True)
class _Examples:
    """Per-example statistics and weights. ``bad`` and ``good`` are 0 for the opposite class."""

    values: Mapping[str, np.ndarray]
    bad: np.ndarray
    good: np.ndarray

    def where(self, mask: np.ndarray) -> "_Examples":
        values = {name: column[mask] for name, column in self.values.items()}
        return _Examples(values, self.bad[mask], self.good[mask])

    def split(self) -> tuple["_Examples", "_Examples"]:
        rank_in_class = np.where(
            self.bad > 0, np.cumsum(self.bad > 0), np.cumsum(self.good > 0)
        )
        return self.where(rank_in_class % 3 > 0), self.where(rank_in_class % 3 == 0)

    def margin(self) -> float:
        return float(self.bad.sum() - self.good.sum())


def _grow_rule(examples: _Examples, max_conditions: int) -> list[Condition]:
    conditions: list[Condition] = []
    while (
        examples.bad.any() and examples.good.any() and len(conditions) < max_conditions
    ):
        splits = (
            _find_best_split(examples, *args)
            for args in product(examples.values, (True, False))
        )
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        examples = examples.where(condition.holds(examples.values))
    return conditions


def _find_best_split(
    examples: _Examples, name: str, above: bool
) -> tuple[float, Condition | None]:
    """Return the highest FOIL information gain for a statistic and the condition achieving it."""
    order = np.argsort(examples.values[name])[:: -1 if above else 1]
    values = examples.values[name][order]
    cum_bad = np.cumsum(examples.bad[order])
    cum_good = np.cumsum(examples.good[order])
    split_points = np.flatnonzero((values[:-1] != values[1:]) & (cum_bad[:-1] > 0))
    if not len(split_points):
        return 0.0, None
    precision = cum_bad / (cum_bad + cum_good)
    gains = cum_bad[split_points] * np.log(precision[split_points] / precision[-1])
    best = split_points[np.argmax(gains)]
    return float(gains.max()), Condition(
        name, above, float(values[best] + values[best + 1]) / 2
    )


def _prune_rule(conditions: Sequence[Condition], examples: _Examples) -> Rule:
    """Drop trailing conditions that do not improve the margin on the held-out pruning set."""
    rules = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(
        rules, key=lambda rule: examples.where(rule.holds(examples.values)).margin()
    )
