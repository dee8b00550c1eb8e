"""Decision lists: ordered, human-readable rules, learned by sequential covering and evaluated as one CASE expression.

Training uses incremental reduced-error pruning (Fürnkranz and Widmer, 1994). Each rule is grown on two thirds of the
remaining examples, one threshold at a time, and pruned on the other third. The examples it covers are then removed.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_OPERATORS = {">": operator.gt, "<=": operator.le}


class Condition(NamedTuple):
    """A threshold test on one feature."""

    feature: str
    relation: str
    threshold: float


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(
            f"{feature} {relation} {threshold}"
            for feature, relation, threshold in self.conditions
        )

    def holds(self, features: Mapping[str, Any]) -> Any:
        """Evaluate the rule on Spark columns or on NumPy arrays."""
        predicates = (
            _OPERATORS[relation](features[name], threshold)
            for name, relation, threshold in self.conditions
        )
        return reduce(operator.and_, predicates)


class DecisionList(NamedTuple):
    """Rejection rules, evaluated in order. Rows that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Parse a decision list from the output of ``to_json``, which may have been edited by hand."""
        return cls(
            tuple(
                Rule(tuple(Condition(**fields) for fields in rule))
                for rule in json.loads(text)
            )
        )

    def to_json(self) -> str:
        """Serialize the rules to JSON."""
        return json.dumps(
            [
                [condition._asdict() for condition in rule.conditions]
                for rule in self.rules
            ],
            indent=2,
        )

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


@dataclass(frozen=True)
class CoveringConfig:
    """A rule must cover ``min_catches`` bad examples at ``min_precision``, and reach that precision on the holdout set.

    Training stops after ``attempts`` consecutive random splits fail to produce such a rule.
    """

    min_precision: float = 0.8
    min_catches: int = 2
    attempts: int = 3
    seed: int = 0


def learn_decision_list(
    features: Mapping[str, Sequence[float]],
    is_bad: Sequence[bool],
    config: CoveringConfig = CoveringConfig(),
) -> DecisionList:
    """Learn rules that reject the bad examples. The list is empty unless both classes are present."""
    examples = _Examples(
        {name: np.array(values, float) for name, values in features.items()},
        np.array(is_bad, bool),
    )
    rng = np.random.default_rng(config.seed)
    rules = []
    failures = 0
    while (
        failures < config.attempts
        and examples.is_bad.any()
        and not examples.is_bad.all()
    ):
        is_holdout = np.zeros(len(examples.is_bad), bool)
        for class_mask in (examples.is_bad, ~examples.is_bad):
            is_holdout[rng.permutation(np.flatnonzero(class_mask))[1::3]] = True
        rule = _prune_rule(
            _grow_rule(examples.where(~is_holdout)), examples.where(is_holdout)
        )
        checks = ((examples, config.min_catches), (examples.where(is_holdout), 1))
        if rule and all(
            subset.bear_out(rule, min_true_positives, config.min_precision)
            for subset, min_true_positives in checks
        ):
            rules.append(rule)
            examples = examples.where(~rule.holds(examples.features))
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


class _Examples(NamedTuple):
    features: dict[str, np.ndarray]
    is_bad: np.ndarray

    def where(self, mask: np.ndarray) -> _Examples:
        return _Examples(
            {name: values[mask] for name, values in self.features.items()},
            self.is_bad[mask],
        )

    def caught_by(self, rule: Rule) -> np.ndarray:
        return self.is_bad[rule.holds(self.features)]

    def bear_out(
        self, rule: Rule, min_true_positives: int, min_precision: float
    ) -> bool:
        covered_labels = self.caught_by(rule)
        return (
            covered_labels.sum() >= min_true_positives
            and covered_labels.mean() >= min_precision
        )


def _grow_rule(examples: _Examples) -> list[Condition]:
    conditions: list[Condition] = []
    while not examples.is_bad.all():
        splits = [
            split
            for name in examples.features
            for split in _best_splits(name, examples)
        ]
        if not splits:
            break
        conditions.append(max(splits)[-1])
        examples = examples.where(Rule((conditions[-1],)).holds(examples.features))
    return conditions


def _best_splits(
    feature: str, examples: _Examples
) -> list[tuple[float, float, Condition]]:
    """Find the threshold with the highest FOIL gain for each operator, with its margin as a tie-breaker."""
    values, value_indices = np.unique(examples.features[feature], return_inverse=True)
    cum_bad, cum_total = (
        np.bincount(value_indices, weights).cumsum()
        for weights in (examples.is_bad, None)
    )
    coverage = {
        "<=": (cum_bad[:-1], cum_total[:-1]),
        ">": (cum_bad[-1] - cum_bad[:-1], cum_total[-1] - cum_total[:-1]),
    }
    splits = []
    for relation, (true_positives, num_covered) in coverage.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) * cum_total[-1] / (num_covered * cum_bad[-1])
        )
        if gains.max(initial=0) > 1e-9:
            lower, upper = values[gains.argmax() :][:2]
            margin = (upper - lower) / values.std()
            splits.append(
                (
                    gains.max(),
                    margin,
                    Condition(feature, relation, _pick_round_threshold(lower, upper)),
                )
            )
    return splits


def _pick_round_threshold(lower: float, upper: float) -> float:
    """Pick a threshold with few significant digits in the middle half of the interval, falling back to ``lower``."""
    midpoint = (lower + upper) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            value
            for value in candidates
            if 4 * abs(value - midpoint) < upper - lower and value < upper
        ),
        float(lower),
    )


def _prune_rule(conditions: Sequence[Condition], holdout: _Examples) -> Rule | None:
    """Return the shortest prefix of ``conditions`` with the fewest errors on the holdout set."""
    prefixes = (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions)))
    return max(
        prefixes,
        key=lambda rule: np.where(holdout.caught_by(rule), 1, -1).sum(),
        default=None,
    )
