"""Declarative matching rules.

A rule is a list of conditions combined with AND; a condition is a list of comparisons combined with OR.
In configuration, a comparison is either a column name (exact match) or
``{"column": name, "similarity": threshold}`` (trigram similarity at or above the threshold). Nulls never match.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions.columns import all_of, any_of
from kinfold.functions.similarity import similarity


class RuleError(ValueError):
    """Raised when a rule is malformed or incompatible with the input schema."""


@dataclass(frozen=True)
class Comparison:
    column: str
    similarity: float | None = None

    def __post_init__(self) -> None:
        if self.similarity is not None and not 0 < self.similarity <= 1:
            raise RuleError(
                f"similarity of {self.column} must be above 0 and at most 1"
            )

    def holds(self, left: Column, right: Column) -> Column:
        if self.similarity is None:
            return left[self.column] == right[self.column]
        return similarity(left[self.column], right[self.column]) >= self.similarity


@dataclass(frozen=True)
class Alternative:
    """One conjunction that satisfies a rule: exact matches on `equal` and fuzzy matches on `similar`.

    `passed_over` holds the comparisons listed before the selected ones. If any of them is also true, the pair
    satisfies an earlier alternative as well.
    """

    rule_number: int
    label: str
    equal: tuple[str, ...]
    similar: tuple[Comparison, ...]
    passed_over: tuple[Comparison, ...]


@dataclass(frozen=True)
class MatchRule:
    number: int
    conditions: tuple[tuple[Comparison, ...], ...]

    def __post_init__(self) -> None:
        if not self.conditions or not all(self.conditions):
            raise RuleError(f"rule {self.number} needs a comparison in every condition")

    def holds(self, left: Column, right: Column) -> Column:
        """Return a non-null boolean column indicating whether two record structs satisfy the rule."""
        is_match = all_of(
            any_of(comp.holds(left, right) for comp in condition)
            for condition in self.conditions
        )
        return F.coalesce(is_match, F.lit(False))

    def joins_copies(self) -> Column:
        """Return whether a row has the values required to match its exact duplicates under this rule."""
        record = F.struct(*compared_columns([self]))
        return self.holds(record, record)


def rules_from_config(
    config: Mapping[Any, Sequence[Sequence[Any]]],
) -> tuple[MatchRule, ...]:
    """Build rules from a mapping of rule number to conditions, such as one read from JSON."""

    def parse_comparison(entry: str | Mapping[str, Any]) -> Comparison:
        return Comparison(entry) if isinstance(entry, str) else Comparison(**entry)

    return tuple(
        MatchRule(
            int(number),
            tuple(tuple(map(parse_comparison, condition)) for condition in conditions),
        )
        for number, conditions in config.items()
    )


def expand_alternatives(rules: Iterable[MatchRule]) -> list[Alternative]:
    """Expand the rules into disjunctive normal form so that each alternative can run as an equi-join."""
    return [
        Alternative(
            rule.number,
            f"{rule.number}.{index}",
            tuple(comp.column for comp in chosen if comp.similarity is None),
            tuple(
                dict.fromkeys(comp for comp in chosen if comp.similarity is not None)
            ),
            tuple(
                comp
                for cond, choice in zip(rule.conditions, chosen)
                for comp in cond[: cond.index(choice)]
            ),
        )
        for rule in rules
        for index, chosen in enumerate(product(*map(dict.fromkeys, rule.conditions)))
    ]


def compared_columns(rules: Iterable[MatchRule]) -> list[str]:
    """Return the distinct columns referenced by the rules."""
    names = (
        comp.column
        for rule in rules
        for condition in rule.conditions
        for comp in condition
    )
    return list(dict.fromkeys(names))


def validate_rules(rules: Iterable[MatchRule], columns: Sequence[str]) -> None:
    """Raise RuleError if a rule references a column that is not in `columns`."""
    for rule in rules:
        unknown = [name for name in compared_columns([rule]) if name not in columns]
        if unknown:
            raise RuleError(
                f"rule {rule.number} names unknown columns: {', '.join(unknown)}"
            )


def build_similarity_rule(
    columns: Sequence[str], threshold: float, number: int = 0
) -> MatchRule:
    """Build a rule that requires a similarity of at least `threshold` on every column."""
    return MatchRule(number, tuple((Comparison(name, threshold),) for name in columns))


def rule_set(rules: Iterable[MatchRule], predicate: Column | bool = True) -> Column:
    """Aggregate the `rule_number` values of rows satisfying `predicate` into a string like '2,3,4'; null if none."""
    numbers = sorted(rule.number for rule in rules)
    parts = (
        F.when(
            F.bool_or((F.col("rule_number") == number) & F.lit(predicate)), str(number)
        )
        for number in numbers
    )
    return F.nullif(F.concat_ws(",", *parts), F.lit(""))
