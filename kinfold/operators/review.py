"""Manual review: build review sheets for data stewards and apply their rejections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.model import MATCH_COLUMNS, PAIR_COLUMNS
from kinfold.operators.matching import confirm_matches
from kinfold.operators.numbering import running_total
from kinfold.rules import MatchRule, rule_set

DECISION_COLUMNS = ("reference_id", "matched_id", "rule_number")

NOT_FOUND = "not_found"

# Possible outcomes of resolving a decision to a match, in order of precedence.
OUTCOMES = ("forward", "reversed", NOT_FOUND)


def locate_decisions(decisions: DataFrame, matches: DataFrame) -> DataFrame:
    """Resolve each distinct decision to a match, trying its ids as entered and then swapped.

    Adds times_entered, last_decided_at, outcome, and the match's two ids, which are null if no match is found.
    """
    distinct_decisions = decisions.groupBy(*DECISION_COLUMNS).agg(
        F.count("*").alias("times_entered"),
        F.max("decided_at").alias("last_decided_at"),
    )
    ids = F.col("reference_id"), F.col("matched_id")
    orderings = (
        {"outcome": outcome, **dict(zip(PAIR_COLUMNS, pair))}
        for outcome, pair in zip(OUTCOMES, [ids, ids[::-1]])
    )
    ranked_match = F.when(
        F.col("exists"),
        F.struct(
            F.array_position(F.lit(list(OUTCOMES)), F.col("outcome")),
            "outcome",
            *PAIR_COLUMNS,
        ),
    )
    return (
        distinct_decisions.select("*", inline_rows(orderings))
        .join(
            matches.select(*MATCH_COLUMNS, F.lit(True).alias("exists")),
            list(MATCH_COLUMNS),
            "left",
        )
        .groupBy(*distinct_decisions.columns)
        .agg(F.min(ranked_match).alias("best"))
        .select(
            *distinct_decisions.columns,
            *(f"best.{name}" for name in ("outcome", *PAIR_COLUMNS)),
        )
        .fillna({"outcome": NOT_FOUND})
    )


def rejections(decisions: DataFrame) -> DataFrame:
    """Convert decisions to distinct rejected matches, for use against matches that have the smaller id first."""
    id_columns = ("reference_id", "matched_id")
    return (
        decisions.dropna(subset=list(DECISION_COLUMNS))
        .select(
            F.least(*id_columns).alias("matched_id_1"),
            F.greatest(*id_columns).alias("matched_id_2"),
            "rule_number",
        )
        .distinct()
    )


def standing(matches: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the matches that have not been rejected."""
    return matches.join(rejected, list(MATCH_COLUMNS), "left_anti")


def mark_rejected(matches: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add an `is_rejected` flag to the matches. `rejected` must not contain duplicate matches."""
    flags = rejected.select(*MATCH_COLUMNS, F.lit(True).alias("is_rejected"))
    return matches.join(flags, list(MATCH_COLUMNS), "left").select(
        *matches.columns, F.col("is_rejected").isNotNull().alias("is_rejected")
    )


def mark_decided(matches: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add an `is_rejected` flag, true when a decision has the match's rule and its two ids in either order."""
    rejected = rejections(decisions).filter(
        F.col("matched_id_1") != F.col("matched_id_2")
    )
    orderings = inline_rows(
        [
            dict(zip(PAIR_COLUMNS, map(F.col, ids)))
            for ids in (PAIR_COLUMNS, reversed(PAIR_COLUMNS))
        ]
    )
    return mark_rejected(matches, rejected.select(orderings, "rule_number"))


def disputed_pairs(
    records: DataFrame, rules: Sequence[MatchRule], rejected: DataFrame
) -> DataFrame:
    """Return each pair that has a rejected match, with its rule_set split into rejected_rules and active_rules."""
    rule_numbers = F.explode(F.lit([rule.number for rule in rules])).alias(
        "rule_number"
    )
    candidates = (
        rejected.select(*PAIR_COLUMNS).distinct().select(*PAIR_COLUMNS, rule_numbers)
    )
    is_rejected = F.col("is_rejected")
    return (
        mark_rejected(confirm_matches(candidates, records, rules), rejected)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            rule_set(rules).alias("rule_set"),
            rule_set(rules, is_rejected).alias("rejected_rules"),
            rule_set(rules, ~is_rejected).alias("active_rules"),
        )
        .dropna(subset=["rejected_rules"])
    )


def explode_pair_ids(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each pair into two rows, one for each side's `id`."""
    return pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("id"), *extra_columns)


def build_review_sheet(
    matches: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """List the values of each reference record followed by its matches, ordered by id descending and then by rule."""
    reference_row = {
        "matched_id": F.lit(None).cast("long"),
        "matched_with_rule": F.lit(None).cast("int"),
    }
    match_row = {
        "matched_id": F.col("matched_id_2"),
        "matched_with_rule": F.col("rule_number"),
    }
    lines = matches.select(
        F.col("matched_id_1").alias("reference_id"),
        inline_rows([reference_row, match_row]),
    ).distinct()
    sort_order = [F.desc_nulls_first("matched_id"), "matched_with_rule"]
    return (
        running_total(lines, ["reference_id"], sort_order, "line_number")
        .join(
            records.select("id", *columns),
            F.col("id") == F.coalesce("matched_id", "reference_id"),
            "left",
        )
        .select(
            "reference_id",
            F.col("line_number").cast("int"),
            "matched_id",
            "matched_with_rule",
            *columns,
        )
    )
