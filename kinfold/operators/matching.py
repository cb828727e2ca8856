"""Find record pairs that satisfy match rules, using only equi-joins.

Each rule alternative assigns a record to a block keyed by its values (see `blocks`). For fuzzy columns, a record
is also added to the blocks of similar spellings: on the left side for the first fuzzy column and on the right
side for the rest. A left and a right record then share a block if and only if they match, however common their
names are, and similarity is computed per distinct spelling rather than per record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import any_of, inline_rows
from kinfold.functions.text import composite_key, words
from kinfold.model import MATCH_COLUMNS, PAIR_COLUMNS
from kinfold.operators.blocks import generate_block_pairs, with_side_flags
from kinfold.operators.lookup import MeasuredTable
from kinfold.operators.spellings import find_similar_spellings
from kinfold.rules import (
    Alternative,
    Comparison,
    MatchRule,
    expand_alternatives,
    validate_rules,
    compared_columns,
)
from kinfold.sources.scratch import checkpoint

_MEMBER_COLUMNS = ("id", "rule_number", "block", "is_left", "is_right")
_PRIOR_COMPARISONS_COLUMN = "passed_over"


def _scope_key(alternative: Alternative, comparison: Comparison) -> Column:
    """Build a key that limits spelling comparisons to records that agree on the exact-match columns."""
    return composite_key(
        f"{alternative.label}.{alternative.similar.index(comparison)}",
        *map(F.col, alternative.equal),
    )


def _spelling_column(comparison: Comparison) -> Column:
    return F.col(f"_words_of_{comparison.column}")


def _with_spellings(
    records: DataFrame, alternatives: Sequence[Alternative]
) -> DataFrame:
    fuzzy_columns = dict.fromkeys(
        comparison.column
        for alternative in alternatives
        for comparison in alternative.similar
    )
    return records.select(
        "*", *(words(F.col(name)).alias(f"_words_of_{name}") for name in fuzzy_columns)
    )


def find_spellings(
    records: DataFrame, rules: Sequence[MatchRule]
) -> MeasuredTable | None:
    """Find spellings similar enough for the rules in records flagged by `with_side_flags`; None for exact rules."""
    alternatives = expand_alternatives(rules)
    spelling_rows = [
        {
            "scope": _scope_key(alternative, comparison),
            "threshold": float(comparison.similarity),
            "spelling": _spelling_column(comparison),
        }
        for alternative in alternatives
        for comparison in alternative.similar
    ]
    if not spelling_rows:
        return None
    scoped_spellings = _with_spellings(records, alternatives).select(
        inline_rows(spelling_rows), "is_left", "is_right"
    )
    return MeasuredTable(
        find_similar_spellings(
            scoped_spellings.dropna(),
            many_scopes=any(
                alternative.equal and alternative.similar
                for alternative in alternatives
            ),
        )
    )


def _build_membership_columns(
    alternative: Alternative, spellings: Iterable[Column], extra_columns: Sequence[str]
) -> dict[str, Column]:
    """Build the block membership columns that depend on the rule alternative."""
    membership_columns = {
        "rule_number": F.lit(alternative.rule_number),
        "block": composite_key(
            alternative.label, *map(F.col, alternative.equal), *spellings
        ),
    }
    if _PRIOR_COMPARISONS_COLUMN in extra_columns:
        prior_values = (
            F.col(comparison.column).cast("string")
            for comparison in alternative.passed_over
            if comparison.similarity is None
        )
        membership_columns[_PRIOR_COMPARISONS_COLUMN] = F.array(*prior_values).cast(
            "array<string>"
        )
    return membership_columns


def _build_fuzzy_memberships(
    records: DataFrame,
    alternative: Alternative,
    side: str,
    spellings: MeasuredTable,
    extra_columns: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield memberships that add one side's records to the blocks of similar spellings."""
    indices = range(len(alternative.similar))
    spelling_columns = [f"_slot_{index}" for index in indices]
    expanded = records.filter(F.col(side)).withColumns(
        {
            "score": F.lit(1.0),
            **{
                name: _spelling_column(comparison)
                for name, comparison in zip(spelling_columns, alternative.similar)
            },
        }
    )
    for index in indices[:1] if side == "is_left" else indices[1:]:
        join_condition = (
            F.col("scope") == _scope_key(alternative, alternative.similar[index])
        ) & (F.col("spelling") == F.col(spelling_columns[index]))
        variants = (
            expanded.join(spellings.join_side, join_condition)
            .withColumns(
                {
                    spelling_columns[index]: F.col("near_spelling"),
                    "score": F.least("score", "similarity"),
                }
            )
            .select(*expanded.columns)
        )
        memberships = variants.withColumns(
            _build_membership_columns(
                alternative, map(F.col, spelling_columns), extra_columns
            )
        )
        yield with_side_flags(
            memberships, left=side == "is_left", right=side == "is_right"
        ).select(*_MEMBER_COLUMNS, *extra_columns)
        expanded = expanded.unionByName(variants)


def block_members(
    records: DataFrame,
    rules: Sequence[MatchRule],
    extra_columns: Sequence[str] = (),
    spellings: MeasuredTable | None = None,
) -> DataFrame:
    """Build the rules' block membership table: id, rule_number, block, is_left, is_right and `extra_columns`.

    Records are on both sides unless flagged by `with_side_flags`. `extra_columns` may include record columns and
    `score`, the lowest similarity among a member's substituted spellings. Pass `spellings` to skip `find_spellings`.
    """
    validate_rules(rules, records.columns)
    alternatives = expand_alternatives(rules)
    if "is_left" not in records.columns:
        records = with_side_flags(records)
    required_columns = {
        "id",
        "is_left",
        "is_right",
        *compared_columns(rules),
        *extra_columns,
    }
    records = records.select(
        *(name for name in records.columns if name in required_columns),
        F.lit(1.0).alias("score"),
    )
    spellings = spellings or find_spellings(records, rules)
    records = _with_spellings(records, alternatives)

    exact_blocks = inline_rows(
        _build_membership_columns(
            alternative, map(_spelling_column, alternative.similar), extra_columns
        )
        for alternative in alternatives
    )
    members = (
        records.select("*", exact_blocks)
        .select(*_MEMBER_COLUMNS, *extra_columns)
        .dropna(subset=["block"])
    )
    if spellings and spellings.count:
        for alternative, side in product(
            [alternative for alternative in alternatives if alternative.similar],
            ["is_left", "is_right"],
        ):
            for fuzzy_members in _build_fuzzy_memberships(
                records, alternative, side, spellings, extra_columns
            ):
                members = members.unionByName(fuzzy_members)
    return checkpoint(members)


def to_match_pairs(pairs: DataFrame) -> DataFrame:
    """Rename block pair columns to the match schema. A pair appears once per shared block."""
    column_mapping = dict(zip(("id_1", "id_2", "rule_number_1"), MATCH_COLUMNS))
    extra_columns = (
        name for name in pairs.columns if name not in (*column_mapping, "rule_number_2")
    )
    return pairs.select(
        *(F.col(old).alias(new) for old, new in column_mapping.items()), *extra_columns
    )


def is_in_id_order() -> Column:
    return F.col("matched_id_1") < F.col("matched_id_2")


def order_pair_ids(left_column: str, right_column: str) -> list[Column]:
    """Return the smaller of two id columns as matched_id_1 and the larger as matched_id_2."""
    return [
        F.least(left_column, right_column).alias("matched_id_1"),
        F.greatest(left_column, right_column).alias("matched_id_2"),
    ]


def _find_distinct_matches(
    records: DataFrame, rules: Sequence[MatchRule], extra_columns: Sequence[str]
) -> DataFrame:
    """Find matches, keeping each pair only for a rule's first matching alternative to avoid a deduplication shuffle.

    Falls back to `distinct()` only if a rule has an alternative that follows a fuzzy comparison.
    """
    prior_comparisons = [
        alternative.passed_over for alternative in expand_alternatives(rules)
    ]
    pairs = to_match_pairs(
        generate_block_pairs(
            block_members(records, rules, [*extra_columns, _PRIOR_COMPARISONS_COLUMN])
        )
    )
    left = f"{_PRIOR_COMPARISONS_COLUMN}_1"
    right = f"{_PRIOR_COMPARISONS_COLUMN}_2"
    for index in range(max(map(len, prior_comparisons))):
        pairs = pairs.filter(
            F.coalesce(F.get(left, index) != F.get(right, index), F.lit(True))
        )
    pairs = pairs.drop(left, right)
    return (
        pairs.distinct()
        if any(
            comparison.similarity
            for comparisons in prior_comparisons
            for comparison in comparisons
        )
        else pairs
    )


def find_matches(
    records: DataFrame, rules: Sequence[MatchRule], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record pair and rule it satisfies, with the smaller id first.

    `extra_columns` are included for both records, suffixed with _1 and _2.
    """
    return _find_distinct_matches(records, rules, extra_columns).filter(
        is_in_id_order()
    )


def union_with_side_flags(
    left: DataFrame, right: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Union two tables with side flags so that records are only compared across tables."""
    validate_rules(rules, [name for name in left.columns if name in right.columns])
    return with_side_flags(left, right=False).unionByName(
        with_side_flags(right, left=False), allowMissingColumns=True
    )


def find_matches_between(
    left: DataFrame,
    right: DataFrame,
    rules: Sequence[MatchRule],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per left record (matched_id_1), right record (matched_id_2) and rule they satisfy."""
    return _find_distinct_matches(
        union_with_side_flags(left, right, rules), rules, extra_columns
    )


def with_records(
    pairs: DataFrame, records: DataFrame, id_columns: Sequence[str] = PAIR_COLUMNS
) -> DataFrame:
    """Add both records of each pair as the structs record_1 and record_2. Pairs with an unknown id are dropped."""
    for side, id_column in enumerate(id_columns, start=1):
        record_structs = records.select(
            F.col("id").alias(id_column),
            F.struct(*records.columns).alias(f"record_{side}"),
        )
        pairs = pairs.join(record_structs, id_column)
    return pairs


def mark_new(
    pairs: DataFrame, records: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Add an `is_new` flag for pairs that satisfy none of the rules."""
    matches_any_rule = any_of(
        rule.holds(F.col("record_1"), F.col("record_2")) for rule in rules
    )
    compared_records = records.select("id", *compared_columns(rules))
    return with_records(pairs, compared_records).select(
        *pairs.columns, (~matches_any_rule).alias("is_new")
    )


def confirm_matches(
    candidates: DataFrame, records: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Validate each candidate (matched_id_1, matched_id_2, rule_number), keeping those `find_matches` would return."""
    left, right = F.col("record_1"), F.col("record_2")
    satisfies_rule = any_of(
        (F.col("rule_number") == rule.number) & rule.holds(left, right)
        for rule in rules
    )
    compared_records = records.select("id", *compared_columns(rules))
    return (
        with_records(candidates.filter(is_in_id_order()), compared_records)
        .filter(satisfies_rule)
        .select(*MATCH_COLUMNS)
    )
