"""Find match candidates for new records in a large table of existing records.

Each record gets a few index keys, such that two records that satisfy a rule always share one. Existing records are
scanned for the new records' keys, and only the hits go on to matching. If there are too many new keys to broadcast,
the existing keys are Bloom-filtered first and shuffled with only their record id. Keys depend only on the record
itself, so they can be stored with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.similarity import trigrams
from kinfold.functions.text import composite_key, words
from kinfold.limits import BROADCAST_BYTES
from kinfold.operators.lookup import MeasuredTable, filter_by_keys
from kinfold.rules import (
    Alternative,
    Comparison,
    MatchRule,
    expand_alternatives,
    validate_rules,
    compared_columns,
)

INDEX_KEYS_COLUMN = "index_keys"

# Ensures rounding errors lengthen a prefix rather than shorten it.
_EPSILON = 1e-9

# Approximate size in bytes of one record's keys, and the cost of shuffling them, measured in records compared.
_KEY_BYTES, _COST_OF_KEYS = 640, 4


def build_match_index(
    records: DataFrame,
    rules: Sequence[MatchRule],
    *extra_columns: str,
    few_keys: bool = False,
) -> DataFrame:
    """Return id, the compared columns, `extra_columns` and `INDEX_KEYS_COLUMN` for each record.

    With `few_keys`, rules with exact-match columns get fewer, coarser keys. Both tables must use the same setting.
    """
    validate_rules(rules, records.columns)
    keys = F.flatten(
        F.array_compact(
            F.array(
                *(
                    _build_index_keys(alternative, few_keys)
                    for alternative in expand_alternatives(rules)
                )
            )
        )
    )
    return records.select(
        *dict.fromkeys(["id", *compared_columns(rules), *extra_columns]),
        keys.alias(INDEX_KEYS_COLUMN),
    )


def find_index_candidates(existing_index: DataFrame, new_index: DataFrame) -> DataFrame:
    """Return the distinct existing rows whose id shares an index key with a new row, without the keys column.

    Both inputs must come from `build_match_index`.
    """
    new_keys = MeasuredTable(
        new_index.select(
            F.explode_outer(INDEX_KEYS_COLUMN).alias(INDEX_KEYS_COLUMN)
        ).dropna()
    )
    existing_keys = new_keys.sift(
        existing_index.select(
            "id", F.explode_outer(INDEX_KEYS_COLUMN).alias(INDEX_KEYS_COLUMN)
        ),
        INDEX_KEYS_COLUMN,
    )
    # Deduplicate the keys only here, so that distinct() can share a shuffle with the join.
    matched_keys = existing_keys.join(
        new_keys.join_side.distinct(), INDEX_KEYS_COLUMN, "left_semi"
    )
    return filter_by_keys(
        existing_index.drop(INDEX_KEYS_COLUMN), matched_keys.select("id")
    ).distinct()


def select_candidate_records(
    existing_records: DataFrame, new_records: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Return id and the compared columns for a deduplicated superset of the existing records that match a new one.

    Candidates are pruned by index key, unless there are so many new records that the shuffle outweighs the savings.
    """
    existing_index, new_index = (
        build_match_index(df, rules, few_keys=True)
        for df in (existing_records, new_records)
    )
    new_count = new_records.count()
    if (
        new_count * _KEY_BYTES > BROADCAST_BYTES.of(new_records)
        and existing_records.count() <= new_count * _COST_OF_KEYS
    ):
        return existing_index.drop(INDEX_KEYS_COLUMN).distinct()
    return find_index_candidates(existing_index, new_index)


def _build_index_keys(alternative: Alternative, few_keys: bool) -> Column:
    """Build keys that hash the exact-match columns with one signature per fuzzy column; null if a value is missing."""
    exact_key = composite_key(alternative.label, *map(F.col, alternative.equal))
    keys = F.when(exact_key.isNotNull(), F.array(F.xxhash64(exact_key)))
    for comparison in alternative.similar:
        signatures = _build_prefix_signatures(
            comparison, in_pairs=not (few_keys and alternative.equal)
        )
        keys = F.zip_with(F.array(keys), F.array(signatures), _hash_combinations)[0]
    return keys


def _hash_combinations(ones: Column, others: Column) -> Column:
    return F.flatten(
        F.transform(
            ones,
            lambda left: F.transform(others, lambda right: F.xxhash64(left, right)),
        )
    )


def _build_prefix_signatures(comparison: Comparison, *, in_pairs: bool) -> Column:
    """Build prefix-filter signatures from single trigrams or trigram pairs.

    Under any fixed ordering, sufficiently similar strings share a trigram, or even a pair, in their prefixes.
    Trigrams are ordered by hash, with word-boundary trigrams last because they are the most frequent.
    """
    # Every string has at least two trigrams, so sharing only one gives a similarity of at most 1/3.
    min_overlap = 2 if in_pairs and comparison.similarity > 0.34 else 1

    def rank_trigram(trigram: Column) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(trigram), 3)
            - F.length(F.trim(trigram)).cast("long") * 2**61
        )

    def build_signatures(ranks: Column) -> Column:
        size = F.array_size(ranks)
        prefix = F.slice(
            ranks,
            1,
            (size - F.ceil(comparison.similarity * size - _EPSILON) + min_overlap).cast(
                "int"
            ),
        )
        pairs = F.transform(
            prefix,
            lambda rank, index: _hash_combinations(
                F.slice(ranks, 1, index), F.array(rank)
            ),
        )
        return F.flatten(pairs) if min_overlap == 2 else prefix

    sorted_ranks = F.sort_array(
        F.transform(trigrams(words(F.col(comparison.column))), rank_trigram)
    )
    return F.transform(F.array(sorted_ranks), build_signatures)[0]
