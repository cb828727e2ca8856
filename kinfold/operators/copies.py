"""Exact duplicates: records that are equal in all compared columns, and so match the same records by the same rules.

Jobs that count or group matches use one representative per duplicate group and never materialize its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import unordered_pair_count
from kinfold.model import MATCH_COLUMNS
from kinfold.operators.blocks import generate_block_pairs
from kinfold.operators.lookup import Lookup
from kinfold.operators.matching import block_members, is_in_id_order, to_match_pairs
from kinfold.rules import MatchRule
from kinfold.sources.scratch import checkpoint


def collapse_exact_duplicates(
    records: DataFrame, columns: Sequence[str], apart: DataFrame | None = None
) -> DataFrame:
    """Deduplicate records on `columns`, keeping each group's smallest id and its size as `copies`.

    Records whose id is in `apart` are not collapsed and have `is_apart` set to true.
    """
    if apart is None:
        flagged = records.withColumn("_apart", F.lit(None).cast("long"))
    else:
        flagged = records.join(
            apart.select("id", F.col("id").alias("_apart")).distinct(), "id", "left"
        )
    return (
        flagged.groupBy(*columns, "_apart")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("id", *columns, "copies", F.col("_apart").isNotNull().alias("is_apart"))
    )


def find_block_equivalent_records(members: DataFrame) -> DataFrame:
    """Return (first_id, id) for each record with exactly the same block memberships as a record with a smaller id.

    These records may differ in values that match nothing, but like exact duplicates they have the same matches.
    """
    signature = F.sort_array(
        F.collect_set(F.struct("block", "is_left", "is_right"))
    ).alias("seats")
    signatures = checkpoint(members.groupBy("id").agg(signature))
    id_ranges = signatures.groupBy("seats").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    equivalent = Lookup(
        id_ranges.filter(F.col("first_id") < F.col("last_id")), "seats"
    ).attach(signatures, "inner")
    return equivalent.filter(F.col("id") > F.col("first_id")).select("first_id", "id")


def match_collapsed_records(
    collapsed: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Return matches between and within duplicate groups, each with its score and number of record `pairs`."""
    between_groups = to_match_pairs(
        generate_block_pairs(block_members(collapsed, rules, ["copies", "score"]))
    ).filter(is_in_id_order())
    between_groups = between_groups.select(
        *MATCH_COLUMNS,
        "copies_1",
        "copies_2",
        F.least("score_1", "score_2").alias("score"),
        (F.col("copies_1") * F.col("copies_2")).alias("pairs"),
    )
    matched_rules = F.array_compact(
        F.array(*(F.when(rule.joins_copies(), rule.number) for rule in rules))
    )
    within_groups = collapsed.filter(F.col("copies") > 1).select(
        "id",
        "id",
        F.explode(matched_rules),
        "copies",
        "copies",
        F.lit(1.0),
        unordered_pair_count(F.col("copies")),
    )
    return between_groups.union(within_groups)
