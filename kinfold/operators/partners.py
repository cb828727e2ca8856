"""Per-record match partner statistics, computed without expanding hot blocks into all their pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.operators.blocks import Blocks, generate_block_pairs, with_side_flags
from kinfold.operators.lookup import Lookup
from kinfold.rules import MatchRule, rule_set
from kinfold.sources.scratch import checkpoint


def _bits(rules: Sequence[MatchRule]) -> dict[int, int]:
    return {
        number: 1 << position
        for position, number in enumerate(sorted(rule.number for rule in rules))
    }


def _rule_bitmask(rules: Sequence[MatchRule]) -> Column:
    """Aggregate the rule numbers of block pairs into a bitmask."""
    bits = (
        F.when(F.col("rule_number_1") == number, bit)
        for number, bit in _bits(rules).items()
    )
    return F.bit_or(F.coalesce(*bits))


def group_by_block_signature(
    hot_members: DataFrame, side: int
) -> tuple[DataFrame, DataFrame]:
    """Group one side's records by block signature, the set of hot blocks they belong to.

    Returns a mapping from each record to its group (`kind`), and a block members table with one representative
    per group that carries the group's `size`.
    """
    signature = F.sort_array(F.collect_set(F.struct("rule_number", "block"))).alias(
        "seats"
    )
    signatures = checkpoint(
        hot_members.filter("is_left" if side == 1 else "is_right")
        .groupBy("id")
        .agg(signature)
    )
    groups = Lookup(
        signatures.groupBy("seats").agg(
            F.min("id").alias("kind"), F.count("*").alias("size")
        ),
        "seats",
    )
    members = groups.rows.select(F.col("kind").alias("id"), "size", F.inline("seats"))
    id_to_group = groups.attach(signatures).select(
        F.col("id").alias(f"id_{side}"), F.col("kind").alias(f"kind_{side}")
    )
    return id_to_group, with_side_flags(members, left=side == 1, right=side == 2)


def _add_hot_block_counts(
    pair_counts: DataFrame, hot_members: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Count hot-block partners per signature group, then correct for pairs that also share an ordinary block."""
    (left_groups, left_members), (right_groups, right_members) = (
        group_by_block_signature(hot_members, side) for side in (1, 2)
    )
    group_pairs = (
        generate_block_pairs(left_members.union(right_members))
        .groupBy("id_1", "id_2", "size_1")
        .agg(_rule_bitmask(rules))
    )
    group_pair_lookup = Lookup(
        group_pairs.toDF("kind_1", "kind_2", "size", "in_crowds"), "kind_1", "kind_2"
    )
    group_counts = (
        group_pair_lookup.rows.groupBy("kind_2", "in_crowds")
        .agg(F.sum("size").alias("partners"))
        .groupBy("kind_2")
        .agg(
            F.collect_list(
                F.struct(F.col("in_crowds").alias("rules"), "partners")
            ).alias("counts")
        )
    )
    hot_counts = (
        Lookup(group_counts, "kind_2")
        .attach(right_groups, "inner")
        .select("id_2", F.inline("counts"))
    )
    hot_rule_mask = F.col("in_crowds")
    corrections = [
        {
            "rules": F.col("rules").bitwiseOR(F.coalesce(hot_rule_mask, F.lit(0))),
            "partners": F.col("partners"),
        },
        {"rules": hot_rule_mask, "partners": -1},
    ]
    enriched_pairs = group_pair_lookup.attach(
        pair_counts.join(left_groups, "id_1", "left").join(right_groups, "id_2", "left")
    )
    return hot_counts.union(
        enriched_pairs.select("id_2", inline_rows(corrections)).dropna()
    )


def count_partners(
    blocks: Blocks, rules: Sequence[MatchRule], *, one_table: bool
) -> DataFrame:
    """For each right record `id` and `rule_set`, count the left `partners` that match it on exactly those rules.

    Set `one_table` when both sides come from the same table, to exclude self-matches.
    """
    pairs = blocks.ordinary_pairs().select("id_1", "id_2", "rule_number_1")
    if one_table and blocks.crowded is not None:
        pairs = pairs.union(blocks.crowded.select("id", "id", "rule_number"))
    is_partner = (F.col("id_1") != F.col("id_2")) | F.lit(not one_table)
    counts = pairs.groupBy("id_1", "id_2").agg(_rule_bitmask(rules).alias("rules"))
    counts = counts.withColumn("partners", is_partner.cast("int"))
    if blocks.crowded is not None:
        counts = _add_hot_block_counts(counts, blocks.crowded, rules)
    rule_numbers = (
        F.when(F.col("rules").bitwiseAND(bit) > 0, str(number))
        for number, bit in _bits(rules).items()
    )
    return (
        counts.groupBy("id_2", "rules")
        .agg(F.sum("partners").alias("partners"))
        .filter(F.col("partners") > 0)
        .select(
            F.col("id_2").alias("id"),
            F.concat_ws(",", *rule_numbers).alias("rule_set"),
            "partners",
        )
    )


def find_max_id_partners(blocks: Blocks, rules: Sequence[MatchRule]) -> DataFrame:
    """For each right record `id`, return its highest-id left partner (`partner_id`) and the `rule_set` they match on."""
    pairs = (
        blocks.ordinary_pairs()
        .select("id_2", "id_1", "rule_number_1")
        .toDF("id", "partner_id", "rule_number")
    )
    if blocks.crowded is not None:
        max_ids = Lookup(
            blocks.crowded.filter("is_left")
            .groupBy("block")
            .agg(F.max("id").alias("partner_id")),
            "block",
        )
        pairs = pairs.union(
            max_ids.attach(blocks.crowded.filter("is_right"), "inner").select(
                pairs.columns
            )
        )
    return (
        pairs.groupBy("id", "partner_id")
        .agg(rule_set(rules).alias("rule_set"))
        .groupBy("id")
        .agg(
            F.max("partner_id").alias("partner_id"),
            F.max_by("rule_set", "partner_id").alias("rule_set"),
        )
    )
