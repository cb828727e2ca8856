"""Stratified random sampling of matched pairs without enumerating all pairs."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.model import PAIR_COLUMNS
from kinfold.operators.blocks import Blocks, generate_block_pairs, with_side_flags
from kinfold.operators.lookup import MeasuredTable
from kinfold.operators.matching import order_pair_ids, to_match_pairs
from kinfold.operators.numbering import running_total
from kinfold.operators.partners import count_partners
from kinfold.rules import MatchRule, rule_set
from kinfold.sources.scratch import checkpoint


def _sample_records(
    partner_counts: DataFrame, num_draws: int, seed: int
) -> MeasuredTable:
    """Index the (record, partner) entries of each rule_set, sample the indices, and map them back to records."""
    # Only one row per rule combination is collected and broadcast, regardless of the record count.
    strata = [
        (
            stratum,
            num_entries // 2,
            random.Random(f"{seed} {stratum}").sample(
                range(num_entries), min(num_draws, num_entries)
            ),
        )
        for stratum, num_entries in partner_counts.groupBy("rule_set")
        .sum("partners")
        .collect()
    ]
    sampled_indices = partner_counts.sparkSession.createDataFrame(
        strata, "rule_set string, stratum_size long, numbers array<long>"
    )
    draw_rank = F.row_number().over(
        Window.partitionBy("rule_set", "id").orderBy("turn")
    )
    return MeasuredTable(
        running_total(partner_counts, ["rule_set"], ["id"], "so_far", F.col("partners"))
        .join(F.broadcast(sampled_indices), "rule_set")
        .select("*", F.posexplode("numbers").alias("turn", "number"))
        .filter(
            F.col("number").between(
                F.col("so_far") - F.col("partners"), F.col("so_far") - 1
            )
        )
        .select("rule_set", "stratum_size", "turn", "id", draw_rank.alias("nth"))
    )


def sample_matches(
    members: DataFrame, rules: Sequence[MatchRule], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to `sample_size` matched pairs per rule combination.

    Records are sampled in proportion to their partner count, and only their partners are enumerated. A pair can
    be drawn through either of its records, so twice as many draws are made and then deduplicated.
    """
    sampled = _sample_records(
        checkpoint(count_partners(Blocks(members), rules, one_table=True)),
        2 * sample_size,
        seed,
    )
    sampled_members = with_side_flags(
        members.filter("is_right").join(sampled.join_side, "id", "left_semi"),
        left=False,
    )
    random_order_window = Window.partitionBy("rule_set", "id").orderBy(
        F.xxhash64(F.lit(seed), "id", "partner"), "partner"
    )
    partners = (
        to_match_pairs(
            generate_block_pairs(
                sampled_members.unionByName(
                    with_side_flags(members.filter("is_left"), right=False)
                )
            )
        )
        .toDF("partner", "id", "rule_number")
        .filter(F.col("partner") != F.col("id"))
        .groupBy("id", "partner")
        .agg(rule_set(rules).alias("rule_set"))
        .withColumn("nth", F.row_number().over(random_order_window))
        .filter(F.col("nth") <= 2 * sample_size)
    )
    draw_number = F.row_number().over(Window.partitionBy("rule_set").orderBy("turn"))
    return (
        partners.join(sampled.join_side, ["rule_set", "id", "nth"])
        .groupBy("rule_set", *order_pair_ids("id", "partner"), "stratum_size")
        .agg(F.min("turn").alias("turn"))
        .select(
            "rule_set", draw_number.alias("draw_number"), *PAIR_COLUMNS, "stratum_size"
        )
        .filter(F.col("draw_number") <= sample_size)
    )
