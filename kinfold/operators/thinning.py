"""Prune match pairs to a small subset that gives the same downstream results.

A value shared by n records produces n^2/2 matches. Golden values and clusters depend on only a few per record,
so only those are generated for hot blocks. The results are identical to those computed from all matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.model import MATCH_COLUMNS, PAIR_COLUMNS
from kinfold.operators.blocks import Blocks, generate_block_pairs, with_side_flags
from kinfold.operators.lookup import Lookup
from kinfold.operators.matching import order_pair_ids, to_match_pairs
from kinfold.operators.numbering import highest, running_total
from kinfold.operators.review import explode_pair_ids, standing
from kinfold.policies import SurvivorshipRule
from kinfold.sources.scratch import checkpoint


def _build_pruned_pairs(
    members: DataFrame,
    rejected: DataFrame | None,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    blocks = Blocks(members)
    matches = to_match_pairs(blocks.ordinary_pairs()).select(*MATCH_COLUMNS)
    if blocks.crowded is not None:
        matches = matches.union(prune(blocks.crowded))
    matches = matches.filter(F.col("matched_id_1") != F.col("matched_id_2"))
    matches = matches.select(*order_pair_ids(*PAIR_COLUMNS), "rule_number")
    return (
        (matches if rejected is None else standing(matches, rejected))
        .select(*PAIR_COLUMNS)
        .distinct()
    )


def _with_rejection_counts(members: DataFrame, rejected: DataFrame | None) -> DataFrame:
    if rejected is None:
        return members.withColumn("rejections", F.lit(0))
    counts = (
        explode_pair_ids(rejected, "rule_number")
        .groupBy("id", "rule_number")
        .agg(F.count("*").alias("rejections"))
    )
    return members.join(counts, ["id", "rule_number"], "left").fillna({"rejections": 0})


def deciding_pairs(
    members: DataFrame,
    rejected: DataFrame | None,
    records: DataFrame,
    survivorship_rules: Sequence[SurvivorshipRule],
) -> DataFrame:
    """Return a subset of the non-rejected pairs that preserves golden values and master numbering.

    It includes each record's nearest lower-id and higher-id partners and, per attribute, the first higher-id
    partner whose value qualifies. Each hot block is arranged as one id-ordered queue per attribute, plus one of
    all its members. A record with k rejections only needs to check the next k + 1 entries of each queue.
    """

    def build_neighbor_pairs(hot_members: DataFrame) -> DataFrame:
        queue_flags = F.array(
            F.lit(True), *(rule.qualifies() for rule in survivorship_rules)
        )
        entries = (
            _with_rejection_counts(hot_members, rejected)
            .join(records.select("id", queue_flags.alias("queues")), "id")
            .select("*", F.posexplode("queues").alias("queue", "qualifies"))
            .withColumn("is_queued", F.col("is_right") & F.col("qualifies"))
            .select(
                "block",
                "queue",
                "id",
                "rule_number",
                "rejections",
                "is_left",
                "is_queued",
            )
        )
        ranked = running_total(
            entries, ["block", "queue"], ["id"], "place", F.col("is_queued")
        )
        next_position = F.col("place") + 1
        prev_position = F.col("place") - F.col("is_queued").cast("int")
        following = F.sequence(next_position, next_position + F.col("rejections"))
        preceding = F.sequence(prev_position - F.col("rejections"), prev_position)
        positions = F.when(
            F.col("queue") == 0, F.concat(preceding, following)
        ).otherwise(following)
        candidates = ranked.filter("is_queued").select(
            "block", "queue", "place", F.col("id").alias("partner")
        )
        return (
            ranked.filter("is_left")
            .withColumn("place", F.explode(positions))
            .join(candidates, ["block", "queue", "place"])
            .select("id", "partner", "rule_number")
        )

    return _build_pruned_pairs(members, rejected, build_neighbor_pairs)


def find_spanning_pairs(
    members: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """Return a subset of the non-rejected pairs that preserves connected components and bridges.

    In a hot block, two members with no rejections are chosen as hubs on each side, and every member is paired with
    the opposite side's hubs. A side without two such members has barely more members than rejections, so its block
    is expanded into all pairs.
    """

    def build_hub_pairs(hot_members: DataFrame) -> DataFrame:
        def select_hubs(side: str) -> Column:
            eligible_id = F.when(F.col(side) & (F.col("rejections") == 0), F.col("id"))
            min_id = F.min(eligible_id)
            max_id = F.max(eligible_id)
            return F.when(min_id < max_id, F.array(min_id, max_id))

        block_hubs = (
            _with_rejection_counts(hot_members, rejected)
            .groupBy("block")
            .agg(
                select_hubs("is_left").alias("left_hubs"),
                select_hubs("is_right").alias("right_hubs"),
            )
        )
        with_hubs = Lookup(block_hubs.dropna(), "block").attach(hot_members)
        has_hubs = F.col("left_hubs").isNotNull()
        pairs = to_match_pairs(
            generate_block_pairs(
                with_hubs.filter(~has_hubs).select(*hot_members.columns)
            )
        ).select(*MATCH_COLUMNS)
        for side, opposite_hubs in (
            ("is_left", "right_hubs"),
            ("is_right", "left_hubs"),
        ):
            pairs = pairs.union(
                with_hubs.filter(side).select(
                    "id", F.explode(opposite_hubs), "rule_number"
                )
            )
        return pairs

    return _build_pruned_pairs(members, rejected, build_hub_pairs)


def telling_pairs(
    members: DataFrame,
    rejected: DataFrame,
    records: DataFrame,
    column: str,
    min_partners: int,
) -> DataFrame:
    """Return enough non-rejected pairs to check if a record has `min_partners` higher-id partners per `column` value.

    In a hot block, members are paired only with the highest-id records for each value. The limit is `min_partners`
    plus the maximum rejection count of any member. Spark applies the rank limit before the shuffle.
    """

    def build_top_n_pairs(hot_members: DataFrame) -> DataFrame:
        rank_limit = min_partners + highest(
            _with_rejection_counts(hot_members, rejected), "rejections"
        )
        rank_desc = F.row_number().over(
            Window.partitionBy("block", column).orderBy(F.desc("id"))
        )
        ranked = (
            hot_members.filter("is_right")
            .join(records.select("id", column), "id")
            .withColumn("from_last", rank_desc)
        )
        top_members = with_side_flags(
            ranked.filter(F.col("from_last") <= rank_limit).select(hot_members.columns),
            left=False,
        )
        return to_match_pairs(
            generate_block_pairs(
                checkpoint(
                    top_members.union(
                        with_side_flags(hot_members.filter("is_left"), right=False)
                    )
                )
            )
        )

    return _build_pruned_pairs(members, rejected, build_top_n_pairs)
