"""Rebuild masters by retroactively applying late rejections of first-cycle matches.

Repairing a master changes its golden values, which affects the records it matches in later cycles and whether those
records become singletons. Only the affected masters and records are replayed through the cycles. The match history
remains valid for all others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.model import MATCH_COLUMNS
from kinfold.operators import masters
from kinfold.operators.id_set import IdSet
from kinfold.operators.review import mark_decided, explode_pair_ids
from kinfold.policies import Policy
from kinfold.sources.scratch import spool


@dataclass(frozen=True)
class ReplayResult:
    """The `id` of each record whose master may have changed, their rebuilt `masters`, and later-cycle `matches`."""

    affected: DataFrame
    masters: DataFrame
    matches: DataFrame


def replay_cycles(
    stored_masters: DataFrame,
    history: DataFrame,
    records: DataFrame,
    decisions: DataFrame,
    policy: Policy,
    later_cycles: dict[int, bool],
) -> ReplayResult:
    """Rebuild the masters affected by first-cycle rejections and replay the later cycles for them.

    `history` must already include the late rejections. `later_cycles` maps each cycle number to the
    `grow_singletons` setting it ran with.
    """
    is_rejected = F.col("is_rejected")
    cycle = F.col("cycle")
    first_cycle = history.filter(cycle == 1)
    rejections = history.filter(is_rejected).select(*MATCH_COLUMNS)
    decisions = decisions.select("reference_id", "matched_id", "rule_number").union(
        rejections
    )
    affected = spool(explode_pair_ids(first_cycle.filter(is_rejected)).distinct())
    affected_ids = IdSet(affected)

    initial_masters = masters.new_masters(
        affected_ids.inside(first_cycle.filter(~is_rejected), "matched_id_1"),
        records,
        policy,
    )
    singletons = masters.build_singleton_masters(
        affected_ids.inside(records),
        explode_pair_ids(first_cycle.filter(~is_rejected)),
        policy,
    )
    rebuilt = spool(initial_masters.unionByName(singletons))
    replayed_matches = first_cycle.select(*MATCH_COLUMNS, is_rejected, cycle).limit(0)

    for cycle_number, grow_singletons in sorted(later_cycles.items()):
        delta = records.filter(F.col("loaded_cycle") == cycle_number)
        accepted = history.filter((cycle == cycle_number) & ~is_rejected)
        matches = spool(
            mark_decided(
                masters.find_master_matches(rebuilt, records, delta, policy.rules),
                decisions,
            )
        )
        updated = spool(
            masters.merge_into_masters(
                rebuilt,
                matches.filter(~is_rejected),
                delta,
                policy,
                grow_singletons=grow_singletons,
            )
        )
        affected_ids = IdSet(affected)
        stale_matches = affected_ids.inside(accepted, "matched_id_1")
        unaffected_matches = affected_ids.outside(accepted, "matched_id_1")
        if not grow_singletons:
            non_singleton_ids = stored_masters.filter(
                F.col("merged_ids").isNotNull()
            ).select(F.col("reference_id").alias("matched_id_1"))
            unaffected_matches = unaffected_matches.join(
                non_singleton_ids, "matched_id_1", "left_semi"
            )
        newly_affected = spool(
            stale_matches.select("matched_id_2")
            .union(matches.select("matched_id_2"))
            .toDF("id")
            .distinct()
        )
        assigned_ids = masters.members(updated).union(
            unaffected_matches.select("matched_id_2")
        )
        singletons = masters.build_singleton_masters(
            IdSet(newly_affected).inside(delta), assigned_ids, policy
        )
        rebuilt = spool(
            rebuilt.join(updated, "reference_id", "left_anti")
            .unionByName(updated)
            .unionByName(singletons)
        )
        affected = affected.union(newly_affected)
        replayed_matches = replayed_matches.unionByName(
            matches.withColumn("cycle", F.lit(cycle_number))
        )
    return ReplayResult(affected, rebuilt, replayed_matches)
