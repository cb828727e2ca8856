"""Correct stored masters between cycles: unmerge rejected matches and merge duplicate masters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.columns import timestamp_ntz_literal, array_to_csv
from kinfold.jobs import job
from kinfold.model import CUSTOMER, MATCH_COLUMNS, SALES
from kinfold.operators import masters, repair, review
from kinfold.operators.components import find_connected_components
from kinfold.operators.id_set import IdSet
from kinfold.operators.lookup import Lookup
from kinfold.operators.matching import block_members
from kinfold.operators.numbering import highest
from kinfold.operators.thinning import find_spanning_pairs
from kinfold.plans import cycle as cycles
from kinfold.plans.cycle import Cycle, CycleOrderError
from kinfold.plans.golden import MASTER_COLUMNS
from kinfold.plans.later_cycles import (
    THIRD_CYCLE_START,
    split_into_three_deliveries,
    run_two_cycles,
    with_sale_counts,
)
from kinfold.policies import CUSTOMERS, MASTER_SOURCE, Policy
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint
from kinfold.sources.warehouse import Transaction, Warehouse

_LAST_DEDUP_CYCLE_KEY = "last cycle after which masters of {} were folded"


def unmerge(cycle: Cycle, policy: Policy, decisions: DataFrame) -> DataFrame:
    """Revert first-cycle matches that were rejected after the latest cycle, `cycle`, was closed.

    Masters and linked sales end up as if the rejections had preceded the merge, but no master is renumbered. Returns
    the masters that were inserted, updated or deleted.
    """
    entity_name = policy.entity.name
    warehouse = cycle.warehouse
    _require_between_cycles(cycle, entity_name)
    if cycle.noted(cycles.LAST_EDIT_CYCLE_KEY, entity_name) or cycle.noted(
        _LAST_DEDUP_CYCLE_KEY, entity_name
    ):
        raise CycleOrderError(
            f"the cycles of {entity_name} cannot be retraced once records were replaced or masters folded"
        )
    stored_masters = warehouse.read(policy.master_table)
    history = warehouse.read(policy.match_table)
    first_cycle_matches = history.filter(
        (F.col("cycle") == 1) & ~F.col("is_rejected")
    ).drop("is_rejected")
    rejected = checkpoint(
        review.mark_decided(first_cycle_matches, decisions)
        .filter("is_rejected")
        .select(history.columns)
    )
    history = IdSet(rejected.select("id")).outside(history).unionByName(rejected)

    later_cycles = {
        number: number
        in cycle.noted(cycles.SINGLETON_GROWTH_CYCLES_KEY, entity_name, [])
        for number in range(2, cycle.number + 1)
    }
    replayed = repair.replay_cycles(
        stored_masters,
        history,
        warehouse.read(entity_name),
        decisions,
        policy,
        later_cycles,
    )
    affected_ids = IdSet(replayed.affected)
    affected = checkpoint(affected_ids.inside(stored_masters, "reference_id"))
    repairs = checkpoint(
        masters.diff_masters(
            affected, replayed.masters, policy, cycle.last_master_id(policy)
        )
    )
    is_deleted = F.col("change") == masters.DELETED
    upserts = repairs.filter(~is_deleted).join(
        affected["master_id", "created_date", "created_cycle"], "master_id", "left"
    )
    last_match_id = highest(history, "id")
    closed_match_columns = {
        "id": F.monotonically_increasing_id() + last_match_id + 1,
        "to_be_merged": F.lit(False),
        "created_date": timestamp_ntz_literal(cycle.time),
    }
    existing_matches = affected_ids.inside(history, "matched_id_1")
    new_matches = replayed.matches.join(
        existing_matches, list(MATCH_COLUMNS), "left_anti"
    ).withColumns(closed_match_columns)
    was_linked = cycle.noted(cycles.LINKED_CYCLE_KEY, entity_name) == cycle.noted(
        cycles.LAST_CLOSED_CYCLE_KEY, entity_name
    )
    with cycle.step(entity_name, "close") as txn:
        written_matches = txn.upsert(
            policy.match_table, rejected.unionByName(new_matches), ["id"], cycles.DONE
        )
        txn.progress[cycles.LAST_ID_KEY.format(policy.match_table)] = max(
            last_match_id, highest(written_matches, "id")
        )
        _rewrite_masters(txn, cycle, policy, upserts, repairs.filter(is_deleted))
        txn.progress[cycles.LINKED_CYCLE_KEY.format(entity_name)] = 0
    if entity_name == CUSTOMER.name and warehouse.has(cycles.LINKED_SALES):
        cycle.link(
            masters.members(affected).union(masters.members(repairs))
            if was_linked
            else None
        )
    return repairs


def fold_duplicates(
    cycle: Cycle, policy: Policy, decisions: DataFrame | None = None
) -> DataFrame:
    """Merge each cluster of duplicate masters into the one with the smallest reference_id, at most once per cycle.

    The survivor inherits the retired masters' members, including their values and sales. Returns all stored redirects
    from retired_id to the current master_id.
    """
    entity_name = policy.entity.name
    warehouse = cycle.warehouse
    redirect_table = f"{policy.master_table}_redirects"
    if cycle.noted(_LAST_DEDUP_CYCLE_KEY, entity_name) >= cycle.number:
        return warehouse.read(redirect_table)
    _require_between_cycles(cycle, entity_name)
    stored_masters = warehouse.read(policy.master_table)
    records = warehouse.read(entity_name)
    golden = masters.masters_to_records(stored_masters, records, policy.rules)
    rejected = None if decisions is None else review.rejections(decisions)
    edges = find_spanning_pairs(block_members(golden, policy.rules), rejected)
    clusters = checkpoint(
        find_connected_components(edges).select(
            F.col("id").alias("reference_id"), "cluster_id"
        )
    )
    duplicates = IdSet(clusters.select("reference_id")).inside(
        stored_masters, "reference_id"
    )
    clustered = checkpoint(duplicates.join(clusters, "reference_id"))
    is_survivor = F.col("reference_id") == F.col("cluster_id")
    survivors = clustered.filter(is_survivor)
    retired = clustered.filter(~is_survivor)

    new_members = masters.members(retired, "cluster_id").subtract(
        masters.members(survivors, "cluster_id")
    )
    new_members = new_members.select(
        "cluster_id", "id", F.lit(masters.MASTER_MERGE_RULE)
    ).toDF(*MATCH_COLUMNS)
    merged = checkpoint(
        masters.merge_into_masters(
            survivors, new_members, records, policy, grow_singletons=True
        )
    )
    successors = Lookup(
        survivors.select("cluster_id", F.col("master_id").alias("successor_id")),
        "cluster_id",
    )
    redirects = successors.attach(retired).select(
        F.col("master_id").alias("former_id"), "successor_id"
    )
    redirects, retired_ids = Lookup(redirects, "former_id"), IdSet(
        retired.select("master_id")
    )

    def remap_master_ids(table: str, key: str, column: str) -> None:
        if warehouse.has(table):
            df = warehouse.read(table)
            df = retired_ids.inside(df, column) if retired_ids.is_small else df
            remapped = redirects.attach(
                df.withColumnRenamed(column, "former_id"), "inner"
            )
            txn.upsert(
                table,
                remapped.withColumnRenamed("successor_id", column).select(df.columns),
                [key],
            )

    with cycle.step(entity_name, "close") as txn:
        upserts = (
            IdSet(merged.select("master_id"))
            .outside(survivors, "master_id")
            .unionByName(merged)
        )
        _rewrite_masters(txn, cycle, policy, upserts, retired)
        remap_master_ids(redirect_table, "retired_id", "master_id")
        txn.append(redirect_table, redirects.rows.toDF("retired_id", "master_id"))
        if entity_name == CUSTOMER.name:
            remap_master_ids(cycles.CUSTOMER_KEYS, CUSTOMER.key, "customer_master_id")
            remap_master_ids(cycles.LINKED_SALES, "id", "customer_master_id")
        txn.progress[_LAST_DEDUP_CYCLE_KEY.format(entity_name)] = cycle.number
    return warehouse.read(redirect_table)


def _require_between_cycles(cycle: Cycle, entity_name: str) -> None:
    cycle.require(entity_name, "close")
    if Cycle(cycle.warehouse, cycle.number + 1).is_done(entity_name, "load"):
        raise CycleOrderError(
            f"masters are corrected after the last cycle, and one after {cycle.number} has begun"
        )


def _rewrite_masters(
    txn: Transaction,
    cycle: Cycle,
    policy: Policy,
    upserts: DataFrame,
    deletes: DataFrame,
) -> None:
    upserts = txn.upsert(
        policy.master_table, cycle.stamped(upserts, policy), ["master_id"]
    )
    txn.delete(policy.master_table, deletes.select("master_id"))
    last_id = max(cycle.last_master_id(policy), highest(upserts, "master_id"))
    txn.progress[cycles.LAST_ID_KEY.format(policy.master_table)] = last_id


def _as_masters(repairs: DataFrame) -> DataFrame:
    return repairs.withColumn("source_system", F.lit(MASTER_SOURCE)).select(
        *MASTER_COLUMNS, "change"
    )


@job
def unmerge_rejected_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the masters that change when review decisions arrive after the first cycle has merged all matches."""
    inputs = Inputs(spark, folder)
    cycle = Cycle(Warehouse(spark))
    cycle.master(CUSTOMERS, inputs.staged(CUSTOMER))
    return _as_masters(unmerge(cycle, CUSTOMERS, inputs.decisions()))


@job
def unmerge_after_later_cycles(
    spark: SparkSession, folder: str, third_start: datetime = THIRD_CYCLE_START
) -> DataFrame:
    """Review the first cycle after the third, and return all unchanged and repaired masters with their sale counts."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    customers, sales = (
        split_into_three_deliveries(inputs, entity, third_start)
        for entity in (CUSTOMER, SALES)
    )
    for number, staged in enumerate(zip(customers, sales), start=1):
        cycle = Cycle(warehouse, number)
        cycle.run(*staged, inputs.decisions() if number > 1 else None)
    repairs = _as_masters(unmerge(cycle, CUSTOMERS, inputs.decisions()))
    unchanged = IdSet(repairs.select("master_id")).outside(
        warehouse.read(CUSTOMERS.master_table), "master_id"
    )
    return with_sale_counts(
        repairs.union(unchanged.select(*MASTER_COLUMNS, F.lit(masters.KEPT))), warehouse
    )


@job
def merge_duplicate_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the golden customers after two cycles and return them with their sale counts."""
    warehouse, _ = run_two_cycles(spark, folder)
    redirects = fold_duplicates(
        Cycle(warehouse, 2), CUSTOMERS, Inputs(spark, folder).decisions()
    )
    retired_ids = array_to_csv(F.sort_array(F.collect_list("retired_id"))).alias(
        "retired_ids"
    )
    member_count = F.array_size(masters.member_ids()).cast("long").alias("member_count")
    golden = (
        warehouse.read(CUSTOMERS.master_table)
        .join(redirects.groupBy("master_id").agg(retired_ids), "master_id", "left")
        .select(
            "master_id",
            "reference_id",
            "retired_ids",
            member_count,
            *CUSTOMERS.attributes,
        )
    )
    return with_sale_counts(golden, warehouse)
