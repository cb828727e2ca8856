"""Resolve overlapping masters into one cluster per person using transitive matches."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.jobs import job
from kinfold.model import PAIR_COLUMNS, SALES
from kinfold.operators import cluster_shapes, components, review
from kinfold.operators.blocks import Blocks, generate_block_pairs, with_side_flags
from kinfold.operators.copies import find_block_equivalent_records
from kinfold.operators.lookup import filter_by_keys
from kinfold.operators.matching import (
    block_members,
    find_spellings,
    is_in_id_order,
    to_match_pairs,
)
from kinfold.operators.survivorship import build_cluster_golden_values
from kinfold.operators.thinning import find_spanning_pairs
from kinfold.plans.later_cycles import load_new_customers
from kinfold.plans.resolution import Resolution, loaded, load_customers
from kinfold.policies import CUSTOMERS, HOUSEHOLD_RULES, Policy
from kinfold.rules import compared_columns
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint, checkpoint_with_count, spool
from kinfold.sources.warehouse import Warehouse

CLUSTERS = "customer_clusters"
REDIRECTS = "customer_cluster_redirects"


@job
def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer record to one cluster, identified by its smallest record id."""
    return Resolution.of_customers(spark, folder).clusters


@job
def cluster_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store one golden record per cluster, with the number of sales attributed to it."""
    resolution = Resolution.of_customers(spark, folder)
    with Warehouse(spark).change() as transaction:
        members = transaction.replace(CLUSTERS, resolution.clusters)
        sale_counts = (
            members.join(resolution.records, "id")
            .groupBy("customer_id")
            .agg(F.max("cluster_id").alias("cluster_id"))
            .join(
                loaded(spark, folder, SALES).groupBy("customer_id").count(),
                "customer_id",
            )
            .groupBy("cluster_id")
            .agg(F.sum("count").alias("sale_count"))
        )
        golden_records = build_cluster_golden_values(
            members, resolution.records, CUSTOMERS
        ).join(sale_counts, "cluster_id", "left")
        return transaction.replace(
            "customer_cluster_master", golden_records.fillna({"sale_count": 0})
        )


def add_to_clusters(
    warehouse: Warehouse,
    existing_records: DataFrame,
    new_records: DataFrame,
    decisions: DataFrame,
    policy: Policy = CUSTOMERS,
) -> DataFrame:
    """Add new records to the stored clusters and store a redirect for every retired cluster id.

    Existing records appear only on the left side of each block, so they are not compared with each other again.
    """
    records = with_side_flags(existing_records, right=False).unionByName(
        with_side_flags(new_records)
    )
    links = find_spanning_pairs(
        block_members(records, policy.rules), review.rejections(decisions)
    )
    stored_members = warehouse.read(CLUSTERS).select("id", "cluster_id")
    successor_lookup = components.build_successor_lookup(
        components.contract_links(links, stored_members)
    )
    new_members = new_records.join(stored_members, "id", "left_anti").select(
        "id", F.col("id").alias("cluster_id")
    )
    all_members = stored_members.withColumn(
        "previous_cluster_id", F.col("cluster_id")
    ).unionByName(new_members, True)
    with warehouse.change() as transaction:
        updated = transaction.replace(
            CLUSTERS, components.remap_cluster_ids(all_members, successor_lookup)
        )
        retired = updated.filter(
            (F.col("id") == F.col("previous_cluster_id"))
            & (F.col("id") != F.col("cluster_id"))
        )
        transaction.append(
            REDIRECTS,
            retired.select("id", "cluster_id").toDF("retired_id", "successor_id"),
        )
    return updated


@job
def update_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Add new customers to the clusters and count how many previous clusters each resulting cluster contains."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    resolution = Resolution.of_customers(spark, folder)
    warehouse.save(CLUSTERS, resolution.clusters)
    new_customers = spool(load_new_customers(inputs, resolution.records))
    updated = add_to_clusters(
        warehouse, resolution.records, new_customers, inputs.decisions()
    )
    previous_cluster_count = F.count_if(
        F.col("id") == F.col("previous_cluster_id")
    ).alias("earlier_clusters")
    return components.with_cluster_aggregates(updated, previous_cluster_count).select(
        *updated.columns, "earlier_clusters"
    )


@job
def match_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Explain each record's cluster membership with its shortest match path to the cluster's root record."""
    resolution = Resolution.of_customers(spark, folder)
    return cluster_shapes.find_shortest_paths(
        resolution.block_members, resolution.rejections
    )


@job
def cluster_weak_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find bridges: matches whose removal would split a cluster. These are the most likely false merges."""
    resolution = Resolution.of_customers(spark, folder)
    return cluster_shapes.find_bridge_links(
        resolution.block_members, resolution.rejections
    )


@job
def households(spark: SparkSession, folder: str) -> DataFrame:
    """Group people into households when they share a last name and either an address or a phone number."""
    resolution = Resolution.of_customers(spark, folder)
    person_clusters = checkpoint(
        resolution.clusters.select(
            "id", "cluster_id", (F.col("id") == F.col("cluster_id")).alias("is_first")
        )
    )
    links = find_spanning_pairs(block_members(resolution.records, HOUSEHOLD_RULES))
    household_clusters = components.remap_cluster_ids(
        person_clusters,
        components.build_successor_lookup(
            components.contract_links(links, person_clusters)
        ),
    )
    aggregates = F.count("*").alias("record_count"), F.count_if("is_first").alias(
        "person_count"
    )
    return components.with_cluster_aggregates(
        checkpoint(household_clusters), *aggregates
    ).select(
        "id", F.col("cluster_id").alias("household_id"), "record_count", "person_count"
    )


def build_constrained_clusters(resolution: Resolution) -> DataFrame:
    """Cluster records with rejected matches as cannot-link constraints, which also apply to transitive matches.

    Links are processed by descending rule count, then by ids, skipping any that would violate a constraint.
    Order matters only in unconstrained clusters that contain a rejected pair, so the others are left unchanged.
    """
    spanning_pairs = checkpoint(
        find_spanning_pairs(resolution.block_members, resolution.rejections)
    )
    unconstrained = checkpoint(components.find_connected_components(spanning_pairs))
    cannot_link = resolution.rejected_matches.select(*PAIR_COLUMNS).distinct()
    endpoint_counts = (
        review.explode_pair_ids(cannot_link, *PAIR_COLUMNS)
        .join(unconstrained, "id")
        .groupBy(*PAIR_COLUMNS, "cluster_id")
        .count()
    )
    conflicted_ids = checkpoint(
        filter_by_keys(
            unconstrained,
            endpoint_counts.filter(F.col("count") == 2).select("cluster_id"),
        ).select("id")
    )
    members = Blocks(
        checkpoint(resolution.block_members.join(conflicted_ids, "id", "left_semi"))
    ).members
    # Block-equivalent records outside any rejected pair always cluster together, so only the first needs links.
    equivalent_records = checkpoint(
        find_block_equivalent_records(
            members.join(review.explode_pair_ids(cannot_link), "id", "left_anti")
        )
    )
    links = (
        to_match_pairs(
            generate_block_pairs(
                checkpoint(members.join(equivalent_records, "id", "left_anti"))
            )
        )
        .filter(is_in_id_order())
        .groupBy(*PAIR_COLUMNS)
        .agg(F.array(-F.count_distinct("rule_number"), *PAIR_COLUMNS).alias("turn"))
        .join(cannot_link, list(PAIR_COLUMNS), "left_anti")
    )
    accepted_links = cluster_shapes.cluster_with_constraints(links, cannot_link)
    unaffected_clusters = unconstrained.join(conflicted_ids, "id", "left_anti").select(
        "cluster_id", "id"
    )
    return components.clusters(
        resolution.records,
        accepted_links.union(equivalent_records).union(unaffected_clusters),
    )


@job
def clusters_respecting_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer clusters that never contain both records of a match rejected by a data steward."""
    return build_constrained_clusters(Resolution.of_customers(spark, folder))


def stable_groups(records: DataFrame, policy: Policy = CUSTOMERS) -> DataFrame:
    """Match and merge until no two merged records match. Return id, group_id, group_size and last_round.

    A merged record can match records that none of its members matched. Only groups that grew in the last round can
    produce new matches. Merged values always come from a member, so spelling variants are computed only once.
    """
    spellings = find_spellings(with_side_flags(records), policy.rules)
    rule_columns = compared_columns(policy.rules)
    groups = records.select(
        "id", F.col("id").alias("cluster_id"), F.lit(0).alias("last_round")
    )
    merged = with_side_flags(records.select("id", *rule_columns))
    for round_number in count(1):
        links, link_count = checkpoint_with_count(
            find_spanning_pairs(
                block_members(merged, policy.rules, spellings=spellings)
            )
        )
        if not link_count:
            break
        successor_lookup = components.build_successor_lookup(links)
        has_successor = F.col("successor_id").isNotNull()
        groups = spool(
            successor_lookup.attach(groups).select(
                "id",
                F.coalesce("successor_id", "cluster_id").alias("cluster_id"),
                F.when(has_successor, round_number)
                .otherwise(F.col("last_round"))
                .alias("last_round"),
            )
        )
        changed_groups = groups.filter(F.col("last_round") == round_number)
        rebuilt_records = build_cluster_golden_values(
            changed_groups, records, policy
        ).select(F.col("cluster_id").alias("id"), *rule_columns)
        merged = spool(
            with_side_flags(
                merged.join(changed_groups, "id", "left_anti"), right=False
            ).unionByName(with_side_flags(rebuilt_records))
        )
    groups_with_size = components.with_cluster_aggregates(
        groups, F.count("*").alias("group_size")
    )
    return groups_with_size.select(
        "id", F.col("cluster_id").alias("group_id"), "group_size", "last_round"
    )


@job
def merge_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's group after iterative matching and merging converges."""
    return stable_groups(load_customers(spark, folder))
