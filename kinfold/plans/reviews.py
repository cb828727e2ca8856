"""Jobs that support manual match review by data stewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.jobs import job
from kinfold.model import CUSTOMER, MATCH_COLUMNS, PAIR_COLUMNS
from kinfold.operators import review
from kinfold.operators.blocks import with_side_flags
from kinfold.operators.copies import collapse_exact_duplicates
from kinfold.operators.matching import block_members, confirm_matches, find_matches
from kinfold.operators.sampling import sample_matches
from kinfold.plans.cycle import Cycle
from kinfold.plans.resolution import loaded, load_customers
from kinfold.policies import CUSTOMERS
from kinfold.rules import compared_columns
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint
from kinfold.sources.warehouse import Warehouse


def _run_through_review(spark: SparkSession, folder: str) -> Cycle:
    inputs = Inputs(spark, folder)
    cycle = Cycle(Warehouse(spark))
    cycle.master(
        CUSTOMERS, inputs.staged(CUSTOMER), inputs.decisions(), stop_after="review"
    )
    return cycle


@job
def exclude_reviewed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match history after review. Rejected matches are retained but excluded from merging."""
    return (
        _run_through_review(spark, folder)
        .warehouse.read(CUSTOMERS.match_table)
        .select(*MATCH_COLUMNS, "to_be_merged")
    )


@job
def match_review_view(spark: SparkSession, folder: str) -> DataFrame:
    """List each reference customer followed by its pending matches, one per row."""
    return _run_through_review(spark, folder).review_view(CUSTOMERS)


@job
def merge_chosen_references(spark: SparkSession, folder: str) -> DataFrame:
    """Merge only the reference records listed in the review decisions and report the status of each request."""
    cycle = _run_through_review(spark, folder)
    report = cycle.merge_chosen(CUSTOMERS, Inputs(spark, folder).decisions())
    return report.join(
        cycle.warehouse.read(CUSTOMERS.master_table), "reference_id", "left"
    ).select("reference_id", "status", *CUSTOMERS.attributes, "closed_matches")


@job
def exclusion_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each decision's match was found as entered, found with the ids swapped, or not found.

    Rules are evaluated only on the pairs listed in the decisions, without running full matching.
    """
    decisions = Inputs(spark, folder).decisions()
    confirmed_matches = confirm_matches(
        review.rejections(decisions), loaded(spark, folder, CUSTOMER), CUSTOMERS.rules
    )
    rows_updated = (
        (F.col("outcome") != review.NOT_FOUND).cast("int").alias("rows_updated")
    )
    return review.locate_decisions(decisions, confirmed_matches).select(
        *review.DECISION_COLUMNS, "times_entered", "outcome", rows_updated
    )


@job
def ineffective_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected pairs that still share a master through another rule or a third record."""
    records = load_customers(spark, folder)
    rules = CUSTOMERS.rules
    rejections = review.rejections(Inputs(spark, folder).decisions())
    disputed_pairs = checkpoint(review.disputed_pairs(records, rules, rejections))
    # Only masters of disputed records are needed, and among exact duplicates only the one with the smallest id.
    deduplicated = checkpoint(
        collapse_exact_duplicates(
            records,
            compared_columns(rules),
            apart=review.explode_pair_ids(disputed_pairs),
        )
    )
    matches = review.standing(
        find_matches(with_side_flags(deduplicated, right=F.col("is_apart")), rules),
        rejections,
    )
    memberships = checkpoint(
        matches.select(*PAIR_COLUMNS)
        .union(deduplicated.filter("is_apart").select("id", "id"))
        .distinct()
    )
    shared_masters = (
        disputed_pairs.join(
            memberships.toDF("reference_id", "matched_id_1"), "matched_id_1"
        )
        .join(
            memberships.toDF("reference_id", "matched_id_2"),
            ["reference_id", "matched_id_2"],
        )
        .groupBy(*disputed_pairs.columns)
        .agg(F.min("reference_id").alias("shared_reference_id"))
    )
    reason = (
        F.when(F.col("active_rules").isNull(), "third_record")
        .otherwise("other_rule")
        .alias("reason")
    )
    return shared_masters.select(
        *PAIR_COLUMNS, reason, "rejected_rules", "active_rules", "shared_reference_id"
    )


@job
def review_sample(
    spark: SparkSession, folder: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Randomly sample matched pairs, stratified by rule combination. Deterministic for the same data and seed."""
    members = block_members(load_customers(spark, folder), CUSTOMERS.rules)
    return sample_matches(members, CUSTOMERS.rules, size, seed)
