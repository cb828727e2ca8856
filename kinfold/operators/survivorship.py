"""Survivorship: select golden values from a reference record's matches in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.policies import Policy, SurvivorshipRule


def winner_column(rule: SurvivorshipRule) -> Column:
    """Return the `select_winning_matches` column that holds an attribute's winning match as a struct, or null."""
    return F.col(f"_winner_{rule.column}")


def select_winning_matches(
    pairs: DataFrame,
    records: DataFrame,
    policy: Policy,
    *extra_aggs: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the qualifying match with the smallest id for each reference_id (matched_id_1) and attribute.

    `keep` lists additional columns to retain from the winning record. `extra_aggs` are added to the aggregation.
    """
    winner_names = [f"_winner_{rule.column}" for rule in policy.survivors]
    candidate_structs = (
        F.when(rule.qualifies(), F.struct(*rule.columns, *keep))
        for rule in policy.survivors
    )
    candidates = records.select("id", *candidate_structs).toDF(
        "matched_id_2", *winner_names
    )
    winners = (
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("matched_id_2"))).alias(
            name
        )
        for name in winner_names
    )
    return (
        pairs.join(candidates, "matched_id_2", "left")
        .groupBy(F.col("matched_id_1").alias("reference_id"))
        .agg(*winners, *extra_aggs)
    )


def surviving_values(policy: Policy) -> dict[str, Column]:
    """Map each attribute to its winning value, falling back to the current value.

    The expressions apply to rows joined with the output of `select_winning_matches`.
    """
    return {
        name: F.coalesce(winner_column(rule)[name], F.col(name))
        for rule in policy.survivors
        for name in rule.columns
    }


def as_references(records: DataFrame, policy: Policy, *keep: str) -> DataFrame:
    return records.select(F.col("id").alias("reference_id"), *policy.attributes, *keep)


def build_golden_values(
    pairs: DataFrame, records: DataFrame, policy: Policy
) -> DataFrame:
    """Return reference_id and the golden attributes for every record that appears as matched_id_1."""
    return (
        as_references(records, policy)
        .join(select_winning_matches(pairs, records, policy), "reference_id")
        .withColumns(surviving_values(policy))
        .select("reference_id", *policy.attributes)
    )


def build_cluster_golden_values(
    clusters: DataFrame, records: DataFrame, policy: Policy
) -> DataFrame:
    """Build one golden record per cluster from (id, cluster_id) rows.

    The member with the smallest id is the reference record, and all other members are treated as its matches.
    """
    is_reference = F.col("id") == F.col("cluster_id")
    pairs = clusters.filter(~is_reference).select(
        F.col("cluster_id").alias("matched_id_1"), F.col("id").alias("matched_id_2")
    )
    references = (
        clusters.filter(is_reference)
        .drop("cluster_id")
        .withColumnRenamed("id", "reference_id")
    )
    return (
        references.join(as_references(records, policy), "reference_id")
        .join(select_winning_matches(pairs, records, policy), "reference_id", "left")
        .withColumns(surviving_values(policy))
        .select(*references.columns, *policy.attributes)
        .withColumnRenamed("reference_id", "cluster_id")
    )


def build_provenance(pairs: DataFrame, records: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per golden record and attribute, with its value, source record and selection reason."""

    def build_provenance_row(rule: SurvivorshipRule, name: str) -> dict[str, object]:
        winner = winner_column(rule)
        value = surviving_values(policy)[name]
        reason = F.when(winner.isNull(), "kept")
        if rule.source:
            reason = reason.when(
                winner["source_system"] == rule.source, rule.source.lower()
            )
        return {
            "attribute": name,
            "golden_value": value.cast("string"),
            "supplied_by": F.coalesce(winner["id"], F.col("reference_id")),
            "source_system": F.when(winner.isNull(), F.col("source_system")).otherwise(
                winner["source_system"]
            ),
            "ground": reason.otherwise("valid" if rule.pattern else "present"),
            "changed": ~value.eqNullSafe(F.col(name)),
        }

    provenance_rows = [
        build_provenance_row(rule, name)
        for rule in policy.survivors
        for name in rule.columns
    ]
    return (
        as_references(records, policy, "source_system")
        .join(
            select_winning_matches(
                pairs, records, policy, keep=["id", "source_system"]
            ),
            "reference_id",
        )
        .select("reference_id", inline_rows(provenance_rows))
    )
