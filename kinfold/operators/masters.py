"""Build and maintain the master table: golden records with their lineage and master ids.

Each master has one reference record and includes only that record's direct matches, so a record can be a member of
several masters. Lineage is comma-separated: `merged_ids` lists the reference followed by one id per merged match,
and `merged_with_rules` lists the rules. An unmatched record becomes a singleton: a master with null lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import array_to_csv, inline_rows
from kinfold.model import LINEAGE_COLUMNS, MATCH_COLUMNS, PAIR_COLUMNS
from kinfold.operators import match_index
from kinfold.operators.id_set import IdSet
from kinfold.operators.lookup import Lookup, MeasuredTable, filter_by_keys
from kinfold.operators.matching import find_matches_between
from kinfold.operators.numbering import number_by_id, number_rows
from kinfold.operators.review import explode_pair_ids
from kinfold.operators.survivorship import (
    as_references,
    select_winning_matches,
    build_golden_values,
    surviving_values,
)
from kinfold.policies import Policy
from kinfold.rules import MatchRule, compared_columns
from kinfold.sources.scratch import checkpoint

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
DELETED = "deleted"

# Rule number recorded in the lineage for a member merged in from a duplicate master.
MASTER_MERGE_RULE = 0

_MAX_FREQUENT_MEMBERS = 4


def _lineage_aggregates() -> list[Column]:
    """Return aggregates listing the ids and rules of a reference's distinct matches, by id descending, then rule."""
    entry = F.struct(
        F.col("matched_id_2").alias("id"),
        (-F.col("rule_number")).alias("order"),
        "rule_number",
    )
    entries = F.sort_array(
        F.collect_set(F.when(F.col("matched_id_2").isNotNull(), entry)), asc=False
    )
    return [
        array_to_csv(entries["id"]).alias("_ids"),
        array_to_csv(entries["rule_number"]).alias("_rules"),
    ]


def _initial_lineage() -> dict[str, Column]:
    """Return a new master's lineage columns. Rules are listed twice: once for its creation and once for the merge."""
    return {
        "merged_ids": F.concat_ws(",", F.col("reference_id").cast("string"), "_ids"),
        "merged_with_rules": F.concat_ws(",", "_rules", "_rules"),
    }


def _extended_lineage(grow_singletons: bool) -> dict[str, Column]:
    should_extend = F.col("_ids").isNotNull() & (
        F.col("merged_ids").isNotNull() | F.lit(grow_singletons)
    )
    ids = F.concat_ws(
        ",", F.coalesce("merged_ids", F.col("reference_id").cast("string")), "_ids"
    )
    rules = F.concat_ws(",", "merged_with_rules", "_rules")
    return {
        name: F.when(should_extend, extended).otherwise(F.col(name))
        for name, extended in zip(LINEAGE_COLUMNS, (ids, rules))
    }


def build_lineage(matches: DataFrame) -> DataFrame:
    """Return reference_id, merged_ids and merged_with_rules for the masters that the matches would create."""
    aggregated = matches.groupBy(F.col("matched_id_1").alias("reference_id")).agg(
        *_lineage_aggregates()
    )
    return aggregated.withColumns(_initial_lineage()).select(
        "reference_id", *LINEAGE_COLUMNS
    )


def member_ids() -> Column:
    """Parse a master's lineage into an array of distinct member ids."""
    ids_csv = F.concat_ws(",", F.col("reference_id").cast("string"), "merged_ids")
    return F.array_distinct(F.split(ids_csv, ",").cast("array<long>"))


def members(masters: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode masters into one row per master and member `id`."""
    return masters.select(F.explode_outer(member_ids()).alias("id"), *extra_columns)


def pairs_to_memberships(pairs: DataFrame) -> DataFrame:
    """Convert pairs to distinct (id, reference_id) memberships, including those of the reference records."""
    return explode_pair_ids(
        pairs.withColumn("reference_id", F.col("matched_id_1")), "reference_id"
    ).distinct()


def find_overlapping_masters(pairs: DataFrame, masters: DataFrame) -> DataFrame:
    """Return the reference_id pairs whose masters share at least one member.

    The large masters of a dense cluster all contain its last records, so a few of their most frequent members are
    enough to confirm an overlap. Only the remaining pairs are checked in full, from the side with fewer shared members.
    """
    memberships = members(masters, "reference_id")
    shared_member_counts = Lookup(
        memberships.groupBy("id").count().filter(F.col("count") > 1), "id"
    )
    shared_memberships = checkpoint(
        shared_member_counts.attach(memberships, "inner", facts_per_key="count")
    )
    ids_by_frequency = F.sort_array(F.collect_list(F.struct("count", "id")), asc=False)[
        "id"
    ]
    summaries = shared_memberships.groupBy("reference_id").agg(
        F.slice(ids_by_frequency, 1, _MAX_FREQUENT_MEMBERS), F.count("*")
    )
    pairs = pairs.select(*PAIR_COLUMNS)
    for side, id_column in enumerate(PAIR_COLUMNS, start=1):
        pairs = pairs.join(
            summaries.toDF(id_column, f"telling_{side}", f"size_{side}"), id_column
        )
    shares_frequent_member, (left_id, right_id) = F.arrays_overlap(
        "telling_1", "telling_2"
    ), map(F.col, PAIR_COLUMNS)
    ids_by_size = F.when(
        F.col("size_1") <= F.col("size_2"), F.array(left_id, right_id)
    ).otherwise(F.array(right_id, left_id))
    membership_keys = shared_memberships.select("id", "reference_id").hint("merge")
    remaining_overlaps = (
        pairs.filter(
            ~shares_frequent_member
            & (F.greatest("size_1", "size_2") > _MAX_FREQUENT_MEMBERS)
        )
        .select(
            *PAIR_COLUMNS,
            ids_by_size[0].alias("smaller"),
            ids_by_size[1].alias("larger"),
        )
        .join(membership_keys.toDF("id", "smaller"), "smaller")
        .join(membership_keys.toDF("id", "larger"), ["id", "larger"], "left_semi")
    )
    return (
        pairs.filter(shares_frequent_member)
        .select(*PAIR_COLUMNS)
        .union(remaining_overlaps.select(*PAIR_COLUMNS).distinct())
    )


def new_masters(
    matches: DataFrame,
    records: DataFrame,
    policy: Policy,
    assigned_ids: DataFrame | None = None,
) -> DataFrame:
    """Build a master, without a master_id, for each reference record in `matches`, starting from its own values.

    If `assigned_ids` (ids already in other masters) is given, every other unmatched record becomes a singleton.
    Only matched records are shuffled.
    """
    pairs = matches.select(*MATCH_COLUMNS)
    reference_records, matched_records = (
        IdSet(pairs.select(id_column)).inside(records) for id_column in PAIR_COLUMNS
    )
    merged = (
        as_references(reference_records, policy)
        .join(
            select_winning_matches(
                pairs, matched_records, policy, *_lineage_aggregates()
            ),
            "reference_id",
        )
        .filter(F.col("_ids") != "")
        .withColumns({**surviving_values(policy), **_initial_lineage()})
        .select("reference_id", *LINEAGE_COLUMNS, *policy.attributes)
    )
    return (
        merged
        if assigned_ids is None
        else merged.unionByName(
            build_singleton_masters(
                records, explode_pair_ids(pairs).union(assigned_ids), policy
            )
        )
    )


def build_singleton_masters(
    records: DataFrame, assigned_ids: DataFrame, policy: Policy
) -> DataFrame:
    """Build a singleton master, without a master_id, for each record whose id is not in `assigned_ids`."""
    singletons = as_references(
        IdSet(assigned_ids.select("id").dropna()).outside(records), policy
    )
    return singletons.withColumns(
        {name: F.lit(None).cast("string") for name in LINEAGE_COLUMNS}
    )


def masters_to_records(
    masters: DataFrame, records: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Convert masters to records, using reference_id as the id.

    If the rules compare columns that masters do not store, a master gets one row per distinct set of member values.
    """
    if missing_columns := _get_missing_rule_columns(masters, records, rules):
        member_values = (
            members(masters, "reference_id")
            .join(records.select("id", *missing_columns), "id")
            .drop("id")
            .distinct()
        )
        masters = masters.join(member_values, "reference_id")
    return masters.withColumnRenamed("reference_id", "id")


def _get_missing_rule_columns(
    masters: DataFrame, records: DataFrame, rules: Sequence[MatchRule]
) -> list[str]:
    return [
        name
        for name in compared_columns(rules)
        if name in records.columns and name not in masters.columns
    ]


def find_master_matches(
    masters: DataFrame,
    records: DataFrame,
    new_records: DataFrame,
    rules: Sequence[MatchRule],
) -> DataFrame:
    """Return one row per master (its reference_id as matched_id_1), new record and rule they satisfy."""
    candidates = checkpoint(
        match_index.select_candidate_records(
            masters_to_records(masters, records, rules), new_records, rules
        )
    )
    matches = find_matches_between(candidates, new_records, rules).select(
        *MATCH_COLUMNS
    )
    return (
        matches.distinct()
        if _get_missing_rule_columns(masters, records, rules)
        else matches
    )


def merge_into_masters(
    masters: DataFrame,
    matches: DataFrame,
    records: DataFrame,
    policy: Policy,
    *,
    grow_singletons: bool = False,
) -> DataFrame:
    """Merge matches into their masters and return only those masters. The rest are scanned but not shuffled.

    A singleton takes values from a matched record, but adds it as a member only if `grow_singletons` is set.
    """
    matched_records = IdSet(matches.select("matched_id_2")).inside(records)
    winning_matches = MeasuredTable(
        select_winning_matches(
            matches.select(*MATCH_COLUMNS),
            matched_records,
            policy,
            *_lineage_aggregates(),
        )
    )
    if not winning_matches.is_small:
        masters = IdSet(winning_matches.rows.select("reference_id")).inside(
            masters, "reference_id"
        )
    merged_columns = {**surviving_values(policy), **_extended_lineage(grow_singletons)}
    return (
        masters.join(winning_matches.join_side, "reference_id")
        .withColumns(merged_columns)
        .select(masters.columns)
    )


def refresh_master_attributes(
    masters: DataFrame, records: DataFrame, policy: Policy
) -> DataFrame:
    """Recompute each master's attributes from its members' current values, leaving memberships unchanged."""
    memberships = checkpoint(members(masters, "reference_id"))
    member_records = checkpoint(filter_by_keys(records, memberships.select("id")))
    pairs = (
        memberships.filter(F.col("id") != F.col("reference_id"))
        .select("reference_id", "id")
        .toDF(*PAIR_COLUMNS)
    )
    return (
        masters.drop(*policy.attributes)
        .join(as_references(member_records, policy), "reference_id")
        .join(
            select_winning_matches(pairs, member_records, policy),
            "reference_id",
            "left",
        )
        .withColumns(surviving_values(policy))
        .select(masters.columns)
    )


def numbered(added_masters: DataFrame, last_id: int) -> DataFrame:
    """Assign master_ids after `last_id`: merged masters first, then singletons, each ordered by reference_id."""
    return number_by_id(
        added_masters,
        F.col("merged_ids").isNull(),
        "reference_id",
        "master_id",
        last_id,
    )


def diff_masters(
    stored: DataFrame, rebuilt: DataFrame, policy: Policy, last_id: int
) -> DataFrame:
    """Return the changed masters with a `change` column. Deleted masters retain their stored values.

    Stored masters keep their master_id. Inserted masters get ids after `last_id`, in reference_id order.
    """
    values = F.struct(*LINEAGE_COLUMNS, *policy.attributes)
    old, new = F.col("old"), F.col("new")
    changes = checkpoint(
        stored.select("master_id", "reference_id", values.alias("old"))
        .join(
            rebuilt.select("reference_id", values.alias("new")), "reference_id", "full"
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "master_id",
            "reference_id",
            F.inline(F.array(F.coalesce(new, old))),
            F.when(old.isNull(), INSERTED)
            .when(new.isNull(), DELETED)
            .otherwise(UPDATED)
            .alias("change"),
        )
    )
    is_new = F.col("change") == INSERTED
    inserted = changes.filter(is_new).drop("master_id")
    return changes.filter(~is_new).unionByName(
        number_rows(inserted, ["reference_id"], "master_id", last_id)
    )


def directory(pairs: DataFrame, records: DataFrame, policy: Policy) -> DataFrame:
    """Build the initial cycle's masters without lineage. `deciding_pairs` is sufficient input."""
    merged = build_golden_values(pairs, records, policy).withColumn(
        "_alone", F.lit(False)
    )
    singletons = (
        build_singleton_masters(records, explode_pair_ids(pairs), policy)
        .drop(*LINEAGE_COLUMNS)
        .withColumn("_alone", F.lit(True))
    )
    return number_rows(
        merged.unionByName(singletons), ["_alone", "reference_id"], "master_id"
    ).drop("_alone")


def _with_old_values(
    masters: DataFrame, before: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add each master's attributes from `before` as the struct `_old`. Unmatched rows of `before` are not shuffled."""
    previous_masters = IdSet(masters.select("master_id")).inside(before, "master_id")
    return masters.join(
        previous_masters.select("master_id", F.struct(*attributes).alias("_old")),
        "master_id",
        "left",
    )


def diff_attributes(
    before: DataFrame, after: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per master in `after` and attribute that differs from `before`, with values cast to strings."""
    old = F.col("_old")
    attribute_rows = [
        {
            "attribute": name,
            "old_value": old[name].cast("string"),
            "new_value": F.col(name).cast("string"),
        }
        for name in attributes
    ]
    return (
        _with_old_values(after, before, attributes)
        .select(
            "master_id",
            F.when(old.isNull(), INSERTED).otherwise(UPDATED).alias("change"),
            inline_rows(attribute_rows),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("master_id", "attribute", "change", "old_value", "new_value")
    )


def build_scd2_versions(
    current: DataFrame | None, masters: DataFrame, attributes: Sequence[str], cycle: int
) -> DataFrame:
    """Apply SCD Type 2 changes to `current`, closing a master's version and opening a new one if attributes changed."""
    versions = masters.select(
        "master_id",
        F.lit(cycle).alias("from_cycle"),
        F.lit(None).cast("int").alias("to_cycle"),
        "reference_id",
        *attributes,
    )
    if current is None:
        return versions
    has_changed = ~F.col("_old").eqNullSafe(F.struct(*attributes))
    new_versions = checkpoint(
        _with_old_values(versions, current, attributes).filter(has_changed).drop("_old")
    )
    changed_ids = IdSet(new_versions.select("master_id").dropna())
    closed_versions = changed_ids.inside(current, "master_id").withColumn(
        "to_cycle", F.lit(cycle)
    )
    return new_versions.unionByName(closed_versions).unionByName(
        changed_ids.outside(current, "master_id")
    )
