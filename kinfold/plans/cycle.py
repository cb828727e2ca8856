"""Run the MDM cycle over warehouse tables: load, match, review, merge, close, link.

Each step commits its tables and progress atomically, so a cycle can be interrupted at any point and resumed
from storage alone. Tables with a status flag are partitioned into open and done; later steps read and
rewrite only the open partition. Masters and linked sales are upserted, so later cycles write only changed rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kinfold.functions.columns import timestamp_ntz_literal
from kinfold.model import (
    CUSTOMER,
    LINEAGE_COLUMNS,
    PAIR_COLUMNS,
    SALES,
    TIMESTAMP_COLUMNS,
)
from kinfold.operators import loading, masters, review
from kinfold.operators.id_set import IdSet
from kinfold.operators.linking import LINKED_SALE_COLUMNS, master_of_key
from kinfold.operators.lookup import Lookup, filter_by_keys
from kinfold.operators.matching import find_matches
from kinfold.operators.numbering import highest
from kinfold.policies import CUSTOMERS, MASTER_SOURCE, Policy
from kinfold.rules import MatchRule, RuleError
from kinfold.session import run_concurrently
from kinfold.sources.scratch import checkpoint, checkpoint_with_count
from kinfold.sources.warehouse import Transaction, Warehouse

STEPS = ("load", "match", "review", "merge", "close", "link")
OPEN, DONE = "open", "done"
LINKED_SALES = "linked_sales"
CUSTOMER_KEYS = "customer_keys"

# Key templates for the warehouse's progress metadata, formatted with an entity or table name.
LAST_CLOSED_CYCLE_KEY = "last closed cycle of {}"
LINKED_CYCLE_KEY = "cycle of {} whose masters the stored keys follow"
LAST_EDIT_CYCLE_KEY = "last cycle with edits of {}"
FAILED_RULES_KEY = "rules that failed on {}"
SINGLETON_GROWTH_CYCLES_KEY = "cycles that let singletons of {} grow"
LAST_ID_KEY = "highest id ever given in {}"
LAST_SELF_MATCH_CYCLE_KEY = "last cycle that compared the records of {} with each other"

_log = logging.getLogger(__name__)


class CycleOrderError(RuntimeError):
    """Raised when a step is requested before a step it depends on has completed."""


def _partition(is_open: Column) -> Column:
    return F.when(is_open, OPEN).otherwise(DONE)


class Cycle:
    """A numbered MDM cycle over a warehouse. All its rows share one timestamp, `time`, which is restored on resume."""

    def __init__(
        self, warehouse: Warehouse, number: int = 1, time: datetime | None = None
    ) -> None:
        self.warehouse, self.number = warehouse, number
        stored_time = warehouse.progress(f"time of cycle {number}")
        self.time = (
            datetime.fromisoformat(stored_time)
            if stored_time
            else time or datetime.now(UTC).replace(tzinfo=None)
        )

    def run(
        self,
        customers: DataFrame,
        sales: DataFrame,
        decisions: DataFrame | None = None,
        *,
        policy: Policy = CUSTOMERS,
        stop_after: str = "link",
        **options: bool,
    ) -> None:
        """Run all pending steps for staged customers and sales. `options` are forwarded to `master`."""

        def load_sales() -> None:
            if not self.is_done(SALES.name, "load"):
                self.load(sales, SALES.name, SALES.key)

        run_concurrently(
            self.warehouse.spark,
            lambda: self.master(
                policy, customers, decisions, stop_after=stop_after, **options
            ),
            load_sales,
        )
        if stop_after == "link" and not self.is_done(SALES.name, "link"):
            self.link()

    def master(
        self,
        policy: Policy,
        staged: DataFrame,
        decisions: DataFrame | None = None,
        *,
        replace_edited: bool = False,
        grow_singletons: bool = False,
        skip_failed_rules: bool = False,
        stop_after: str = "close",
    ) -> None:
        """Process one entity from staging to its master table, skipping completed steps."""
        entity = policy.entity
        actions = {
            "load": lambda: self.load(
                staged,
                entity.name,
                entity.key,
                policy.forms,
                replace_edited=replace_edited,
            ),
            "match": lambda: self.match(policy),
            "merge": lambda: self.merge(
                policy,
                grow_singletons=grow_singletons,
                skip_failed_rules=skip_failed_rules,
            ),
            "close": lambda: self.close(policy),
        }
        if decisions is not None:
            actions["review"] = lambda: self.review(policy, decisions)
        for step in STEPS[: STEPS.index(stop_after) + 1]:
            should_run = (
                not self.is_done(entity.name, step)
                or step == "match"
                and self.failed_rules(entity.name)
            )
            if step in actions and should_run:
                actions[step]()

    def is_done(self, table: str, step: str) -> bool:
        return self._position(table) >= (self.number, STEPS.index(step))

    def noted(self, key_template: str, table: str, default: Any = 0) -> Any:
        return self.warehouse.progress(key_template.format(table), default)

    def load(
        self,
        staged: DataFrame,
        table: str,
        key: str,
        formats: Mapping[str, str] | None = None,
        *,
        replace_edited: bool = False,
    ) -> DataFrame:
        """Cleanse a staging table, standardize it with `formats`, and append the rows past the production watermarks.

        Rows with a blank business key or an existing id are quarantined; with `replace_edited` the latter
        overwrite the stored row and are reprocessed. Returns every staged row with its outcome.
        """
        incremental, stale = loading.split_by_watermark(
            staged, self._stored(table), key
        )
        is_accepted = F.col("outcome").isin(
            [loading.LOADED, loading.ID_CONFLICT]
            if replace_edited
            else [loading.LOADED]
        )
        accepted = loading.standardize(
            incremental.filter(is_accepted), formats or {}
        ).select(
            *staged.columns,
            F.lit(False).alias("mdm_complete"),
            F.lit(self.number).alias("loaded_cycle"),
            F.lit(None).cast("int").alias("completed_cycle"),
        )
        quarantine_table = f"{table}_quarantine"
        rejected = (
            incremental.filter(~is_accepted)
            .join(
                self.warehouse.read(quarantine_table, if_absent=incremental.schema),
                ["id", *TIMESTAMP_COLUMNS],
                "left_anti",
            )
            .select(incremental.columns)
        )

        def write_accepted() -> None:
            if replace_edited and self.warehouse.has(table):
                txn.upsert(table, accepted, ["id"], OPEN)
                txn.progress[LAST_EDIT_CYCLE_KEY.format(table)] = self.number
            else:
                txn.append(table, accepted, OPEN)

        with self.step(table, "load") as txn:
            run_concurrently(
                staged.sparkSession,
                write_accepted,
                lambda: txn.append(quarantine_table, rejected),
            )
        return incremental.union(stale)

    def match(self, policy: Policy) -> None:
        """Append this cycle's candidate matches to the match history.

        If no masters exist, records are compared with each other. Otherwise masters containing an edited record are
        refreshed, and unprocessed records are compared with all masters they do not already belong to.

        A failed rule is logged and stored with its error; the other rules' matches are kept. Call again to retry it.
        """
        entity_name = policy.entity.name
        is_retry = self.is_done(policy.entity.name, "match")
        rules = (
            policy.numbered(*self.failed_rules(entity_name))
            if is_retry
            else policy.rules
        )
        if not rules:
            return
        records = self.warehouse.read(entity_name)
        pending = self.warehouse.read(entity_name, [OPEN])
        first_id = self._last_id(policy.match_table, "id") + 1
        is_initial = not self.last_master_id(policy)
        has_edits = not is_initial and self.noted(
            LAST_EDIT_CYCLE_KEY, entity_name
        ) > self.noted(LAST_CLOSED_CYCLE_KEY, entity_name)
        refreshed = self._refresh_masters(policy) if has_edits else None

        def apply_rules(rules: Sequence[MatchRule]) -> DataFrame:
            if is_initial:
                return find_matches(records, rules)
            matches = masters.find_master_matches(
                self.warehouse.read(policy.master_table), records, pending, rules
            )
            if refreshed is None:
                return matches
            memberships = masters.members(refreshed, "reference_id").toDF(
                *reversed(PAIR_COLUMNS)
            )
            return matches.join(memberships, list(PAIR_COLUMNS), "left_anti")

        def write_matches(matches: DataFrame) -> None:
            history_rows = matches.select(
                (F.monotonically_increasing_id() + first_id).alias("id"),
                *PAIR_COLUMNS,
                "rule_number",
                F.lit(True).alias("to_be_merged"),
                F.lit(False).alias("is_rejected"),
                F.lit(self.number).alias("cycle"),
                timestamp_ntz_literal(self.time).alias("created_date"),
            )
            observation = Observation()
            txn.append(
                policy.match_table,
                history_rows.observe(observation, F.max("id").alias("last")),
                OPEN,
            )
            txn.progress[LAST_ID_KEY.format(policy.match_table)] = (
                observation.get.get("last") or first_id - 1
            )
            if is_initial:
                txn.progress[LAST_SELF_MATCH_CYCLE_KEY.format(entity_name)] = (
                    self.number
                )

        with self.step(entity_name, "match") as txn:
            failed = []
            try:
                write_matches(apply_rules(rules))
            except (RuleError, PySparkException, Py4JJavaError):
                matches_by_rule = dict(
                    self._rule_by_rule(entity_name, rules, apply_rules, txn)
                )
                failed = [
                    rule.number for rule in rules if rule.number not in matches_by_rule
                ]
                if matches_by_rule:
                    write_matches(
                        reduce(DataFrame.unionByName, matches_by_rule.values())
                    )
            # Reset progress to the match step, because matches added by a retry also need review.
            txn.progress |= {
                FAILED_RULES_KEY.format(entity_name): failed,
                entity_name: (self.number, "match"),
            }

    def failed_rules(self, table: str) -> list[int]:
        """Return the numbers of this cycle's failed rules, whose matches would be missing from the pending merge."""
        is_pending = self.is_done(table, "match") and not self.is_done(table, "merge")
        return self.noted(FAILED_RULES_KEY, table, []) if is_pending else []

    def review_view(self, policy: Policy) -> DataFrame:
        """Return the open matches for data steward review and register them as temp view `<entity>_match_review`."""
        entity = policy.entity
        columns = [*entity.columns[1:], entity.key, *TIMESTAMP_COLUMNS]
        matches = self.warehouse.read(policy.match_table, [OPEN])
        review_sheet = review.build_review_sheet(
            matches, self.warehouse.read(entity.name), columns
        )
        review_sheet.createOrReplaceTempView(f"{entity.name}_match_review")
        return review_sheet

    def review(self, policy: Policy, decisions: DataFrame) -> DataFrame:
        """Exclude rejected matches from the merge. Stores and returns the outcome of each decision."""
        entity_name = policy.entity.name
        history = self.warehouse.read(policy.match_table)
        reviewed = review.mark_decided(
            self.warehouse.read(policy.match_table, [OPEN]).drop("is_rejected"),
            decisions,
        )
        with self.step(entity_name, "review") as txn:
            outcomes, _ = run_concurrently(
                self.warehouse.spark,
                lambda: txn.replace(
                    f"{entity_name}_decision_outcomes",
                    review.locate_decisions(decisions, history),
                ),
                lambda: self._replace_open_matches(
                    txn, policy, reviewed, ~F.col("is_rejected")
                ),
            )
        return outcomes

    def merge(
        self,
        policy: Policy,
        *,
        grow_singletons: bool = False,
        skip_failed_rules: bool = False,
    ) -> None:
        """Merge all open matches into the master table and create a singleton master for each remaining record.

        Raises `CycleOrderError` if a rule has failed, unless `skip_failed_rules` allows merging without its matches.
        """
        entity_name = policy.entity.name
        if self.is_done(entity_name, "merge"):
            return
        self.require(entity_name, "match")
        if not skip_failed_rules:
            self._require_all_rules(entity_name)
        with self.step(entity_name, "merge") as txn:
            matches = self.warehouse.read(policy.match_table, [OPEN])
            self._merge(
                txn, policy, matches, place_all=True, grow_singletons=grow_singletons
            )
            if grow_singletons:
                txn.progress[SINGLETON_GROWTH_CYCLES_KEY.format(entity_name)] = [
                    *self.noted(SINGLETON_GROWTH_CYCLES_KEY, entity_name, []),
                    self.number,
                ]

    def merge_chosen(self, policy: Policy, requests: DataFrame) -> DataFrame:
        """Merge only the requested reference records and close the open matches that have them on either side.

        Returns reference_id, status ('merged' or 'not_found') and closed_matches for each request. A match
        between two merged references is counted under the smaller reference_id.
        """
        self._require_all_rules(policy.entity.name)
        requests = requests.select("reference_id").dropna().distinct()
        open_matches = self.warehouse.read(policy.match_table, [OPEN])
        requested_matches = open_matches.join(
            requests.toDF("matched_id_1"), "matched_id_1", "left_semi"
        )
        merged_ids = Lookup(
            requested_matches.select(F.col("matched_id_1").alias("served")).distinct(),
            "served",
        )
        for side in PAIR_COLUMNS:
            side_ids = merged_ids.join_side.toDF(f"_served_{side}")
            open_matches = open_matches.join(
                side_ids, F.col(side) == F.col(f"_served_{side}"), "left"
            )
        closed_by = F.least(*(f"_served_{side}" for side in PAIR_COLUMNS))
        with self.step(policy.entity.name, "match") as txn:
            self._merge(txn, policy, requested_matches, place_all=False)
            self._replace_open_matches(txn, policy, open_matches, closed_by.isNull())
        counts = open_matches.groupBy(closed_by.alias("reference_id")).agg(
            F.count("*").alias("closed_matches")
        )
        return requests.join(counts, "reference_id", "left").select(
            "reference_id",
            F.when(F.col("closed_matches").isNull(), "not_found")
            .otherwise("merged")
            .alias("status"),
            F.coalesce("closed_matches", F.lit(0)).alias("closed_matches"),
        )

    def close(self, policy: Policy) -> None:
        """After a merge, archive the merged matches and mark all records complete, since each now has a master."""
        entity_name = policy.entity.name
        if self.is_done(entity_name, "close"):
            return
        self.require(entity_name, "merge")
        merged = self.warehouse.read(policy.match_table, [OPEN]).withColumn(
            "to_be_merged", F.lit(False)
        )
        with self.step(entity_name, "close") as txn:
            run_concurrently(
                self.warehouse.spark,
                lambda: txn.replace(policy.match_table, merged, DONE, only=[OPEN]),
                lambda: self._complete(
                    txn,
                    entity_name,
                    self.warehouse.read(entity_name, [OPEN]),
                    F.lit(True),
                ),
            )
            txn.progress[LAST_CLOSED_CYCLE_KEY.format(entity_name)] = self.number

    def mark_complete(self, table: str) -> None:
        """Mark all rows of a production table as processed, e.g. when onboarding data that is already mastered."""
        with self.step(table, "load") as txn:
            self._complete(txn, table, self.warehouse.read(table, [OPEN]), F.lit(True))

    def link(self, reassigned_ids: DataFrame | None = None) -> None:
        """Upsert every sale that resolves to a golden customer into `LINKED_SALES`, and mark it complete.

        `CUSTOMER_KEYS` maps each key to its master. Completed sales are rewritten only if that mapping changed.
        If given, `reassigned_ids` must list every record that joined or left a master since the last link;
        only those records' keys are then recomputed.
        """
        spark = self.warehouse.spark
        read = self.warehouse.read
        changed_keys, pending = Lookup(
            self._moved_keys(reassigned_ids), CUSTOMER.key
        ), read(SALES.name, [OPEN])
        key_lookup = changed_keys
        is_initial = not self.warehouse.has(CUSTOMER_KEYS)
        if not is_initial:
            stored_keys = filter_by_keys(
                read(CUSTOMER_KEYS), pending.select(CUSTOMER.key)
            )
            key_lookup = Lookup(
                stored_keys.join(
                    changed_keys.join_side, CUSTOMER.key, "left_anti"
                ).union(changed_keys.rows),
                CUSTOMER.key,
            )
        pending, is_linked = (
            key_lookup.attach(pending),
            F.col("customer_master_id").isNotNull(),
        )

        def write_sales() -> None:
            # Write the flagged sales with their master id to avoid a second join for the linked sales.
            flagged = self._complete(
                txn, SALES.name, pending, is_linked, "customer_master_id"
            )
            if changed_keys.count and self.warehouse.has(LINKED_SALES):
                relinked = changed_keys.attach(
                    changed_keys.sift(read(SALES.name, [DONE]), CUSTOMER.key), "inner"
                )
                txn.upsert(LINKED_SALES, relinked.select(*LINKED_SALE_COLUMNS), ["id"])
            txn.append(
                LINKED_SALES, flagged.filter(is_linked).select(*LINKED_SALE_COLUMNS)
            )

        with self.step(SALES.name, "link") as txn:
            run_concurrently(
                spark,
                write_sales,
                lambda: txn.upsert(CUSTOMER_KEYS, changed_keys.rows, [CUSTOMER.key]),
            )
            txn.progress[LINKED_CYCLE_KEY.format(CUSTOMER.name)] = self.noted(
                LAST_CLOSED_CYCLE_KEY, CUSTOMER.name
            )

    def master_of_key(self, policy: Policy, *extra_columns: str) -> Lookup:
        """Return a lookup from business key to `<entity>_master_id` and the master's `extra_columns`."""
        return Lookup(self._master_of_key(policy, 0, *extra_columns), policy.entity.key)

    def last_master_id(self, policy: Policy) -> int:
        """Return the highest master_id ever assigned, so that ids are never reused."""
        return self._last_id(policy.master_table, "master_id")

    def stamped(self, df: DataFrame, policy: Policy) -> DataFrame:
        """Conform masters to the stored schema and add this cycle's audit columns, keeping any created_* values."""
        audit_columns = {"source_system": F.lit(MASTER_SOURCE)}
        for suffix, value in {
            "date": timestamp_ntz_literal(self.time),
            "cycle": F.lit(self.number),
        }.items():
            created = f"created_{suffix}"
            audit_columns |= {
                created: F.coalesce(created, value) if created in df.columns else value,
                f"updated_{suffix}": value,
            }
        with_audit = df.withColumns(audit_columns)
        if not self.warehouse.has(policy.master_table):
            return with_audit.select(
                "master_id",
                "reference_id",
                *LINEAGE_COLUMNS,
                *policy.attributes,
                *audit_columns,
            )
        empty_masters = self.warehouse.read(policy.master_table, [])
        return empty_masters.unionByName(with_audit, allowMissingColumns=True).select(
            empty_masters.columns
        )

    def record_history(self, policy: Policy) -> DataFrame:
        """Update the SCD Type 2 history of golden attributes through this cycle and return it."""
        self.require(policy.entity.name, "merge")
        table = f"{policy.master_table}_history"
        current = (
            self.warehouse.read(table, [OPEN]) if self.warehouse.has(table) else None
        )
        last_recorded_cycle = self.warehouse.progress(table, 0)
        if last_recorded_cycle < self.number:
            updated = self.warehouse.read(policy.master_table).filter(
                F.col("updated_cycle") > last_recorded_cycle
            )
            versions = masters.build_scd2_versions(
                current, updated, policy.attributes, self.number
            )
            with self.warehouse.change() as txn:
                txn.replace(
                    table, versions, _partition(F.col("to_cycle").isNull()), only=[OPEN]
                )
                txn.progress[table] = self.number
        return self.warehouse.read(table)

    def require(self, table: str, step: str) -> None:
        if not self.is_done(table, step):
            raise CycleOrderError(
                f"cycle {self.number} has not run its {step} step on {table}"
            )

    @contextmanager
    def step(self, table: str, step: str) -> Iterator[Transaction]:
        """Yield a transaction that atomically commits its writes and marks `step` done on `table` for this cycle."""
        last_cycle, last_step = self._position(table)
        if STEPS[last_step] == "merge" and step != "close":
            raise CycleOrderError(
                f"close cycle {last_cycle} on {table} first, or its matches would merge twice"
            )
        with self.warehouse.change() as txn:
            yield txn
            txn.progress[f"time of cycle {self.number}"] = self.time.isoformat()
            if not self.is_done(table, step):
                txn.progress[table] = (self.number, step)

    def _stored(self, table: str) -> DataFrame | None:
        return self.warehouse.read(table) if self.warehouse.has(table) else None

    def _last_id(self, table: str, column: str) -> int:
        last_id = self.noted(
            LAST_ID_KEY, table, None if self.warehouse.has(table) else 0
        )
        return (
            highest(self.warehouse.read(table), column) if last_id is None else last_id
        )

    def _position(self, table: str) -> tuple[int, int]:
        cycle_number, step = self.warehouse.progress(table, (0, STEPS[-1]))
        return cycle_number, STEPS.index(step)

    def _require_all_rules(self, table: str) -> None:
        if failed := self.failed_rules(table):
            raise CycleOrderError(
                f"rules {failed} failed on {table}; match again, or merge with skip_failed_rules"
            )

    def _refresh_masters(self, policy: Policy) -> DataFrame:
        """Propagate edits to the masters that contain the edited records, and return those masters."""
        entity_name = policy.entity.name
        stored_masters = self.warehouse.read(policy.master_table)
        memberships = filter_by_keys(
            masters.members(stored_masters, "master_id"),
            self.warehouse.read(entity_name, [OPEN]).select("id"),
        )
        refreshed = masters.refresh_master_attributes(
            filter_by_keys(stored_masters, memberships.select("master_id")),
            self.warehouse.read(entity_name),
            policy,
        )
        with self.step(entity_name, "load") as txn:
            # An edit can remove a key from a master, so the next link must recompute all keys.
            txn.progress[LINKED_CYCLE_KEY.format(entity_name)] = 0
            return txn.upsert(
                policy.master_table, self.stamped(refreshed, policy), ["master_id"]
            )

    def _merge(
        self,
        txn: Transaction,
        policy: Policy,
        matches: DataFrame,
        *,
        place_all: bool,
        grow_singletons: bool = False,
    ) -> None:
        """Merge matches into existing or new masters. With `place_all`, the remaining records become singletons."""
        entity_name = policy.entity.name
        table = policy.master_table
        pending = self.warehouse.read(entity_name, [OPEN])
        last_closed_cycle = self.noted(LAST_CLOSED_CYCLE_KEY, entity_name)
        assigned_ids = pending.select("id").limit(0)
        last_id = self.last_master_id(policy)
        if last_id:
            stored_masters = self.warehouse.read(table)
            updated = masters.merge_into_masters(
                stored_masters,
                matches,
                pending,
                policy,
                grow_singletons=grow_singletons,
            )
            updated = txn.upsert(table, self.stamped(updated, policy), ["master_id"])
            matches = matches.join(
                updated, matches["matched_id_1"] == updated["reference_id"], "left_anti"
            )
            # A pending record can only belong to a master written since the last cycle was closed.
            assigned_ids = masters.members(
                stored_masters.filter(F.col("updated_cycle") > last_closed_cycle).union(
                    updated
                )
            )
        if (
            not last_id
            or self.noted(LAST_SELF_MATCH_CYCLE_KEY, entity_name) > last_closed_cycle
        ):
            assigned_ids = assigned_ids.union(
                self.warehouse.read(entity_name, [DONE]).select("id")
            )
            inserts = masters.new_masters(
                matches,
                self.warehouse.read(entity_name),
                policy,
                assigned_ids if place_all else None,
            )
        else:
            inserts = masters.build_singleton_masters(
                pending if place_all else pending.limit(0), assigned_ids, policy
            )
        inserts, count = checkpoint_with_count(inserts)
        txn.append(table, self.stamped(masters.numbered(inserts, last_id), policy))
        txn.progress[LAST_ID_KEY.format(table)] = last_id + count

    def _master_of_key(
        self, policy: Policy, after_cycle: int, *extra_columns: str
    ) -> DataFrame:
        entity = policy.entity
        stored_masters = self.warehouse.read(policy.master_table)
        memberships = masters.members(
            stored_masters.filter(F.col("updated_cycle") > after_cycle),
            "master_id",
            *extra_columns,
        )
        records = self.warehouse.read(entity.name)
        if after_cycle:
            records = filter_by_keys(records, memberships.select("id"))
        return master_of_key(
            memberships, records, entity.key, f"{entity.name}_master_id", *extra_columns
        )

    def _master_of_keys_held_by(self, ids: DataFrame) -> DataFrame:
        records = self.warehouse.read(CUSTOMER.name).select("id", CUSTOMER.key)
        same_key_records = checkpoint(
            filter_by_keys(records, IdSet(ids).inside(records).select(CUSTOMER.key))
        )
        memberships = masters.members(
            self.warehouse.read(CUSTOMERS.master_table), "master_id"
        )
        affected_memberships = IdSet(same_key_records.select("id")).inside(memberships)
        return master_of_key(
            affected_memberships, same_key_records, CUSTOMER.key, "customer_master_id"
        )

    def _moved_keys(self, reassigned_ids: DataFrame | None) -> DataFrame:
        """Return new or changed key mappings. Only updated masters are checked, unless members were removed."""
        linked_cycle = self.noted(LINKED_CYCLE_KEY, CUSTOMER.name)
        if reassigned_ids is None:
            candidates = self._master_of_key(CUSTOMERS, linked_cycle)
        else:
            candidates = self._master_of_keys_held_by(reassigned_ids)
            linked_cycle = 0
        stored_keys = self.warehouse.read(
            CUSTOMER_KEYS, if_absent=candidates.schema
        ).toDF(CUSTOMER.key, "former")
        if linked_cycle or reassigned_ids is not None:
            candidates = checkpoint(candidates)
            stored_keys = filter_by_keys(stored_keys, candidates.select(CUSTOMER.key))
        new_id = F.col("customer_master_id")
        old_id = F.col("former")
        is_changed = old_id.isNull() | (
            new_id > old_id if linked_cycle else new_id != old_id
        )
        return (
            candidates.join(stored_keys, CUSTOMER.key, "left")
            .filter(is_changed)
            .drop(old_id)
        )

    def _rule_by_rule(
        self,
        entity_name: str,
        rules: Sequence[MatchRule],
        apply_rules: Callable[[Sequence[MatchRule]], DataFrame],
        txn: Transaction,
    ) -> Iterator[tuple[int, DataFrame]]:
        for rule in rules:
            try:
                yield rule.number, checkpoint(apply_rules([rule]))
            except (RuleError, PySparkException, Py4JJavaError) as error:
                _log.error("rule %s on %s failed: %s", rule.number, entity_name, error)
                failure = self.warehouse.spark.createDataFrame(
                    [(self.number, rule.number, str(error))],
                    "cycle int, rule_number int, error string",
                )
                txn.append(f"{entity_name}_rule_failures", failure)

    def _replace_open_matches(
        self, txn: Transaction, policy: Policy, matches: DataFrame, is_open: Column
    ) -> None:
        columns = self.warehouse.read(policy.match_table, []).columns
        flagged = matches.withColumn("to_be_merged", is_open).select(columns)
        txn.replace(
            policy.match_table, flagged, _partition(F.col("to_be_merged")), only=[OPEN]
        )

    def _complete(
        self,
        txn: Transaction,
        table: str,
        pending: DataFrame,
        is_complete: Column,
        *extra_columns: str,
    ) -> DataFrame:
        flags = {
            "mdm_complete": is_complete,
            "completed_cycle": F.when(is_complete, self.number),
        }
        flagged = pending.withColumns(flags).select(
            *self.warehouse.read(table, []).columns, *extra_columns
        )
        return txn.replace(
            table,
            flagged,
            _partition(~F.col("mdm_complete")),
            only=[OPEN],
            extra=extra_columns,
        )
