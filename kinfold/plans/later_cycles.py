"""Incremental cycles: match new customers against the golden records and relink sales to their masters."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import timestamp_ntz_literal, inline_rows
from kinfold.functions.text import words
from kinfold.jobs import job
from kinfold.model import CUSTOMER, MATCH_COLUMNS, PAIR_COLUMNS, SALES, Entity
from kinfold.operators import loading, masters
from kinfold.operators.copies import collapse_exact_duplicates
from kinfold.operators.linking import LINKED_SALE_COLUMNS
from kinfold.operators.lookup import Lookup
from kinfold.operators.matching import find_matches, find_matches_between
from kinfold.plans.cycle import LINKED_SALES, Cycle
from kinfold.plans.golden import MASTER_COLUMNS, run_first_customer_cycle
from kinfold.plans.resolution import Resolution
from kinfold.policies import CUSTOMERS, THOROUGH_CUSTOMER_CONFIG, Policy
from kinfold.rules import rule_set, build_similarity_rule
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint
from kinfold.sources.warehouse import Warehouse

# In three-cycle jobs, incremental rows updated before this cutoff go to cycle 2 and the rest to cycle 3.
THIRD_CYCLE_START = datetime(2024, 11, 15)

NAME_COLUMNS = ("first_name", "last_name")


def load_new_customers(inputs: Inputs, existing: DataFrame) -> DataFrame:
    """Return the cleansed customer rows that an incremental load would add to `existing`."""
    delta, _ = loading.split_by_watermark(
        inputs.staged_later(CUSTOMER), existing, CUSTOMER.key
    )
    return delta.filter(F.col("outcome") == loading.LOADED).drop("outcome")


def _run_second_customer_cycle(
    warehouse: Warehouse, folder: str, **options
) -> Warehouse:
    inputs = Inputs(warehouse.spark, folder)
    Cycle(warehouse, 2).master(
        CUSTOMERS, inputs.staged_later(CUSTOMER), inputs.decisions(), **options
    )
    return warehouse


def change_type_in_cycle(cycle_number: int) -> Column:
    """Return a column that labels each stored master as inserted, updated or kept in the given cycle."""
    is_inserted = F.col("created_cycle") == cycle_number
    is_updated = F.col("updated_cycle") == cycle_number
    return (
        F.when(is_inserted, masters.INSERTED)
        .when(is_updated, masters.UPDATED)
        .otherwise(masters.KEPT)
        .alias("change")
    )


def with_sale_counts(golden_records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `sale_count`, the number of sales linked to each master_id."""
    sale_counts = (
        warehouse.read(LINKED_SALES)
        .groupBy(F.col("customer_master_id").alias("master_id"))
        .count()
    )
    return golden_records.join(sale_counts, "master_id", "left").select(
        *golden_records.columns, F.zeroifnull("count").alias("sale_count")
    )


def _build_second_cycle_masters(
    spark: SparkSession, folder: str, **options: bool
) -> DataFrame:
    warehouse = _run_second_customer_cycle(
        run_first_customer_cycle(spark, folder), folder, **options
    )
    return warehouse.read(CUSTOMERS.master_table).select(
        *MASTER_COLUMNS, change_type_in_cycle(2)
    )


@job
def find_delta_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second cycle's matches between golden records and new customers, after review."""
    warehouse = _run_second_customer_cycle(
        run_first_customer_cycle(spark, folder), folder, stop_after="review"
    )
    return (
        warehouse.read(CUSTOMERS.match_table)
        .filter(F.col("cycle") == 2)
        .select(*MATCH_COLUMNS, "to_be_merged")
    )


@job
def merge_delta_into_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer master after the second cycle. A new customer matching a singleton is also a singleton."""
    return _build_second_cycle_masters(spark, folder)


@job
def merge_delta_keeping_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer master after a second cycle that adds matched records to singletons as members."""
    return _build_second_cycle_masters(spark, folder, grow_singletons=True)


@job
def merge_edited_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer master after a second cycle that propagates edits to masters and rematches them."""
    return _build_second_cycle_masters(spark, folder, replace_edited=True)


@job
def master_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the golden values added or updated in the second cycle as a change feed for downstream systems."""
    warehouse = run_first_customer_cycle(spark, folder)
    before = warehouse.read(CUSTOMERS.master_table)
    after = _run_second_customer_cycle(warehouse, folder).read(CUSTOMERS.master_table)
    changes = masters.diff_attributes(
        before, after.filter(F.col("updated_cycle") == 2), CUSTOMERS.attributes
    )
    with warehouse.change() as transaction:
        return transaction.replace(
            "customer_master_feed", changes, "cycle 2", only=["cycle 2"]
        )


@job
def duplicate_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of golden records that still match each other after the second cycle."""
    golden_records = _build_second_cycle_masters(spark, folder).withColumns(
        {
            "id": F.col("reference_id"),
            "is_new": (F.col("change") == masters.INSERTED).cast("int"),
        }
    )
    pairs = checkpoint(
        find_matches(golden_records, CUSTOMERS.rules, ["is_new"])
        .groupBy(
            *PAIR_COLUMNS, (F.col("is_new_1") + F.col("is_new_2")).alias("new_masters")
        )
        .agg(rule_set(CUSTOMERS.rules).alias("rule_set"))
    )
    overlapping_pairs = masters.find_overlapping_masters(
        pairs, golden_records
    ).withColumn("shares_member", F.lit(True))
    return pairs.join(overlapping_pairs, list(PAIR_COLUMNS), "left").select(
        F.col("matched_id_1").alias("reference_id_1"),
        F.col("matched_id_2").alias("reference_id_2"),
        "rule_set",
        F.col("shares_member").isNotNull().alias("shares_member"),
        "new_masters",
    )


@job
def nearest_masters(
    spark: SparkSession, folder: str, count: int = 3, least_score: float = 0.6
) -> DataFrame:
    """Return the top `count` golden records by name similarity for each new customer, including near misses."""
    resolution = Resolution.of_customers(spark, folder)
    normalized_names = [words(F.col(name)).alias(name) for name in NAME_COLUMNS]
    new_customers = checkpoint(
        load_new_customers(Inputs(spark, folder), resolution.records)
        .select("id", *normalized_names)
        .dropna()
    )

    def select_top_candidates(
        df: DataFrame, partition_columns: list[str], *order_columns: str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*map(F.desc, order_columns))
        )
        return df.withColumn("candidate_rank", rank).filter(
            F.col("candidate_rank") <= count
        )

    # Identical names get identical scores, so score each new name once and keep only the highest master ids per name.
    golden_records = resolution.masters.select(
        F.col("master_id").alias("id"), *normalized_names
    ).dropna()
    candidates = checkpoint(
        select_top_candidates(golden_records, list(NAME_COLUMNS), "id").drop(
            "candidate_rank"
        )
    )
    rules = [build_similarity_rule(NAME_COLUMNS, least_score)]
    scored = find_matches_between(
        collapse_exact_duplicates(new_customers, NAME_COLUMNS),
        candidates,
        rules,
        [*NAME_COLUMNS, "score"],
    ).select(
        *(F.col(f"{name}_1").alias(name) for name in NAME_COLUMNS),
        F.col("matched_id_2").alias("master_id"),
        F.least("score_1", "score_2").alias("score"),
    )
    suggestions = (
        select_top_candidates(scored, list(NAME_COLUMNS), "score", "master_id")
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.collect_list(F.struct("candidate_rank", "master_id", "score")).alias(
                "suggestions"
            )
        )
    )
    return (
        Lookup(suggestions, *NAME_COLUMNS)
        .attach(new_customers, "inner")
        .select("id", F.inline("suggestions"))
    )


def run_two_cycles(
    spark: SparkSession, folder: str, policy: Policy = CUSTOMERS
) -> tuple[Warehouse, DataFrame]:
    """Run two full cycles and return the warehouse and a snapshot of the linked sales after the first."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    Cycle(warehouse, 1).run(
        inputs.staged(CUSTOMER), inputs.staged(SALES), inputs.decisions(), policy=policy
    )
    first_cycle_sales = warehouse.read(LINKED_SALES)
    Cycle(warehouse, 2).run(
        inputs.staged_later(CUSTOMER),
        inputs.staged_later(SALES),
        inputs.decisions(),
        policy=policy,
    )
    return warehouse, first_cycle_sales


@job
def upsert_linked_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linked sales after the second cycle, each with its previous master id."""
    warehouse, first_cycle_sales = run_two_cycles(spark, folder)
    previous_links = first_cycle_sales.select(
        "id", F.col("customer_master_id").alias("previous_master_id")
    )
    return (
        warehouse.read(LINKED_SALES)
        .join(previous_links, "id", "left")
        .select(*LINKED_SALE_COLUMNS, "previous_master_id")
    )


@job
def run_configured_cycles(
    spark: SparkSession,
    folder: str,
    config: Mapping[str, Any] = THOROUGH_CUSTOMER_CONFIG,
) -> DataFrame:
    """Return masters with sale counts after two full cycles using the extra cleansing and rules in `config`."""
    warehouse, _ = run_two_cycles(spark, folder, CUSTOMERS.configured(config))
    golden_records = warehouse.read(CUSTOMERS.master_table).select(
        *MASTER_COLUMNS, change_type_in_cycle(2)
    )
    return with_sale_counts(golden_records, warehouse)


@job
def sales_completion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sale's completion flag and cycle after two cycles. Sales with no customer yet stay incomplete."""
    warehouse, _ = run_two_cycles(spark, folder)
    return warehouse.read(SALES.name).select(
        "id", "customer_id", "mdm_complete", "completed_cycle"
    )


@job
def match_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every customer match from two completed cycles, with its cycle and its merge and rejection flags."""
    warehouse = _run_second_customer_cycle(
        run_first_customer_cycle(spark, folder), folder
    )
    return warehouse.read(CUSTOMERS.match_table).select(
        *MATCH_COLUMNS, "cycle", "to_be_merged", "is_rejected"
    )


def summarize_cycles(warehouse: Warehouse) -> DataFrame:
    """Count the rows in the warehouse tables by cycle and measure."""
    measures_by_table = {
        CUSTOMER.name: {
            "customers_loaded": F.col("loaded_cycle"),
            "customers_completed": F.col("completed_cycle"),
        },
        SALES.name: {
            "sales_loaded": F.col("loaded_cycle"),
            "sales_completed": F.col("completed_cycle"),
        },
        CUSTOMERS.match_table: {
            "matches_found": F.col("cycle"),
            "matches_rejected": F.when(F.col("is_rejected"), F.col("cycle")),
        },
        CUSTOMERS.master_table: {
            "masters_inserted": F.col("created_cycle"),
            "singletons_inserted": F.when(
                F.col("merged_ids").isNull(), F.col("created_cycle")
            ),
            "masters_last_updated": F.nullif("updated_cycle", "created_cycle"),
        },
    }
    events = (
        warehouse.read(table).select(
            inline_rows(
                {"cycle": cycle, "measure": name} for name, cycle in measures.items()
            )
        )
        for table, measures in measures_by_table.items()
    )
    return (
        reduce(DataFrame.union, events)
        .dropna()
        .groupBy("cycle", "measure")
        .agg(F.count("*").alias("row_count"))
    )


@job
def cycle_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals for rows loaded, matched, rejected, merged and completed in each of two full cycles."""
    warehouse, _ = run_two_cycles(spark, folder)
    return summarize_cycles(warehouse)


def split_into_three_deliveries(
    inputs: Inputs, entity: Entity, third_start: datetime
) -> list[DataFrame]:
    delta = inputs.staged_later(entity)
    is_third_cycle = F.col("updated_date") >= timestamp_ntz_literal(third_start)
    return [
        inputs.staged(entity),
        delta.filter(~is_third_cycle),
        delta.filter(is_third_cycle),
    ]


@job
def resume_stopped_cycles(
    spark: SparkSession, folder: str, third_start: datetime = THIRD_CYCLE_START
) -> DataFrame:
    """Run three cycles, stopping and resuming the second, and return the masters with their sale counts."""
    inputs = Inputs(spark, folder)
    root = Warehouse(spark).root
    customer_batches, sales_batches = (
        split_into_three_deliveries(inputs, entity, third_start)
        for entity in (CUSTOMER, SALES)
    )
    for cycle_number, stop_after in (
        (1, "link"),
        (2, "merge"),
        (2, "link"),
        (3, "link"),
    ):
        cycle = Cycle(Warehouse(spark, root), cycle_number)
        cycle.run(
            customer_batches[cycle_number - 1],
            sales_batches[cycle_number - 1],
            inputs.decisions(),
            stop_after=stop_after,
        )
    warehouse = Warehouse(spark, root)
    golden_records = warehouse.read(CUSTOMERS.master_table).select(
        *MASTER_COLUMNS, "created_cycle", "updated_cycle"
    )
    return with_sale_counts(golden_records, warehouse)


@job
def master_history(
    spark: SparkSession, folder: str, third_start: datetime = THIRD_CYCLE_START
) -> DataFrame:
    """Return every version of each customer master over three cycles, with its validity range (SCD Type 2)."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    for cycle_number, customers in enumerate(
        split_into_three_deliveries(inputs, CUSTOMER, third_start), start=1
    ):
        cycle = Cycle(warehouse, cycle_number)
        cycle.master(CUSTOMERS, customers, inputs.decisions())
        history = cycle.record_history(CUSTOMERS)
    return history
