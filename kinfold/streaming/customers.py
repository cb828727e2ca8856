"""Streaming jobs for customer records and review decisions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold.jobs import job
from kinfold.model import CUSTOMER, MATCH_COLUMNS, PAIR_COLUMNS
from kinfold.operators import loading, match_index, review
from kinfold.operators.blocks import Blocks, generate_block_pairs, with_side_flags
from kinfold.operators.matching import (
    block_members,
    union_with_side_flags,
    find_matches,
    order_pair_ids,
    to_match_pairs,
)
from kinfold.operators.partners import find_max_id_partners, count_partners
from kinfold.plans.resolution import Resolution, load_customers
from kinfold.policies import CUSTOMERS
from kinfold.rules import MatchRule, rule_set
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint
from kinfold.sources.warehouse import Transaction, Warehouse
from kinfold.streaming.replay import union_deliveries, replay_as_streams
from kinfold.streaming.sinks import (
    build_warehouse_writer,
    latest_versions,
    quarantine_blank_keys,
    upsert_combined,
)

CURRENT_CUSTOMERS = "current_customers"
MASTER_INDEX = "master_index"
ARRIVAL_MATCHES = "arrival_matches"
SEEN_CUSTOMERS = "seen_customers"
DUPLICATE_ALERTS = "duplicate_alerts"
REVIEWED_MATCHES = "reviewed_matches"


def upsert_customers(
    batch: DataFrame,
    change: Transaction,
    combine: Callable[[DataFrame, DataFrame], DataFrame] = latest_versions,
) -> DataFrame:
    """Upsert a cleansed batch of customers and return their current versions, as selected by `combine`."""
    valid_rows = quarantine_blank_keys(change, batch, CURRENT_CUSTOMERS, CUSTOMER.key)
    versions = valid_rows.withColumn("version_count", F.lit(1))
    return upsert_combined(change, CURRENT_CUSTOMERS, versions, ["id"], combine)


def keep_customers_current(warehouse: Warehouse, staged: DataFrame) -> DataStreamWriter:
    """Upsert the latest cleansed version of each staged customer. The stream needs a numeric `delivery` column."""
    return build_warehouse_writer(
        loading.cleanse(staged), warehouse, CURRENT_CUSTOMERS, upsert_customers
    )


@job
def stream_cleanse_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both deliveries and return the current version of each customer. Late data is never dropped."""
    warehouse = replay_as_streams(
        Warehouse(spark),
        keep_customers_current,
        union_deliveries(Inputs(spark, folder), CUSTOMER),
    )
    return warehouse.read(CURRENT_CUSTOMERS).select(
        *CUSTOMER.staging_schema.names, "version_count"
    )


def recognise_arrivals(
    warehouse: Warehouse,
    staged: DataFrame,
    masters: DataFrame,
    rules: Sequence[MatchRule] = CUSTOMERS.rules,
) -> DataStreamWriter:
    """Append each incoming customer's count of matching masters, highest matching master id and matched rules.

    The masters are indexed once, on the first run. Each batch is compared only with masters that share an index key.
    """
    if not warehouse.has(MASTER_INDEX):
        warehouse.save(
            MASTER_INDEX,
            match_index.build_match_index(
                masters.withColumnRenamed("master_id", "id"), rules
            ),
        )

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        batch = checkpoint(batch)
        candidates = checkpoint(
            match_index.find_index_candidates(
                warehouse.read(MASTER_INDEX),
                match_index.build_match_index(batch, rules),
            )
        )
        blocks = Blocks(
            block_members(union_with_side_flags(candidates, batch, rules), rules)
        )
        match_counts = (
            count_partners(blocks, rules, one_table=False).groupBy("id").sum("partners")
        )
        match_results = (
            batch.select("id")
            .join(match_counts.toDF("id", "master_count"), "id", "left")
            .join(
                find_max_id_partners(blocks, rules).withColumnRenamed(
                    "partner_id", "master_id"
                ),
                "id",
                "left",
            )
        )
        change.append(ARRIVAL_MATCHES, match_results.fillna({"master_count": 0}))

    return build_warehouse_writer(
        loading.cleanse(staged).dropna(subset=[CUSTOMER.key]),
        warehouse,
        ARRIVAL_MATCHES,
        process_batch,
    )


@job
def stream_match_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Match each customer row of the later delivery, on arrival, against the first cycle's golden records."""
    build_writer = partial(
        recognise_arrivals, masters=Resolution.of_customers(spark, folder).masters
    )
    return replay_as_streams(
        Warehouse(spark), build_writer, Inputs(spark, folder).staged_later(CUSTOMER)
    ).read(ARRIVAL_MATCHES)


def raise_duplicate_alerts(
    warehouse: Warehouse,
    staged: DataFrame,
    rules: Sequence[MatchRule] = CUSTOMERS.numbered(1, 2, 3),
) -> DataStreamWriter:
    """Append one alert per matching pair, in the batch where the pair's second record arrives."""

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        incoming = change.append(SEEN_CUSTOMERS, batch)
        candidates = match_index.find_index_candidates(
            warehouse.read(SEEN_CUSTOMERS, if_absent=batch.schema), incoming
        )
        records = with_side_flags(candidates, right=False).unionByName(
            with_side_flags(incoming.drop(match_index.INDEX_KEYS_COLUMN))
        )
        members = block_members(records, rules, ["created_date"])
        alerts = (
            to_match_pairs(generate_block_pairs(members))
            .filter(F.col("matched_id_1") != F.col("matched_id_2"))
            .groupBy(*order_pair_ids(*PAIR_COLUMNS))
            .agg(
                rule_set(rules).alias("rule_set"),
                F.max(F.greatest("created_date_1", "created_date_2")).alias("known_at"),
            )
        )
        change.append(DUPLICATE_ALERTS, alerts)

    indexed_stream = match_index.build_match_index(
        loading.get_initial_load_rows(staged, CUSTOMER.key), rules, "created_date"
    )
    return build_warehouse_writer(
        indexed_stream, warehouse, DUPLICATE_ALERTS, process_batch
    )


@job
def stream_duplicate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the first customer delivery and return the pairs that satisfy an exact-match rule."""
    warehouse = replay_as_streams(
        Warehouse(spark), raise_duplicate_alerts, Inputs(spark, folder).staged(CUSTOMER)
    )
    return warehouse.read(DUPLICATE_ALERTS)


def open_review(warehouse: Warehouse, matches: DataFrame) -> None:
    """Initialize the review table that `apply_decisions` updates. Each match must list the smaller id first."""
    review_defaults = {
        "to_be_merged": F.lit(True),
        "last_decided_at": F.lit(None).cast("timestamp_ntz"),
    }
    warehouse.save(
        REVIEWED_MATCHES, matches.select(*MATCH_COLUMNS).withColumns(review_defaults)
    )


def apply_decisions(warehouse: Warehouse, decisions: DataFrame) -> DataStreamWriter:
    """Update the review status of the stored matches from a stream of rejections."""

    def apply_rejections(stored: DataFrame, rejections: DataFrame) -> DataFrame:
        updates = {
            "to_be_merged": F.col("to_be_merged") & F.col("decided_at").isNull(),
            "last_decided_at": F.greatest("last_decided_at", "decided_at"),
        }
        return (
            stored.join(rejections, list(MATCH_COLUMNS), "left")
            .withColumns(updates)
            .select(stored.columns)
        )

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        rejections = (
            batch.dropna(subset=list(review.DECISION_COLUMNS))
            .groupBy(*order_pair_ids("reference_id", "matched_id"), "rule_number")
            .agg(F.max("decided_at").alias("decided_at"))
        )
        upsert_combined(
            change,
            REVIEWED_MATCHES,
            checkpoint(rejections),
            MATCH_COLUMNS,
            apply_rejections,
        )

    return build_warehouse_writer(decisions, warehouse, REVIEWED_MATCHES, process_batch)


def get_review_backlog(warehouse: Warehouse) -> DataFrame:
    """Count the open and rejected matches per reference record, as of the last batch."""
    is_open = F.col("to_be_merged")
    return (
        warehouse.read(REVIEWED_MATCHES)
        .groupBy(F.col("matched_id_1").alias("reference_id"))
        .agg(
            F.count_if(is_open).alias("open_rows"),
            F.count_if(~is_open).alias("rejected_rows"),
            F.count_distinct(F.when(is_open, F.col("matched_id_2"))).alias(
                "open_customers"
            ),
            F.max("last_decided_at").alias("last_decided_at"),
        )
    )


@job
def stream_review_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all review decisions and return the remaining backlog per reference record."""
    warehouse = Warehouse(spark)
    open_review(warehouse, find_matches(load_customers(spark, folder), CUSTOMERS.rules))
    return get_review_backlog(
        replay_as_streams(warehouse, apply_decisions, Inputs(spark, folder).decisions())
    )
