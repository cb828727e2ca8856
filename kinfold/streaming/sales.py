"""Streaming jobs for sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kinfold.functions.columns import sum_amounts
from kinfold.jobs import job
from kinfold.model import CUSTOMER, SALES
from kinfold.operators import loading
from kinfold.operators.importing import CheckedRecords, rejects_table
from kinfold.operators.linking import LINKED_SALE_COLUMNS
from kinfold.operators.lookup import Lookup, filter_by_keys
from kinfold.plans.resolution import Resolution
from kinfold.session import DEFAULT_SETTINGS, STATE_STORE_SETTING, run_concurrently
from kinfold.sources import deliveries
from kinfold.sources.folders import Folder
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import create_temp_folder, checkpoint, spool
from kinfold.sources.warehouse import Transaction, Warehouse
from kinfold.streaming.replay import (
    union_deliveries,
    run_available_now,
    in_waves,
    replay_as_streams,
)
from kinfold.streaming.sinks import (
    build_warehouse_writer,
    latest_versions,
    quarantine_blank_keys,
    upsert_combined,
)

IMPORTED_SALES = "imported_sales"
CURRENT_SALES = "current_linked_sales"
DAILY_REVENUE = "daily_revenue"
KNOWN_KEYS = "known_customer_keys"
WAITING_SALES = "waiting_sales"
RELEASED_SALES = "released_sales"


def watch_sales_inbox(warehouse: Warehouse, inbox: str) -> DataStreamWriter:
    """Validate, cleanse and append sales files as they land in the inbox."""
    spark = warehouse.spark
    Folder(spark, f"{inbox}/{SALES.name}").create()

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        validated = CheckedRecords(batch, SALES)
        files = validated.all_files(inbox)
        accepted = validated.accepted(files).select(
            F.struct("file_name", "file_id", "record_number").alias("source"),
            *SALES.columns,
        )
        cleansed = loading.cleanse(accepted).select("source.*", *SALES.columns)
        run_concurrently(
            spark,
            lambda: change.append(rejects_table(SALES), validated.rejected(files)),
            lambda: change.append(
                IMPORTED_SALES,
                quarantine_blank_keys(change, cleansed, IMPORTED_SALES, SALES.key),
            ),
        )

    records = deliveries.read_records(spark.readStream, inbox, SALES)
    return build_warehouse_writer(records, warehouse, IMPORTED_SALES, process_batch)


@job
def stream_import_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the delivered files in a watched folder in batches and return the cleansed sales."""
    inbox = create_temp_folder(spark, "inbox")
    root = Warehouse(spark).root
    for files in in_waves(Inputs(spark, folder).files()):
        deliveries.land_files(files, inbox, SALES)
        run_available_now(watch_sales_inbox(Warehouse(spark, root), inbox))
    schema = StructType(
        [
            *StructType.fromDDL("file_id long, record_number long"),
            *SALES.staging_schema[1:-2],
        ]
    )
    return (
        Warehouse(spark, root)
        .read(IMPORTED_SALES, if_absent=schema)
        .select(schema.names)
    )


def keep_sales_linked(
    warehouse: Warehouse, staged: DataFrame, keys: Lookup
) -> DataStreamWriter:
    """Upsert the latest version of each sale with its master id. The stream needs a numeric `delivery` column."""

    def link_latest_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Deduplicate before linking so the key lookup is joined only once. A stored version keeps its master id."""
        incoming = incoming.withColumns(
            {"stored_master_id": F.lit(None).cast("long"), "version_count": F.lit(1)}
        )
        stored = incoming.limit(0).unionByName(
            stored.withColumnRenamed("customer_master_id", "stored_master_id"), True
        )
        return (
            keys.attach(latest_versions(stored, incoming))
            .withColumn(
                "customer_master_id",
                F.coalesce("customer_master_id", "stored_master_id"),
            )
            .select(*LINKED_SALE_COLUMNS, "delivery", "version_count")
        )

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        valid_rows = quarantine_blank_keys(change, batch, CURRENT_SALES, SALES.key)
        upsert_combined(change, CURRENT_SALES, valid_rows, ["id"], link_latest_versions)

    return build_warehouse_writer(
        loading.cleanse(staged), warehouse, CURRENT_SALES, process_batch
    )


@job
def stream_link_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Link sales and their corrections to master ids on arrival. A correction can relink or unlink a sale."""
    build_writer = partial(
        keep_sales_linked, keys=Resolution.of_customers(spark, folder).master_of_key()
    )
    warehouse = replay_as_streams(
        Warehouse(spark), build_writer, union_deliveries(Inputs(spark, folder), SALES)
    )
    return warehouse.read(CURRENT_SALES).select(*LINKED_SALE_COLUMNS)


def keep_daily_revenue(
    warehouse: Warehouse, staged: DataFrame, countries: Lookup
) -> DataStreamWriter:
    """Maintain revenue totals by day, golden-record country and currency, deduplicating resent sales.

    Sales can be resent or arrive arbitrarily late, so the deduplication state is unbounded. It is kept on disk
    unless the session configures another state store.
    """
    conf = staged.sparkSession.conf
    key_columns = ["transaction_date", "country", "currency"]
    conf.set(
        STATE_STORE_SETTING,
        conf.get(STATE_STORE_SETTING, DEFAULT_SETTINGS[STATE_STORE_SETTING]),
    )

    def merge_totals(stored: DataFrame, sales: DataFrame) -> DataFrame:
        grouped = stored.unionByName(sales).groupBy(key_columns)
        return grouped.agg(
            F.sum("sale_count").alias("sale_count"),
            sum_amounts("amount").alias("amount"),
        )

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        # Re-read the batch in the main session, because a stateful stream's session disables adaptive query execution.
        batch = spool(batch, warehouse.spark)
        measures = F.lit(1).alias("sale_count"), F.col("total_amount").alias("amount")
        sales = countries.attach(batch, "inner").select(*key_columns, *measures)
        upsert_combined(change, DAILY_REVENUE, sales, key_columns, merge_totals)

    valid_sales = loading.get_initial_load_rows(staged, SALES.key).dropna(
        subset=["customer_id", "transaction_date"]
    )
    return build_warehouse_writer(
        valid_sales.select(*SALES.columns).dropDuplicates(),
        warehouse,
        DAILY_REVENUE,
        process_batch,
    )


@job
def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the first sales delivery and return revenue by day, golden-record country and currency."""
    build_writer = partial(
        keep_daily_revenue,
        countries=Resolution.of_customers(spark, folder).master_of_key("country"),
    )
    return replay_as_streams(
        Warehouse(spark), build_writer, Inputs(spark, folder).staged(SALES)
    ).read(DAILY_REVENUE)


def _with_key_first_seen(sales: DataFrame, key_history: DataFrame) -> DataFrame:
    """Add `known_at`, the time each sale's customer key was first seen. Other keys are dropped before aggregating."""
    sale_keys = Lookup(sales.select("customer_id").distinct(), "customer_id")
    first_seen = (
        sale_keys.attach(key_history, "inner")
        .groupBy("customer_id")
        .agg(F.min("known_at").alias("known_at"))
    )
    return Lookup(first_seen, "customer_id").attach(sales)


def hold_early_sales(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame
) -> DataStreamWriter:
    """Buffer sales with an unknown customer key and release them when a customer record with that key arrives."""

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        batch = checkpoint(batch)
        keys = (
            batch.filter(~F.col("is_sale"))
            .groupBy("customer_id")
            .agg(F.min("created_date").alias("known_at"))
        )
        keys = change.append(KNOWN_KEYS, keys)
        incoming_sales = batch.filter("is_sale").drop("is_sale")
        # Recheck only the waiting sales whose customer key arrived in this batch.
        unblocked_sales = filter_by_keys(
            warehouse.read(WAITING_SALES, if_absent=incoming_sales.schema),
            keys.select("customer_id"),
        )
        key_history = keys.union(warehouse.read(KNOWN_KEYS, if_absent=keys.schema))
        enriched_sales = _with_key_first_seen(
            unblocked_sales.unionByName(incoming_sales), key_history
        )
        known_at = F.col("known_at")

        def update_waiting_sales() -> None:
            change.delete(WAITING_SALES, unblocked_sales.select("id"))
            change.append(
                WAITING_SALES, enriched_sales.filter(known_at.isNull()).drop(known_at)
            )

        released = enriched_sales.filter(known_at > F.col("created_date")).drop(
            known_at
        )
        run_concurrently(
            warehouse.spark,
            update_waiting_sales,
            lambda: change.append(RELEASED_SALES, released),
        )

    def to_events(staged: DataFrame, key_column: str, is_sale: bool) -> DataFrame:
        valid_rows = loading.cleanse(staged).dropna(
            subset=list({key_column, "customer_id"})
        )
        return valid_rows.select(
            "id", "customer_id", "created_date", F.lit(is_sale).alias("is_sale")
        )

    events = to_events(sales, SALES.key, True).unionByName(
        to_events(customers, CUSTOMER.key, False)
    )
    return build_warehouse_writer(events, warehouse, WAITING_SALES, process_batch)


def find_early_sales(warehouse: Warehouse) -> DataFrame:
    """Return the sales still waiting for a customer, and the released sales with their wait times.

    A late-arriving customer record can move a key's first-seen time earlier, so wait times are computed
    from the current key history.
    """
    wait_seconds = (F.col("known_at") - F.col("created_date")).cast("long")
    released = (
        _with_key_first_seen(warehouse.read(RELEASED_SALES), warehouse.read(KNOWN_KEYS))
        .filter(F.col("known_at") > F.col("created_date"))
        .select(
            "id",
            "customer_id",
            F.lit("released").alias("status"),
            "known_at",
            wait_seconds.alias("wait_seconds"),
        )
    )
    waiting = warehouse.read(WAITING_SALES).select(
        "id", "customer_id", F.lit("waiting").alias("status")
    )
    return released.unionByName(waiting, allowMissingColumns=True)


@job
def stream_sales_before_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first delivery's sales that preceded their customer record, whether released or still waiting."""
    inputs = Inputs(spark, folder)
    warehouse = replay_as_streams(
        Warehouse(spark),
        hold_early_sales,
        inputs.staged(SALES),
        union_deliveries(inputs, CUSTOMER),
    )
    return find_early_sales(warehouse)
