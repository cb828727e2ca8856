"""Cleanse staged rows and load them into production tables: a full load, then incremental loads by watermark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.jobs import job
from kinfold.model import (
    CUSTOMER,
    ENTITIES,
    PRODUCT,
    SALES,
    SUPPLIER,
    TIMESTAMP_COLUMNS,
    Entity,
)
from kinfold.operators import loading
from kinfold.plans.cycle import Cycle
from kinfold.plans.resolution import loaded
from kinfold.sources.inputs import Inputs
from kinfold.sources.warehouse import Warehouse


def _run_initial_load(spark: SparkSession, folder: str, entity: Entity) -> Warehouse:
    warehouse = Warehouse(spark)
    Cycle(warehouse).load(Inputs(spark, folder).staged(entity), entity.name, entity.key)
    return warehouse


def _build_production_table(
    spark: SparkSession, folder: str, entity: Entity
) -> DataFrame:
    table = _run_initial_load(spark, folder, entity).read(entity.name)
    return table.select(*entity.staging_schema.names, "mdm_complete")


@job
def cleanse_load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer table after the initial load: cleansed, without blank keys and not yet processed."""
    return _build_production_table(spark, folder, CUSTOMER)


@job
def cleanse_load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product table after the initial load."""
    return _build_production_table(spark, folder, PRODUCT)


@job
def cleanse_load_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the supplier table after the initial load."""
    return _build_production_table(spark, folder, SUPPLIER)


@job
def cleanse_load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales table after the initial load."""
    return _build_production_table(spark, folder, SALES)


@job
def delta_load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every cleansed incremental customer row with its outcome: loaded, or the reason it was skipped."""
    cycle = Cycle(_run_initial_load(spark, folder, CUSTOMER), 2)
    return cycle.load(
        Inputs(spark, folder).staged_later(CUSTOMER), CUSTOMER.name, CUSTOMER.key
    )


@job
def delta_load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales table after the incremental load, with each row's load number."""
    warehouse = _run_initial_load(spark, folder, SALES)
    Cycle(warehouse, 2).load(
        Inputs(spark, folder).staged_later(SALES), SALES.name, SALES.key
    )
    sales = warehouse.read(SALES.name)
    return sales.select(
        *SALES.staging_schema.names, F.col("loaded_cycle").alias("load_number")
    )


@job
def upsert_customer_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer table after upserting the incremental batch and flagging edited rows for reprocessing."""
    warehouse = _run_initial_load(spark, folder, CUSTOMER)
    Cycle(warehouse).mark_complete(CUSTOMER.name)
    delta = Inputs(spark, folder).staged_later(CUSTOMER)
    outcomes = Cycle(warehouse, 2).load(
        delta, CUSTOMER.name, CUSTOMER.key, replace_edited=True
    )
    change_type = (
        F.when(F.col("outcome") == loading.LOADED, "inserted")
        .when(F.col("outcome") == loading.ID_CONFLICT, "replaced")
        .otherwise("kept")
    )
    return (
        warehouse.read(CUSTOMER.name)
        .join(outcomes.select("id", "outcome"), "id", "left")
        .select(*delta.columns, "mdm_complete", change_type.alias("change"))
    )


@job
def load_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's staged and loaded row counts and the watermarks for its next load."""

    def summarize_load(entity: Entity) -> DataFrame:
        is_loadable = loading.passes_initial_load(entity.key)
        flagged = loading.cleanse(Inputs(spark, folder).staged(entity)).withColumn(
            "enters", is_loadable
        )
        return flagged.withColumns(
            {name: F.when(F.col("enters"), F.col(name)) for name in TIMESTAMP_COLUMNS}
        ).agg(
            F.lit(entity.name).alias("entity"),
            F.count("*").alias("staged_rows"),
            F.count_if("enters").alias("loaded_rows"),
            *loading.watermark_aggregates(),
        )

    return reduce(DataFrame.unionByName, map(summarize_load, ENTITIES))


@job
def standardize_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize customer names and contact details so that more duplicates match exactly."""
    return loading.standardize(loaded(spark, folder, CUSTOMER)).select(
        "id", *loading.DEFAULT_COLUMN_FORMATS
    )
