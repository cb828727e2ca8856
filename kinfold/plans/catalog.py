"""Jobs that build the supplier and product masters and link sales to the customer, product and supplier masters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.columns import array_to_csv
from kinfold.jobs import job
from kinfold.model import CUSTOMER, PRODUCT, SALES, SUPPLIER
from kinfold.operators.masters import KEPT, member_ids
from kinfold.plans.cycle import Cycle
from kinfold.plans.later_cycles import change_type_in_cycle
from kinfold.plans.resolution import loaded
from kinfold.policies import CUSTOMERS, PRODUCTS, SUPPLIERS, Policy
from kinfold.session import run_concurrently
from kinfold.sources.inputs import Inputs
from kinfold.sources.warehouse import Warehouse


def build_catalog_masters(
    cycle: Cycle, products: DataFrame, suppliers: DataFrame
) -> None:
    """Build masters from staged products and suppliers, and link each golden product to its current golden supplier.

    Catalog masters use `grow_singletons`, so records that match a singleton become its members.
    """
    warehouse = cycle.warehouse
    table = PRODUCTS.master_table
    run_concurrently(
        warehouse.spark,
        lambda: cycle.master(PRODUCTS, products, grow_singletons=True),
        lambda: cycle.master(SUPPLIERS, suppliers, grow_singletons=True),
    )
    if cycle.is_done(PRODUCT.name, "link"):
        return
    golden_products = warehouse.read(table).withColumnRenamed(
        "supplier_master_id", "former"
    )
    linked = (
        cycle.master_of_key(SUPPLIERS)
        .attach(golden_products)
        .select(*golden_products.columns, "supplier_master_id")
    )
    with cycle.step(PRODUCT.name, "link") as change:
        if "former" in golden_products.columns:
            relinked = linked.filter(
                ~F.col("former").eqNullSafe(F.col("supplier_master_id"))
            )
            change.upsert(table, relinked.drop("former"), ["master_id"])
        else:
            change.replace(table, linked)


def _with_members(
    cycle: Cycle, policy: Policy, *extra_columns: Column | str
) -> DataFrame:
    members = array_to_csv(F.sort_array(member_ids())).alias("member_ids")
    golden_records = cycle.warehouse.read(policy.master_table)
    return golden_records.select(
        "master_id", "reference_id", members, *policy.attributes, *extra_columns
    )


@job
def build_supplier_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the golden suppliers with their member ids."""
    cycle = Cycle(Warehouse(spark))
    cycle.master(SUPPLIERS, Inputs(spark, folder).staged(SUPPLIER))
    return _with_members(cycle, SUPPLIERS)


@job
def build_product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the golden products with their member ids and supplier master id."""
    inputs = Inputs(spark, folder)
    cycle = Cycle(Warehouse(spark))
    build_catalog_masters(cycle, inputs.staged(PRODUCT), inputs.staged(SUPPLIER))
    return _with_members(cycle, PRODUCTS, "supplier_master_id")


@job
def merge_delta_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the golden suppliers after a second cycle merges new suppliers into every master they match."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    Cycle(warehouse, 1).master(SUPPLIERS, inputs.staged(SUPPLIER))
    second_cycle = Cycle(warehouse, 2)
    second_cycle.master(SUPPLIERS, inputs.staged_later(SUPPLIER), grow_singletons=True)
    return _with_members(second_cycle, SUPPLIERS, change_type_in_cycle(2))


@job
def merge_delta_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the golden products after a second catalog cycle, marked 'relinked' if only their supplier changed."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    build_catalog_masters(
        Cycle(warehouse, 1), inputs.staged(PRODUCT), inputs.staged(SUPPLIER)
    )
    previous_links = warehouse.read(PRODUCTS.master_table).select(
        "master_id", F.col("supplier_master_id").alias("former")
    )
    second_cycle = Cycle(warehouse, 2)
    build_catalog_masters(
        second_cycle, inputs.staged_later(PRODUCT), inputs.staged_later(SUPPLIER)
    )
    is_relinked = (F.col("change") == KEPT) & ~F.col("former").eqNullSafe(
        F.col("supplier_master_id")
    )
    return (
        _with_members(
            second_cycle, PRODUCTS, "supplier_master_id", change_type_in_cycle(2)
        )
        .join(previous_links, "master_id", "left")
        .withColumn(
            "change", F.when(is_relinked, "relinked").otherwise(F.col("change"))
        )
        .drop("former")
    )


@job
def link_sales_to_all_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return a fact table of all loaded sales, with customer, product and supplier master ids where known."""
    inputs = Inputs(spark, folder)
    cycle = Cycle(Warehouse(spark))
    run_concurrently(
        spark,
        lambda: cycle.master(CUSTOMERS, inputs.staged(CUSTOMER), inputs.decisions()),
        lambda: build_catalog_masters(
            cycle, inputs.staged(PRODUCT), inputs.staged(SUPPLIER)
        ),
    )
    measures = ("transaction_date", "quantity", "total_amount", "currency")
    facts = loaded(spark, folder, SALES).select(
        "id", "customer_id", "product_id", *measures
    )
    facts = cycle.master_of_key(PRODUCTS, "supplier_master_id").attach(facts)
    facts = cycle.master_of_key(CUSTOMERS).attach(facts)
    foreign_keys = ("customer_master_id", "product_master_id", "supplier_master_id")
    return cycle.warehouse.save(
        "sales_facts", facts.select("id", *foreign_keys, *measures)
    )
