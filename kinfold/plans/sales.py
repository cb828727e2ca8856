"""Link sales to customer master records, then reconcile and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import sum_amounts, total
from kinfold.jobs import job
from kinfold.model import CUSTOMER, SALES
from kinfold.operators import loading
from kinfold.operators.lookup import Lookup
from kinfold.plans.cycle import LINKED_SALES, Cycle
from kinfold.plans.resolution import Resolution, loaded
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint
from kinfold.sources.warehouse import Warehouse


@job
def link_sales_to_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full initial cycle and return the sales, re-keyed to their customer master records."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    Cycle(warehouse).run(
        inputs.staged(CUSTOMER), inputs.staged(SALES), inputs.decisions()
    )
    return warehouse.read(LINKED_SALES)


def sales_with_masters(
    spark: SparkSession, folder: str, *golden_columns: str
) -> DataFrame:
    """The loaded sales that reach a first-cycle master, with customer_master_id and some golden columns."""
    master_lookup = Resolution.of_customers(spark, folder).master_of_key(
        *golden_columns
    )
    return master_lookup.attach(loaded(spark, folder, SALES), "inner")


@job
def master_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sales per customer master and currency, across all business keys mapped to that master."""
    golden_columns = ("first_name", "last_name", "country")
    return (
        sales_with_masters(spark, folder, *golden_columns)
        .groupBy("customer_master_id", "currency", *golden_columns)
        .agg(
            F.count("*").alias("sale_count"),
            sum_amounts("total_amount").alias("amount"),
            F.count_distinct("customer_id").alias("key_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.min("transaction_date").alias("first_sale"),
            F.max("transaction_date").alias("last_sale"),
        )
    )


def aggregate_customer_spending(
    spark: SparkSession, folder: str, *golden_columns: str
) -> DataFrame:
    """Compute amount and sale_count per customer master and non-null currency."""
    return (
        sales_with_masters(spark, folder, *golden_columns)
        .dropna(subset=["currency"])
        .groupBy("customer_master_id", "currency", *golden_columns)
        .agg(
            sum_amounts("total_amount").alias("amount"),
            F.count("*").alias("sale_count"),
        )
    )


@job
def top_masters_by_country(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return the top `count` customer masters by spend for each country and currency."""
    # Spark applies the rank limit in every task before the shuffle, so only each task's top rows are shuffled.
    amount_window = Window.partitionBy("country", "currency").orderBy(
        F.desc("amount"), "customer_master_id"
    )
    rank = F.row_number().over(amount_window)
    return (
        aggregate_customer_spending(spark, folder, "country")
        .dropna(subset=["country"])
        .select(
            "country",
            "currency",
            rank.alias("amount_rank"),
            "customer_master_id",
            "amount",
            "sale_count",
        )
        .filter(F.col("amount_rank") <= count)
    )


@job
def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue by currency, master country and month, with customer counts before and after merging."""
    monthly_sales = (
        loaded(spark, folder, SALES)
        .groupBy(
            "customer_id",
            "currency",
            F.trunc("transaction_date", "month").alias("sale_month"),
        )
        .agg(F.count("*").alias("sales"), F.sum("total_amount").alias("spent"))
    )
    linked_sales = (
        Resolution.of_customers(spark, folder)
        .master_of_key("country")
        .attach(monthly_sales, "inner")
    )
    group_columns = ["currency", "country", "sale_month"]
    level = F.when(F.grouping("country") == 1, "currency").when(
        F.grouping("sale_month") == 1, "country"
    )
    return (
        linked_sales.groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            level.otherwise("month").alias("level"),
            total("sales").alias("sale_count"),
            sum_amounts("spent").alias("amount"),
            F.count_distinct("customer_master_id").alias("master_count"),
            F.count_distinct("customer_id").alias("key_count"),
        )
        .select(
            "level", *group_columns, "sale_count", "amount", "master_count", "key_count"
        )
    )


@job
def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count and sum staged sales by outcome and currency; the totals reconcile with the staging table.

    Every loaded customer has a master, so a sale is linked if and only if its key is known. No matching is run.
    """
    known_keys = (
        loaded(spark, folder, CUSTOMER)
        .select("customer_id", F.lit(True).alias("is_known"))
        .distinct()
    )
    sales = loading.cleanse(Inputs(spark, folder).staged(SALES)).select(
        "id",
        "customer_id",
        "currency",
        "total_amount",
        loading.passes_initial_load(SALES.key).alias("is_loaded"),
    )
    outcome = (
        F.when(~F.col("is_loaded"), "not_loaded")
        .when(F.col("is_known"), "linked")
        .when(F.col("customer_id").isNull(), "no_customer_key")
        .otherwise("unknown_customer")
    )
    return (
        Lookup(known_keys, "customer_id")
        .attach(sales)
        .groupBy(outcome.alias("fate"), "currency")
        .agg(
            F.count("*").alias("sale_count"),
            sum_amounts("total_amount").alias("amount"),
        )
    )


@job
def split_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer keys that map to multiple masters, along with the master assigned all their sales."""
    resolution = Resolution.of_customers(spark, folder)
    keys = resolution.records["id", "customer_id"]
    masters = resolution.masters["reference_id", "master_id"]
    members = (
        resolution.listed_pairs()
        .toDF("reference_id", "id")
        .union(keys["id", "id"])
        .join(masters, "reference_id")
    )
    key_masters = checkpoint(members.join(keys, "id").drop("id").distinct())
    master_counts = key_masters.select("customer_id", F.lit(1).alias("masters"))
    if resolution.crowds:
        master_counts = resolution.crowds.master_counts(
            key_masters, keys, "customer_id"
        )
    split_keys = (
        keys.unionByName(key_masters, allowMissingColumns=True)
        .unionByName(master_counts, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.count("id").alias("record_count"),
            F.sum("masters").alias("master_count"),
            F.max("master_id").alias("chosen_master_id"),
        )
        .filter(F.col("master_count") > 1)
    )
    sale_counts = (
        loaded(spark, folder, SALES)
        .groupBy("customer_id")
        .agg(F.count("*").alias("sale_count"))
    )
    return split_keys.join(sale_counts, "customer_id", "left").fillna({"sale_count": 0})


@job
def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transaction rows and classify how each differs from the first occurrence."""
    details = [
        name for name in SALES.columns if name not in (SALES.key, "total_amount")
    ]
    sales = loaded(spark, folder, SALES).select(
        "id", SALES.key, "total_amount", F.struct(*details).alias("details")
    )
    duplicate_keys = (
        sales.groupBy(SALES.key)
        .agg(F.min("id").alias("original_id"), F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    renamed_sales = sales.toDF(
        "original_id", SALES.key, "original_amount", "original_details"
    )
    originals = Lookup(
        renamed_sales.join(duplicate_keys, "original_id", "left_semi"), SALES.key
    )
    duplicate_type = (
        F.when(F.col("details") != F.col("original_details"), "conflict")
        .when(F.col("total_amount").eqNullSafe(F.col("original_amount")), "copy")
        .otherwise("amount_differs")
    )
    amount_diff = F.col("total_amount") - F.col("original_amount")
    return (
        originals.attach(sales, "inner")
        .filter(F.col("id") != F.col("original_id"))
        .select(
            "id",
            SALES.key,
            "original_id",
            duplicate_type.alias("kind"),
            amount_diff.alias("amount_difference"),
        )
    )
