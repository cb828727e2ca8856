"""Low-cost approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows, total
from kinfold.jobs import job
from kinfold.model import CUSTOMER, SALES
from kinfold.operators.matching import mark_new
from kinfold.operators.minhash import find_similar_texts
from kinfold.plans.resolution import loaded, load_customers
from kinfold.plans.sales import sales_with_masters, aggregate_customer_spending
from kinfold.policies import CUSTOMERS
from kinfold.rules import compared_columns
from kinfold.sources.scratch import checkpoint

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14

# Columns where placeholder values and hot keys would distort matching and linking.
MONITORED_COLUMNS = {
    CUSTOMER: ("email_address", "phone_number", "address", "date_of_birth"),
    SALES: ("customer_id", "product_id"),
}


@job
def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each matching column, per source system and overall (null source_system)."""
    columns = [CUSTOMER.key, *compared_columns(CUSTOMERS.rules)]
    by_source = checkpoint(
        loaded(spark, folder, CUSTOMER)
        .groupBy("source_system")
        .agg(
            *(F.count(name).alias(f"count_{name}") for name in columns),
            *(
                F.hll_sketch_agg(F.col(name).cast("string"), _SKETCH_BITS).alias(name)
                for name in columns
            ),
        )
    )
    overall = by_source.agg(
        *(total(f"count_{name}").alias(f"count_{name}") for name in columns),
        *(F.hll_union_agg(name).alias(name) for name in columns),
    )
    estimates = (
        {
            "column_name": name,
            "source_system": F.col("source_system"),
            "value_count": F.col(f"count_{name}"),
            "distinct_estimate": F.hll_sketch_estimate(name),
        }
        for name in columns
    )
    return (
        by_source.dropna(subset=["source_system"])
        .unionByName(overall, True)
        .select(inline_rows(estimates))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each column's values with a relative frequency of at least `share`, within an error of `share` / 6."""
    k = ceil(2 / share)
    max_items_tracked = ceil(24 / share)
    unpivoted = df.select(
        inline_rows(
            {"column_name": name, "value": F.col(name).cast("string")}
            for name in columns
        )
    )
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        unpivoted.dropna()
        .groupBy("column_name")
        .agg(top_k.alias("commonest"), F.count("*").alias("value_count"))
        .select(
            "column_name",
            F.inline("commonest").alias("frequent_value", "count_estimate"),
            "value_count",
        )
        .filter(F.col("count_estimate") >= share * F.col("value_count"))
    )


@job
def approx_frequent_values(
    spark: SparkSession, folder: str, share: float = 0.003
) -> DataFrame:
    """Detect placeholder values in customers and hot keys in sales."""
    customers, sales = (
        find_frequent_values(loaded(spark, folder, entity), columns, share)
        for entity, columns in MONITORED_COLUMNS.items()
    )
    return customers.unionByName(sales)


@job
def approx_record_matches(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy-match whole customer records with MinHash, which catches swapped and misspelled names."""
    customers = load_customers(spark, folder)
    text = F.concat_ws(" ", "first_name", "last_name", "email_address", "address")
    return mark_new(
        find_similar_texts(customers, text, threshold), customers, CUSTOMERS.rules
    )


@job
def approx_spend_quantiles(
    spark: SparkSession, folder: str, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate the spend percentiles that divide golden customers into value tiers, per currency."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles]
    )
    tiers = (
        {
            "percentile": percentile,
            "master_count": F.col("masters"),
            "amount_estimate": F.col("levels")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    by_currency = (
        aggregate_customer_spending(spark, folder)
        .groupBy("currency")
        .agg(F.count("*").alias("masters"), quantiles.alias("levels"))
    )
    return by_currency.select("currency", inline_rows(tiers))


@job
def approx_active_masters(
    spark: SparkSession, folder: str, days: int = 30
) -> DataFrame:
    """For each date with a sale, count sales and estimate distinct golden customers over the trailing `days` days."""
    daily = (
        sales_with_masters(spark, folder)
        .dropna(subset=["transaction_date"])
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg("customer_master_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("transaction_date", F.col("age")).alias("transaction_date"))
        .agg(
            F.sum("sales").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_estimate"),
            F.min("age").alias("days_since_sale"),
        )
        .filter(F.col("days_since_sale") == 0)
        .drop("days_since_sale")
    )
