"""Golden customer records from the first cycle: attribute values, lineage and membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.jobs import job
from kinfold.model import CUSTOMER, LINEAGE_COLUMNS
from kinfold.operators import masters, survivorship
from kinfold.operators.lookup import Lookup
from kinfold.plans.cycle import Cycle
from kinfold.plans.resolution import Resolution
from kinfold.policies import CUSTOMERS, MASTER_SOURCE
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint
from kinfold.sources.warehouse import Warehouse

MASTER_COLUMNS = (
    "master_id",
    "reference_id",
    *LINEAGE_COLUMNS,
    *CUSTOMERS.attributes,
    "source_system",
)


def run_first_customer_cycle(spark: SparkSession, folder: str) -> Warehouse:
    """Load, review and merge the first customer batch into a new warehouse, and return the warehouse."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark)
    Cycle(warehouse).master(CUSTOMERS, inputs.staged(CUSTOMER), inputs.decisions())
    return warehouse


@job
def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each reference customer with its direct matches using attribute-level survivorship."""
    resolution = Resolution.of_customers(spark, folder)
    golden = survivorship.build_golden_values(
        resolution.deciding_pairs, resolution.records, CUSTOMERS
    )
    return golden.withColumn("source_system", F.lit(MASTER_SOURCE))


@job
def build_customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the first cycle's customer master table: merged customers first, then unmatched ones."""
    return (
        run_first_customer_cycle(spark, folder)
        .read(CUSTOMERS.master_table)
        .select(*MASTER_COLUMNS)
    )


@job
def merge_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source record ids, match rules and member count of each merged master."""
    lineage = masters.build_lineage(
        Resolution.of_customers(spark, folder).standing_matches()
    )
    return lineage.withColumn(
        "member_count", F.array_size(masters.member_ids()).cast("long")
    )


@job
def master_cross_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return a cross-reference table mapping each customer record to the masters it belongs to."""
    warehouse = run_first_customer_cycle(spark, folder)
    members = masters.members(
        warehouse.read(CUSTOMERS.master_table), "master_id", "reference_id"
    )
    counts = members.groupBy("id").agg(F.count("*").alias("master_count"))
    records = counts.join(
        warehouse.read(CUSTOMER.name).select("id", "customer_id", "source_system"), "id"
    )
    is_reference = (F.col("id") == F.col("reference_id")).alias("is_reference")
    enriched = Lookup(records, "id").attach(members)
    return warehouse.save(
        "customer_cross_reference",
        enriched.select(
            "master_id",
            "id",
            "customer_id",
            "source_system",
            is_reference,
            "master_count",
        ),
    )


@job
def golden_value_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source record and selection reason for each attribute value of each golden customer."""
    resolution = Resolution.of_customers(spark, folder)
    return survivorship.build_provenance(
        resolution.deciding_pairs, resolution.records, CUSTOMERS
    )


@job
def master_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each master's conflicting attributes, with member counts for the most frequent and the golden value."""
    resolution = Resolution.of_customers(spark, folder)
    value_exprs = [
        {
            "attribute": rule.column,
            "value": F.col(rule.column).cast("string"),
            "qualifies": rule.qualifies(),
        }
        for rule in CUSTOMERS.survivors
    ]
    is_reference = F.col("id") == F.col("reference_id")
    # The golden value comes from the qualifying match with the lowest id, falling back to the reference record.
    priority = F.when(
        is_reference | F.col("qualifies"),
        F.struct(is_reference.alias("is_fallback"), "id"),
    )
    non_null_values = resolution.records.select("id", inline_rows(value_exprs)).dropna(
        subset=["value"]
    )
    crowds = resolution.crowds
    memberships = masters.pairs_to_memberships(resolution.listed_pairs())
    memberships = (
        crowds.mark_counted(checkpoint(memberships))
        if crowds
        else memberships.withColumn("is_counted", F.lit(False))
    )
    value_counts = (
        memberships.join(resolution.records, "id")
        .select("reference_id", "id", "is_counted", inline_rows(value_exprs))
        .dropna(subset=["value"])
        .groupBy("reference_id", "attribute", "value")
        .agg(
            F.count_if(~F.col("is_counted")).alias("holders"),
            F.min(priority).alias("claim"),
        )
        .withColumn("distinct_values", F.lit(1))
    )
    if crowds:
        value_counts = crowds.with_support(
            checkpoint(value_counts),
            non_null_values.drop("qualifies"),
            CUSTOMERS.attributes,
        )
    return (
        value_counts.groupBy("reference_id", "attribute")
        .agg(
            F.sum("distinct_values").alias("distinct_values"),
            F.min_by("value", F.struct(-F.col("holders"), "value")).alias("top_value"),
            F.max("holders").alias("top_count"),
            F.coalesce(F.min_by("holders", "claim"), F.lit(0)).alias("golden_count"),
        )
        .filter(F.col("distinct_values") > 1)
    )
