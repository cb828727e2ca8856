"""Data quality reports for the staging tables and their source systems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.columns import all_of, inline_rows, total
from kinfold.functions.text import EMAIL_PATTERN, PHONE_PATTERN, cleansed, is_full_match
from kinfold.jobs import job
from kinfold.model import CUSTOMER, ENTITIES, PRODUCT, SALES, SUPPLIER, Entity
from kinfold.operators.loading import get_string_columns
from kinfold.operators.masters import pairs_to_memberships
from kinfold.plans.resolution import Resolution, loaded
from kinfold.policies import CUSTOMERS
from kinfold.sources.inputs import Inputs

# (child, parent) entity pairs, where the child references the parent's business key.
FOREIGN_KEY_RELATIONS = ((SALES, CUSTOMER), (SALES, PRODUCT), (PRODUCT, SUPPLIER))


def profile_string_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column: null and distinct counts, maximum length and rows changed by cleansing."""
    string_columns = get_string_columns(df)
    unpivoted = df.select(
        inline_rows(
            {"column_name": name, "raw": F.col(name)} for name in string_columns
        )
    )
    # Aggregate first to cleanse each distinct value only once. Zero-count rows keep empty tables in the output.
    zero_count_rows = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(string_columns)), F.lit(None), F.lit(0)
    )
    value_counts = (
        unpivoted.groupBy("column_name", "raw").count().union(zero_count_rows)
    )
    raw = F.col("raw")
    clean = F.col("clean")
    count = F.col("count")
    return (
        value_counts.withColumn("clean", cleansed(raw))
        .groupBy("column_name")
        .agg(
            total(count).alias("row_count"),
            total(F.when(raw.isNull(), count)).alias("null_before"),
            total(F.when(clean.isNull(), count)).alias("null_after"),
            total(F.when(~raw.eqNullSafe(clean), count)).alias("changed_count"),
            F.count_distinct(clean).alias("distinct_after"),
            F.max(F.length(clean)).alias("max_length"),
        )
    )


@job
def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every string column in the four staging tables."""
    inputs = Inputs(spark, folder)
    profiles = (
        profile_string_columns(inputs.staged(entity)).select(
            F.lit(f"stg_{entity.name}").alias("table_name"), "*"
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.unionByName, profiles)


@job
def source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer completeness and validity by source system and month."""
    return (
        loaded(spark, folder, CUSTOMER)
        .groupBy(
            "source_system",
            F.trunc(F.col("created_date").cast("date"), "month").alias("load_month"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(
                all_of(F.col(name).isNotNull() for name in CUSTOMERS.attributes)
            ).alias("complete_count"),
            F.count("email_address").alias("email_count"),
            F.count_if(is_full_match(F.col("email_address"), EMAIL_PATTERN)).alias(
                "valid_email_count"
            ),
            F.count("phone_number").alias("phone_count"),
            F.count_if(is_full_match(F.col("phone_number"), PHONE_PATTERN)).alias(
                "valid_phone_count"
            ),
        )
    )


@job
def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the customer masters shared by each pair of source systems, and those with duplicates within one."""
    resolution = Resolution.of_customers(spark, folder)
    source_counts = (
        pairs_to_memberships(resolution.telling_pairs("source_system", 2))
        .join(resolution.records.select("id", "source_system"), "id", "left")
        .groupBy("reference_id", "source_system")
        .count()
    )
    source_1 = F.col("source_1")
    source_2 = F.col("source_2")
    return (
        source_counts.toDF("reference_id", "source_1", "members")
        .join(source_counts.toDF("reference_id", "source_2", "members"), "reference_id")
        .toDF("reference_id", "source_1", "members_1", "source_2", "members_2")
        .filter(
            (source_1 < source_2)
            | ((source_1 == source_2) & (F.least("members_1", "members_2") > 1))
        )
        .groupBy(source_1, source_2)
        .agg(F.count("*").alias("master_count"))
    )


@job
def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return foreign keys in sales and products that match no loaded record's business key."""

    def find_orphaned_keys(child: Entity, parent: Entity) -> DataFrame:
        return (
            loaded(spark, folder, child)
            .dropna(subset=[parent.key])
            .groupBy(parent.key)
            .agg(
                F.count("*").alias("row_count"),
                F.min("created_date").alias("first_seen"),
                F.max("created_date").alias("last_seen"),
            )
            .join(
                loaded(spark, folder, parent).select(parent.key).distinct(),
                parent.key,
                "left_anti",
            )
            .select(F.lit(f"{child.name}_{parent.name}").alias("link"), "*")
            .withColumnRenamed(parent.key, "missing_key")
        )

    return reduce(
        DataFrame.unionByName,
        (find_orphaned_keys(*relation) for relation in FOREIGN_KEY_RELATIONS),
    )
