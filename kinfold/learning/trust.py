"""Unsupervised estimation of source system reliability per attribute (truth discovery).

Records of the same person are cross-checked against each other. The confidence in a value is its support from the
person's other records, weighted by source trust; a source's trust is the average confidence in its values. The two
are computed iteratively (based on Yin, Han and Yu 2008). Sources and values are standardized before comparison,
and placeholder values are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.functions.text import words
from kinfold.jobs import job
from kinfold.learning.features import find_placeholder_values
from kinfold.operators.loading import STANDARDIZERS, DEFAULT_COLUMN_FORMATS, standardize
from kinfold.operators.lookup import Lookup
from kinfold.plans.resolution import Resolution
from kinfold.policies import CUSTOMERS
from kinfold.sources.scratch import checkpoint, spool

_FACT_KEY = ("cluster_id", "attribute")
_SOURCE_ATTRIBUTE_KEY = ("source_system", "attribute")

# Value quality grades, best first. The grade takes precedence over voting.
_SOUND, _MALFORMED, _FILLER = range(3)

# Pseudo-count, in people, used to smooth each source's trust towards the average across sources.
_PRIOR_SAMPLE_SIZE = 10


def build_claims(
    clusters: DataFrame,
    records: DataFrame,
    attributes: Sequence[str],
    placeholders: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    """Count `records` per cluster, source system, attribute and raw value (`spelling`), excluding blank values.

    `value` holds the standardized value, and `grade` marks it as valid, malformed or one of the `placeholders`.
    """

    def build_claim(name: str) -> dict[str, object]:
        raw_value = F.col(name).cast("string")
        standardized = STANDARDIZERS[DEFAULT_COLUMN_FORMATS.get(name, "words")](
            raw_value
        )
        is_placeholder = (
            standardized if name in DEFAULT_COLUMN_FORMATS else raw_value
        ).isin((placeholders or {}).get(name, []))
        grade = (
            F.when(is_placeholder, _FILLER)
            .when(standardized.isNull(), _MALFORMED)
            .otherwise(_SOUND)
        )
        return {
            "attribute": name,
            "grade": grade,
            "value": F.coalesce(standardized, raw_value),
            "spelling": raw_value,
        }

    source = words(F.col("source_system")).alias("source_system")
    claims = clusters.join(records, "id").select(
        "cluster_id", source, inline_rows(map(build_claim, attributes))
    )
    claims = claims.filter(F.col("spelling").rlike(r"(?U)\S"))
    return spool(claims.groupBy(claims.columns).agg(F.count("*").alias("records")))


def build_customer_claims(clusters: DataFrame, customers: DataFrame) -> DataFrame:
    return build_claims(
        clusters,
        customers,
        CUSTOMERS.attributes,
        find_placeholder_values(standardize(customers)),
    )


def _get_multi_record_claims(claims: DataFrame) -> DataFrame:
    """Return claims for cluster attributes present in multiple records, flagging conflicts with `is_disputed`."""
    record_count = F.sum("records").alias("witnesses")
    has_multiple_records = F.col("witnesses") > 1
    # Most clusters have a single record. Filter out their claims before shuffling any values.
    cluster_ids = (
        claims.groupBy(*_FACT_KEY)
        .agg(record_count)
        .filter(has_multiple_records)
        .select("cluster_id")
        .distinct()
    )
    claims = Lookup(cluster_ids, "cluster_id").attach(
        claims.select(*_FACT_KEY, "source_system", "value", "records"), "inner"
    )
    facts = claims.groupBy(*_FACT_KEY).agg(
        record_count, (F.min("value") < F.max("value")).alias("is_disputed")
    )
    return spool(
        Lookup(facts.filter(has_multiple_records).drop("witnesses"), *_FACT_KEY).attach(
            claims, "inner"
        )
    )


def estimate_source_trust(claims: DataFrame, num_iterations: int = 3) -> Lookup:
    """Estimate `trust` from 0 to 1 per source system and attribute, with the sample size in `people`.

    Unanimous values have full confidence regardless of source trust, so each iteration only reweights conflicts.
    """
    claims = _get_multi_record_claims(
        claims.filter(F.col("grade") != _FILLER).dropna(subset=["source_system"])
    )
    conflicts = claims.filter("is_disputed")
    cluster_count = F.count_distinct("cluster_id")
    unanimous = claims.filter(~F.col("is_disputed")).groupBy(*_SOURCE_ATTRIBUTE_KEY)
    unanimous = checkpoint(
        unanimous.agg(
            cluster_count.cast("double").alias("belief"), cluster_count.alias("people")
        )
    )
    weighted_claims = conflicts.withColumn("trust", F.lit(0.5))
    attribute_window = Window.partitionBy("attribute")
    prior_mean = (F.sum("belief").over(attribute_window) + 1) / (
        F.sum("people").over(attribute_window) + 2
    )
    smoothed_trust = F.round(
        (F.col("belief") + _PRIOR_SAMPLE_SIZE * prior_mean)
        / (F.col("people") + _PRIOR_SAMPLE_SIZE),
        6,
    )
    weight = F.sum(F.col("records") * F.col("trust"))
    for _ in range(num_iterations):
        value_weights = weighted_claims.groupBy(*_FACT_KEY, "value").agg(
            weight.alias("backing")
        )
        total_weights = Lookup(
            weighted_claims.groupBy(*_FACT_KEY).agg(weight.alias("heard")), *_FACT_KEY
        )
        # Exclude each record's own vote (leave-one-out), and count each person once regardless of record count.
        confidence = (F.col("backing") - F.col("trust")) / (
            F.col("heard") - F.col("trust")
        )
        trust = Lookup(
            total_weights.attach(weighted_claims, "inner")
            .join(value_weights, [*_FACT_KEY, "value"])
            .groupBy("cluster_id", *_SOURCE_ATTRIBUTE_KEY)
            .agg(
                (F.sum(confidence * F.col("records")) / F.sum("records")).alias(
                    "belief"
                ),
                F.lit(1).alias("people"),
            )
            .drop("cluster_id")
            .unionByName(unanimous)
            .groupBy(*_SOURCE_ATTRIBUTE_KEY)
            .agg(F.sum("belief").alias("belief"), F.sum("people").alias("people"))
            .select(*_SOURCE_ATTRIBUTE_KEY, smoothed_trust.alias("trust"), "people"),
            *_SOURCE_ATTRIBUTE_KEY,
        )
        weighted_claims = trust.attach(conflicts, "inner").drop("people")
    return trust


@job
def learned_source_trust(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate source system reliability per customer attribute, naming each source by its most frequent spelling."""
    resolution = Resolution.of_customers(spark, folder)
    multi_record_clusters = resolution.clusters.filter(F.col("cluster_size") > 1)
    source_names = (
        resolution.records.groupBy(F.col("source_system").alias("name"))
        .count()
        .groupBy(words(F.col("name")).alias("source_system"))
        .agg(F.min_by("name", F.struct(-F.col("count"), "name")).alias("name"))
    )
    source_trust = estimate_source_trust(
        build_customer_claims(multi_record_clusters, resolution.records)
    ).rows.join(source_names, "source_system")
    return source_trust.select(
        F.col("name").alias("source_system"), "attribute", "trust", "people"
    )


def select_most_trusted_values(
    claims: DataFrame, trust: Lookup, template_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Select one value per cluster and attribute, ranking by quality grade and then by trust-weighted vote.

    Each value is returned in its most trusted spelling, cast to its `template_df` type. Code point order breaks ties.
    """
    vote_weight = F.round(
        F.sum(F.col("records") * F.coalesce("trust", F.lit(0.5))), 6
    ).alias("backing")
    weight_desc = -F.col("backing")
    votes = (
        trust.attach(claims)
        # Repartition once so both aggregations share a single shuffle.
        .repartition(*_FACT_KEY, "value")
        .groupBy(*_FACT_KEY, "grade", "value", "spelling")
        .agg(vote_weight)
        .groupBy(*_FACT_KEY, "grade", "value")
        .agg(
            F.round(F.sum("backing"), 6),
            F.min_by("spelling", F.struct(weight_desc, "spelling")),
        )
        .toDF(*_FACT_KEY, "grade", "value", "backing", "spelling")
    )
    sort_key = F.struct("grade", weight_desc, "spelling")
    best_values = {
        name: F.min(F.when(F.col("attribute") == name, sort_key))["spelling"]
        for name in attributes
    }
    return votes.groupBy("cluster_id").agg(
        *(
            value.cast(template_df.schema[name].dataType).alias(name)
            for name, value in best_values.items()
        )
    )


@job
def trusted_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build one golden record per person, using learned source trust instead of a fixed source priority."""
    resolution = Resolution.of_customers(spark, folder)
    clusters = spool(resolution.clusters)
    claims = build_customer_claims(clusters, resolution.records)
    golden_values = select_most_trusted_values(
        claims, estimate_source_trust(claims), resolution.records, CUSTOMERS.attributes
    )
    return (
        clusters.filter(F.col("id") == F.col("cluster_id"))
        .drop("id")
        .join(golden_values, "cluster_id", "left")
    )
