"""Find potential duplicates using all of an entity's match rules, a single rule, or additional rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.jobs import job
from kinfold.model import CUSTOMER, MATCH_COLUMNS, PAIR_COLUMNS
from kinfold.operators.loading import standardize
from kinfold.operators.matching import find_matches, mark_new
from kinfold.plans.cycle import Cycle
from kinfold.plans.resolution import loaded, load_customers
from kinfold.policies import (
    CUSTOMERS,
    EXTRA_CUSTOMER_RULES,
    PRODUCTS,
    SUPPLIERS,
    Policy,
)
from kinfold.rules import MatchRule
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import spool
from kinfold.sources.warehouse import Warehouse


def _build_match_history(spark: SparkSession, folder: str, policy: Policy) -> DataFrame:
    warehouse = Warehouse(spark)
    Cycle(warehouse).master(
        policy, Inputs(spark, folder).staged(policy.entity), stop_after="match"
    )
    return warehouse.read(policy.match_table)


@job
def find_customer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first cycle's potential duplicate customers, one row per pair and matching rule."""
    return _build_match_history(spark, folder, CUSTOMERS).select(
        *MATCH_COLUMNS, "to_be_merged"
    )


@job
def find_supplier_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return potential duplicate suppliers, one row per pair and matching rule."""
    return _build_match_history(spark, folder, SUPPLIERS).select(*MATCH_COLUMNS)


@job
def find_product_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return potential duplicate products, one row per pair and matching rule."""
    return _build_match_history(spark, folder, PRODUCTS).select(*MATCH_COLUMNS)


def _rule_pairs_with_agreement_flags(
    spark: SparkSession,
    folder: str,
    rule_number: int,
    column_by_flag: Mapping[str, str],
) -> DataFrame:
    """Return the pairs matched by one rule, flagging whether the two records agree on each given column."""
    pairs = find_matches(
        loaded(spark, folder, CUSTOMER),
        CUSTOMERS.numbered(rule_number),
        list(column_by_flag.values()),
    )
    agreement_flags = (
        F.coalesce(F.col(f"{column}_1") == F.col(f"{column}_2"), F.lit(False)).alias(
            flag
        )
        for flag, column in column_by_flag.items()
    )
    return pairs.select(*PAIR_COLUMNS, *agreement_flags)


@job
def match_name_and_email(spark: SparkSession, folder: str) -> DataFrame:
    """Match on rule 1 only: same first name, last name and email."""
    return _rule_pairs_with_agreement_flags(
        spark, folder, 1, {"same_business_key": "customer_id"}
    )


@job
def match_name_with_email_or_birth(spark: SparkSession, folder: str) -> DataFrame:
    """Match on rule 2 only: same first or last name, and same email or birth date."""
    column_by_flag = {
        "same_first_name": "first_name",
        "same_last_name": "last_name",
        "same_email": "email_address",
        "same_birth_date": "date_of_birth",
    }
    return _rule_pairs_with_agreement_flags(spark, folder, 2, column_by_flag)


@job
def match_first_name_with_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Match on rule 3 only: same first name, and same phone number or address."""
    return _rule_pairs_with_agreement_flags(
        spark, folder, 3, {"same_phone": "phone_number", "same_address": "address"}
    )


@job
def match_fuzzy_names(spark: SparkSession, folder: str) -> DataFrame:
    """Match on rule 4 only: first and last names both at least 80% similar. Include both similarity scores."""
    pairs = find_matches(
        loaded(spark, folder, CUSTOMER), CUSTOMERS.numbered(4), ["score"]
    )
    # The left record carries the spelling variant and score for the rule's first column, the right for its second.
    return pairs.select(
        *PAIR_COLUMNS,
        F.col("score_1").alias("first_similarity"),
        F.col("score_2").alias("last_similarity"),
    )


@job
def match_configured_rules(
    spark: SparkSession, folder: str, rules: Sequence[MatchRule] = EXTRA_CUSTOMER_RULES
) -> DataFrame:
    """Match standardized customers on additional rules and flag the pairs that the default rules miss."""
    customers = load_customers(spark, folder)
    matches = find_matches(spool(standardize(customers)), rules).select(*MATCH_COLUMNS)
    return mark_new(matches, customers, CUSTOMERS.rules)
