"""Matching and survivorship policies for customers, suppliers and products."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions.columns import all_of, any_of
from kinfold.functions.text import EMAIL_PATTERN, PHONE_PATTERN, is_full_match
from kinfold.model import CUSTOMER, PRODUCT, SUPPLIER, Entity
from kinfold.operators.loading import STANDARDIZERS, DEFAULT_COLUMN_FORMATS
from kinfold.rules import MatchRule, RuleError, validate_rules, rules_from_config

# The source system trusted for survivorship, and the source system assigned to golden records.
TRUSTED_SOURCE = "CRM"
MASTER_SOURCE = "MDM"


@dataclass(frozen=True)
class SurvivorshipRule:
    """Criteria for a matched record's value to replace the golden value. The lowest eligible id takes precedence.

    The value must be non-null. If `source` or `pattern` is set, it must also come from that source system or
    match that pattern. Columns in `along_with` must also be non-null and are taken from the same record.
    """

    column: str
    source: str | None = None
    pattern: str | None = None
    along_with: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column, *self.along_with)

    def qualifies(self) -> Column:
        all_non_null = all_of(F.col(name).isNotNull() for name in self.columns)
        conditions = []
        if self.source:
            conditions.append(F.col("source_system").eqNullSafe(self.source))
        if self.pattern:
            conditions.append(is_full_match(F.col(self.column), self.pattern))
        return all_non_null & any_of(conditions) if conditions else all_non_null


@dataclass(frozen=True)
class Policy:
    """Mastering configuration for one entity. `forms` maps columns to the standardizers applied on load."""

    entity: Entity
    rules: tuple[MatchRule, ...]
    survivors: tuple[SurvivorshipRule, ...]
    forms: Mapping[str, str] = field(default_factory=dict)

    @property
    def attributes(self) -> list[str]:
        """The columns of a golden record."""
        return [name for rule in self.survivors for name in rule.columns]

    @property
    def match_table(self) -> str:
        return f"{self.entity.name}_matches"

    @property
    def master_table(self) -> str:
        return f"{self.entity.name}_master"

    def numbered(self, *rule_numbers: int) -> tuple[MatchRule, ...]:
        return tuple(rule for rule in self.rules if rule.number in rule_numbers)

    def configured(self, config: Mapping[str, Any]) -> Policy:
        """Return a copy of this policy merged with the config's `cleansing` (column to format) and `rules`.

        A configured rule overrides an existing rule with the same number. Unknown sections, columns or
        formats raise RuleError immediately.
        """
        cleansing = config.get("cleansing", {})
        new_rules = rules_from_config(config.get("rules", {}))
        string_columns = {
            entity_field.name
            for entity_field in self.entity.fields
            if entity_field.max_length
        }
        unknown = (config.keys() - {"cleansing", "rules"}) | (
            cleansing.keys() - string_columns
        )
        if unknown := unknown | (set(cleansing.values()) - STANDARDIZERS.keys()):
            raise RuleError(
                f"unknown sections, text columns or forms: {', '.join(sorted(unknown))}"
            )
        validate_rules(new_rules, self.entity.columns)
        rules_by_number = {rule.number: rule for rule in (*self.rules, *new_rules)}
        return replace(
            self,
            rules=tuple(rules_by_number.values()),
            forms={**self.forms, **cleansing},
        )


CUSTOMERS = Policy(
    CUSTOMER,
    rules_from_config(
        {
            1: [["first_name"], ["last_name"], ["email_address"]],
            2: [["first_name", "last_name"], ["email_address", "date_of_birth"]],
            3: [["first_name"], ["phone_number", "address"]],
            4: [
                [{"column": "first_name", "similarity": 0.8}],
                [{"column": "last_name", "similarity": 0.8}],
            ],
        }
    ),
    (
        SurvivorshipRule("first_name", TRUSTED_SOURCE),
        SurvivorshipRule("last_name", TRUSTED_SOURCE),
        SurvivorshipRule("email_address", TRUSTED_SOURCE, EMAIL_PATTERN),
        SurvivorshipRule("phone_number", TRUSTED_SOURCE, PHONE_PATTERN),
        SurvivorshipRule("address"),
        SurvivorshipRule("date_of_birth"),
        SurvivorshipRule("account_status", TRUSTED_SOURCE),
        SurvivorshipRule("country", TRUSTED_SOURCE),
    ),
)

SUPPLIERS = Policy(
    SUPPLIER,
    rules_from_config(
        {
            1: [["supplier_name"], ["contact_name"], ["email_address"]],
            2: [["supplier_name", "contact_name"], ["email_address"]],
            3: [["supplier_name"], ["phone_number", "address"]],
            4: [
                [{"column": "supplier_name", "similarity": 0.8}],
                [{"column": "contact_name", "similarity": 0.8}],
            ],
        }
    ),
    (
        SurvivorshipRule("supplier_name"),
        SurvivorshipRule("contact_name"),
        SurvivorshipRule("phone_number", pattern=PHONE_PATTERN),
        SurvivorshipRule("email_address", pattern=EMAIL_PATTERN),
        SurvivorshipRule("address"),
        SurvivorshipRule("country"),
    ),
)

PRODUCTS = Policy(
    PRODUCT,
    rules_from_config(
        {
            1: [["product_name"], ["category"], ["supplier_id"]],
            2: [["product_id", "product_name"], ["category", "supplier_id"]],
            3: [["category"], [{"column": "product_name", "similarity": 0.8}]],
        }
    ),
    (
        SurvivorshipRule("product_name"),
        SurvivorshipRule("category"),
        SurvivorshipRule("price", along_with=("currency",)),
        SurvivorshipRule("supplier_id"),
        SurvivorshipRule("stock_level"),
        SurvivorshipRule("discontinued"),
    ),
)

POLICIES = {policy.entity.name: policy for policy in (CUSTOMERS, SUPPLIERS, PRODUCTS)}

# Higher-recall customer config: standardizes columns and adds rules designed for the standardized values.
THOROUGH_CUSTOMER_CONFIG = {
    "cleansing": DEFAULT_COLUMN_FORMATS,
    "rules": {
        5: [["last_name"], ["phone_number", "email_address"]],
        6: [["date_of_birth"], [{"column": "address", "similarity": 0.8}]],
        7: [
            ["customer_id"],
            [
                {"column": "first_name", "similarity": 0.5},
                {"column": "last_name", "similarity": 0.5},
            ],
        ],
    },
}
EXTRA_CUSTOMER_RULES = rules_from_config(THOROUGH_CUSTOMER_CONFIG["rules"])

# Rules for matching members of the same household.
HOUSEHOLD_RULES = rules_from_config({1: [["last_name"], ["address", "phone_number"]]})
