"""The four entity types and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIMESTAMP_COLUMNS = ("created_date", "updated_date")
PAIR_COLUMNS = ("matched_id_1", "matched_id_2")
MATCH_COLUMNS = (*PAIR_COLUMNS, "rule_number")
LINEAGE_COLUMNS = ("merged_ids", "merged_with_rules")


@dataclass(frozen=True)
class Field:
    """A source column. `max_length` counts code points and applies to string columns only."""

    name: str
    type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class Entity:
    """An entity type. Its first field is the business key, which is required but not unique."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def staging_schema(self) -> StructType:
        """The staging schema: a unique sequential id, the source columns, and the load and last-update timestamps."""
        return StructType(
            [
                StructField("id", LongType()),
                *(StructField(field.name, field.type) for field in self.fields),
                *(StructField(name, TimestampNTZType()) for name in TIMESTAMP_COLUMNS),
            ]
        )


def text(name: str, max_length: int) -> Field:
    return Field(name, StringType(), max_length)


CUSTOMER = Entity(
    "customer",
    (
        text("customer_id", 100),
        text("first_name", 160),
        text("last_name", 160),
        text("email_address", 200),
        text("phone_number", 40),
        text("address", 400),
        Field("date_of_birth", DateType()),
        text("account_status", 20),
        text("country", 100),
        text("source_system", 50),
    ),
)

PRODUCT = Entity(
    "product",
    (
        text("product_id", 100),
        text("product_name", 200),
        text("category", 100),
        Field("price", DecimalType(10, 2)),
        text("currency", 20),
        text("supplier_id", 100),
        Field("stock_level", IntegerType()),
        Field("discontinued", BooleanType()),
    ),
)

SUPPLIER = Entity(
    "supplier",
    (
        text("supplier_id", 100),
        text("supplier_name", 200),
        text("contact_name", 200),
        text("phone_number", 40),
        text("email_address", 200),
        text("address", 400),
        text("country", 100),
    ),
)

SALES = Entity(
    "sales",
    (
        text("transaction_id", 100),
        text("customer_id", 100),
        text("product_id", 100),
        Field("transaction_date", DateType()),
        Field("quantity", IntegerType()),
        Field("total_amount", DecimalType(10, 2)),
        text("currency", 20),
        text("payment_method", 40),
    ),
)

ENTITIES = (CUSTOMER, PRODUCT, SUPPLIER, SALES)
