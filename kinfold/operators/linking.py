"""Re-key transactions from business keys to golden records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.model import TIMESTAMP_COLUMNS

LINKED_SALE_COLUMNS = (
    "id",
    "transaction_id",
    "product_id",
    "customer_master_id",
    "transaction_date",
    "quantity",
    "total_amount",
    "currency",
    "payment_method",
    *TIMESTAMP_COLUMNS,
)


def master_of_key(
    memberships: DataFrame,
    records: DataFrame,
    business_key: str,
    output_column: str,
    *master_columns: str,
) -> DataFrame:
    """Map each business key to the highest master_id among its records, returned as `output_column`.

    `memberships` must contain id, master_id and `master_columns`. Resolving each key to a single master first
    prevents later joins from duplicating transactions.
    """
    return (
        memberships.join(records.select("id", business_key), "id")
        .groupBy(business_key)
        .agg(
            F.max("master_id").alias(output_column),
            *(F.max_by(column, "master_id").alias(column) for column in master_columns),
        )
    )
