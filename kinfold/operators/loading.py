"""Cleanse staged rows and select the ones to load into a production table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kinfold.functions.columns import timestamp_ntz_literal
from kinfold.functions.text import (
    cleansed,
    standard_address,
    standard_email,
    standard_phone,
    words,
)
from kinfold.model import TIMESTAMP_COLUMNS
from kinfold.operators.id_set import IdSet
from kinfold.operators.lookup import MeasuredTable

# Watermark used when the target table is empty.
DEFAULT_WATERMARK = datetime(1900, 1, 1)

LOADED = "loaded"
STALE = "stale"
BLANK_KEY = "blank_key"
ID_CONFLICT = "id_conflict"

# Configurable formats applied to string columns after cleansing, and the defaults for customer data.
STANDARDIZERS = {
    "words": words,
    "email": standard_email,
    "phone": standard_phone,
    "address": standard_address,
}
DEFAULT_COLUMN_FORMATS = {
    "first_name": "words",
    "last_name": "words",
    "email_address": "email",
    "phone_number": "phone",
    "address": "address",
}


def get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def cleanse(staged: DataFrame) -> DataFrame:
    """Cleanse all string columns in a single projection."""
    return staged.withColumns(
        {name: cleansed(F.col(name)) for name in get_string_columns(staged)}
    )


def standardize(
    records: DataFrame, column_formats: Mapping[str, str] = DEFAULT_COLUMN_FORMATS
) -> DataFrame:
    """Standardize column formats, by default for customer names and contact details. Idempotent."""
    return records.withColumns(
        {
            name: STANDARDIZERS[format_name](F.col(name))
            for name, format_name in column_formats.items()
        }
    )


def watermark_aggregates() -> list[Column]:
    """Return aggregates for a production table's latest created_date and, independently, latest updated_date."""
    return [
        F.coalesce(
            F.max("created_date"), timestamp_ntz_literal(DEFAULT_WATERMARK)
        ).alias("created_watermark"),
        F.coalesce(
            F.max("updated_date"), timestamp_ntz_literal(DEFAULT_WATERMARK)
        ).alias("updated_watermark"),
    ]


def _is_after_watermark(
    created_watermark: datetime, updated_watermark: datetime
) -> Column:
    return (F.col("created_date") > timestamp_ntz_literal(created_watermark)) | (
        F.col("updated_date") > timestamp_ntz_literal(updated_watermark)
    )


def passes_initial_load(key: str) -> Column:
    """Return a predicate for cleansed rows that qualify for the initial load."""
    return (
        _is_after_watermark(DEFAULT_WATERMARK, DEFAULT_WATERMARK)
        & F.col(key).isNotNull()
    )


def get_initial_load_rows(staged: DataFrame, key: str) -> DataFrame:
    """Return the cleansed rows that would be loaded into an empty production table, without writing them."""
    return cleanse(staged).filter(passes_initial_load(key))


def split_by_watermark(
    staged: DataFrame, target: DataFrame | None, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into incremental and stale DataFrames, both cleansed and with an `outcome` column.

    A row is stale unless one of its timestamps is strictly after the target's corresponding watermark. That filter is
    pushed down to the scan to avoid rereading staging history. Incremental rows are blank_key, id_conflict or loaded.
    """
    watermarks = (
        (DEFAULT_WATERMARK, DEFAULT_WATERMARK)
        if target is None
        else target.select(*TIMESTAMP_COLUMNS).agg(*watermark_aggregates()).first()
    )
    incremental = cleanse(staged.filter(_is_after_watermark(*watermarks)))
    if target is None:
        flagged = incremental.withColumn("_known", F.lit(False))
    else:
        existing_ids = (
            IdSet(incremental.select("id").dropna())
            .inside(target)
            .select("id", F.lit(True).alias("_known"))
        )
        flagged = incremental.join(MeasuredTable(existing_ids).join_side, "id", "left")
    outcome = (
        F.when(F.col(key).isNull(), BLANK_KEY)
        .when(F.col("_known"), ID_CONFLICT)
        .otherwise(LOADED)
    )
    stale = cleanse(staged.filter(~_is_after_watermark(*watermarks).eqNullSafe(True)))
    return flagged.select(*staged.columns, outcome.alias("outcome")), stale.withColumn(
        "outcome", F.lit(STALE)
    )
