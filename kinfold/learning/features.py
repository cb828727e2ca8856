"""Pairwise comparison features for customer records. All features are symmetric and ignore record ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.functions.similarity import spelling_similarity
from kinfold.operators.loading import standardize
from kinfold.sources.scratch import checkpoint

CONTACT_COLUMNS = ("email_address", "phone_number", "address", "date_of_birth")
FUZZY_COLUMNS = ("first_name", "last_name", "address")
EXACT_COLUMNS = (
    "email_address",
    "phone_number",
    "date_of_birth",
    "customer_id",
    "country",
)
COMPARED_COLUMNS = (*FUZZY_COLUMNS, *EXACT_COLUMNS)

LEVELS = MISSING, DIFFERENT, CLOSE, SAME = range(4)
LEVEL_NAMES = ("missing", "different", "close", "same")

# A contact value is a placeholder if it appears in at least this fraction of all records and with at least this
# many distinct surnames, none of which accounts for a majority.
_FILLER_SHARE, _FILLER_SURNAMES = 0.002, 5


def find_placeholder_values(standardized: DataFrame) -> dict[str, list[str]]:
    """Return the placeholder values shared by unrelated customers, as strings keyed by contact column."""
    unpivoted_values = inline_rows(
        {"name": name, "value": F.col(name).cast("string")} for name in CONTACT_COLUMNS
    )
    # At most 1 / _FILLER_SHARE values per column can pass the filter, which bounds the rows collected to the driver.
    placeholders = (
        standardized.select(unpivoted_values, "last_name")
        .dropna(subset=["value"])
        .groupBy("name", "value", "last_name")
        .count()
        .groupBy("name", "value")
        .agg(
            F.sum("count").alias("records"),
            F.count("last_name").alias("surnames"),
            F.max("count").alias("commonest"),
        )
        .filter(2 * F.col("commonest") <= F.col("records"))
        .filter(
            (F.col("records") >= _FILLER_SHARE * standardized.count())
            & (F.col("surnames") >= _FILLER_SURNAMES)
        )
        .collect()
    )
    return {
        name: [row["value"] for row in placeholders if row["name"] == name]
        for name in CONTACT_COLUMNS
    }


def prepare_for_comparison(customers: DataFrame) -> DataFrame:
    """Standardize customer records and replace placeholder values, such as a default birth date, with null."""
    records = checkpoint(standardize(customers).select("id", *COMPARED_COLUMNS))
    is_placeholder = {
        name: F.col(name).cast("string").isin(values)
        for name, values in find_placeholder_values(records).items()
    }
    return records.withColumns(
        {name: F.when(~is_placeholder[name], F.col(name)) for name in CONTACT_COLUMNS}
    )


def _get_pair_columns(name: str) -> tuple[Column, Column]:
    return F.col("record_1")[name], F.col("record_2")[name]


def _is_prefix_match(left: Column, right: Column) -> Column:
    """Check whether either string is a prefix of the other, such as an initial or a shortened name."""
    return left.startswith(right) | right.startswith(left)


def agreement_levels() -> Column:
    """Return the comparison vector for record_1 and record_2: one of `LEVELS` per column in `COMPARED_COLUMNS`."""

    def compare_column(name: str) -> Column:
        left, right = _get_pair_columns(name)
        level = F.when(left.isNull() | right.isNull(), MISSING).when(
            left == right, SAME
        )
        if name in FUZZY_COLUMNS:
            level = level.when(
                _is_prefix_match(left, right)
                | (spelling_similarity(left, right) >= 0.45),
                CLOSE,
            )
        return level.otherwise(DIFFERENT)

    return F.array(*map(compare_column, COMPARED_COLUMNS))


def measures() -> Column:
    """Return fine-grained numeric similarity features for the model, encoding missing values as -1."""

    def levenshtein_similarity(left: Column, right: Column) -> Column:
        left = left.cast("string")
        right = right.cast("string")
        return 1 - F.levenshtein(left, right) / F.greatest(
            F.length(left), F.length(right), F.lit(1)
        )

    full_names = (
        F.concat(first, F.lit(" "), last)
        for first, last in zip(
            _get_pair_columns("first_name"), _get_pair_columns("last_name")
        )
    )
    feature_cols = [
        spelling_similarity(*full_names),
        spelling_similarity(*_get_pair_columns("address")),
        *(
            levenshtein_similarity(*_get_pair_columns(name))
            for name in ("first_name", "last_name", "email_address", "date_of_birth")
        ),
        *(
            _is_prefix_match(*_get_pair_columns(name))
            for name in ("first_name", "last_name")
        ),
        *(left == right for left, right in map(_get_pair_columns, EXACT_COLUMNS)),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(-1.0)) for feature in feature_cols)
    )
