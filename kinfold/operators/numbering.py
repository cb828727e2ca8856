"""Gap-free row numbers and running aggregates that avoid moving a whole table or group to a single partition.

Rows are range-partitioned. Each partition is computed independently, then offset by the preceding partitions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import bit_mask
from kinfold.operators.id_set import bitmap_word_index
from kinfold.operators.lookup import MeasuredTable
from kinfold.sources.scratch import checkpoint


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    last_number: int = 0,
) -> DataFrame:
    """Add consecutive row numbers starting at `last_number` + 1. The `order_by` ordering must have no ties."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per partition, so the result is bounded by the number of shuffle partitions.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.max("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, row_count, max_row_id in partition_stats:
        last_number += row_count
        offsets[partition_id] = last_number - max_row_id
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<long>")[F.col("_range")]
    return partitioned.select(
        (F.col("_place") + offset).alias(output_column), *df.columns
    )


def number_by_id(
    df: DataFrame,
    sort_last: Column,
    id_column: str,
    output_column: str,
    last_number: int = 0,
) -> DataFrame:
    """Apply `number_rows` by the non-null `sort_last` flag, then id, optimized for wide rows that are cheap to rescan.

    Only the ids are sorted. A row's number is the first number in its bitmap word plus the count of preceding ids
    in that word, tracked separately for each flag value.
    """
    flagged = df.withColumn("_later", sort_last)
    row_id = F.col(id_column)
    flag = F.col("_later")
    numbered_ids = number_rows(
        flagged.select(flag, row_id), [flag, row_id], output_column, last_number
    )
    aggregates = [F.count("*").alias("_size")]
    for flag_value, condition in enumerate([~flag, flag]):
        aggregates.append(
            F.zeroifnull(F.bit_or(F.when(condition, bit_mask(row_id)))).alias(
                f"_bits_{flag_value}"
            )
        )
        aggregates.append(
            F.min(F.when(condition, F.col(output_column))).alias(f"_first_{flag_value}")
        )
    bitmap_words = MeasuredTable(
        numbered_ids.groupBy(bitmap_word_index(row_id).alias("_stretch")).agg(
            *aggregates
        ),
        null_or_repeated=F.sum(
            F.col("_size") - F.bit_count("_bits_0") - F.bit_count("_bits_1")
        ),
    )
    if bitmap_words.measures["null_or_repeated"]:
        return number_rows(df, [sort_last, id_column], output_column, last_number)
    bits, first_number = (
        F.when(flag, F.col(f"_{field}_1")).otherwise(F.col(f"_{field}_0"))
        for field in ("bits", "first")
    )
    bits_through_id = F.call_function(
        "shiftleft", bits, (63 - row_id.bitwiseAND(63)).cast("int")
    )
    row_number = (first_number + F.bit_count(bits_through_id) - 1).alias(output_column)
    return flagged.join(
        bitmap_words.join_side, bitmap_word_index(row_id) == F.col("_stretch")
    ).select(row_number, *df.columns)


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    amount: Column | int = 1,
) -> DataFrame:
    """Add the cumulative sum of `amount` per group, including the current row. Defaults to a running count."""
    return _running_aggregate(
        df,
        group_by,
        order_by,
        output_column,
        F.lit(amount).cast("long"),
        F.sum,
        lambda a, b: F.coalesce(a + b, a, b),
    )


def running_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    value: Column,
) -> DataFrame:
    """Add the cumulative minimum of `value` per group, including the current row."""
    return _running_aggregate(
        df, group_by, order_by, output_column, value, F.min, F.least
    )


def _running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    key_columns = ["_range", *group_by]
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    prefix_aggregates = (
        partitioned.groupBy(*key_columns)
        .agg(aggregate(value).alias("_whole"))
        .select(
            F.struct(*key_columns).alias("_key"),
            aggregate("_whole").over(preceding_window).alias("_before"),
        )
        .filter(F.col("_before").isNotNull())
    )
    return (
        partitioned.withColumn(
            "_within",
            aggregate(value).over(Window.partitionBy(*key_columns).orderBy(*order_by)),
        )
        .join(
            F.broadcast(prefix_aggregates),
            F.struct(*key_columns) == F.col("_key"),
            "left",
        )
        .select(
            *df.drop(output_column).columns,
            combine(F.col("_within"), F.col("_before")).alias(output_column),
        )
    )


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum value of a column, or 0 if it has no non-null values."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]
