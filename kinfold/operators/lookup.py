"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kinfold.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from kinfold.operators.sieve import BloomFilter
from kinfold.sources.scratch import checkpoint_with_metrics


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc + _estimate_bytes(element, data_type.elementType),
        )
        return 24 + F.coalesce(element_bytes, F.lit(0))
    if isinstance(data_type, StringType | BinaryType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    return 8


class MeasuredTable:
    """A checkpointed DataFrame with its row count, estimated size and any additional aggregate `measures`."""

    def __init__(self, rows: DataFrame, **measures: Column) -> None:
        total_bytes = F.sum(
            F.lit(8)
            + sum(
                _estimate_bytes(F.col(field.name), field.dataType)
                for field in rows.schema
            )
        )
        self.rows, self.measures = checkpoint_with_metrics(
            rows, row_count=F.count("*"), byte_count=total_bytes, **measures
        )
        self.count: int = self.measures["row_count"]
        self.is_small: bool = self.measures["byte_count"] <= BROADCAST_BYTES.of(rows)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, or a shuffle join hint otherwise."""
        return (
            F.broadcast(self.rows)
            if self.is_small
            else self.rows.hint(self._shuffled_join)
        )

    def sift(self, facts: DataFrame, key: str) -> DataFrame:
        """Drop most unmatched facts with a Bloom filter, where possible, before a shuffle join on `key`."""
        keys = self.rows.select(key)
        if (
            self.is_small
            or not BloomFilter.can_hold(keys, self.count)
            or facts.select(key).dtypes != keys.dtypes
        ):
            return facts
        return BloomFilter(keys, self.count).passing(facts)

    @property
    def _shuffled_join(self) -> str:
        """The shuffle join hint. A hash join avoids sorting the larger side but needs small partitions on this side."""
        num_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            "shuffle_hash"
            if self.measures["byte_count"]
            <= num_partitions * BROADCAST_BYTES.of(self.rows)
            else "merge"
        )


class Lookup(MeasuredTable):
    """A lookup table with at most one row per key, reusable across joins to larger tables."""

    def __init__(self, rows: DataFrame, *key: str, **measures: Column) -> None:
        super().__init__(rows, **measures)
        self.key = list(key)

    def attach(
        self, facts: DataFrame, how: str = "left", *, facts_per_key: str | None = None
    ) -> DataFrame:
        """Join this lookup to `facts` on its key; `how` is 'left' or 'inner'.

        A small lookup is broadcast. Otherwise hot keys, including null, are salted to spread their facts across
        tasks, and the lookup row is replicated for each salt. Hot keys are detected by counting the facts,
        unless `facts_per_key` names a lookup column that already holds those counts.
        """
        if self.is_small:
            return facts.join(self.join_side, self.key, how)
        key_hash = F.xxhash64(*self.key).alias("_key_hash")
        key_counts = (
            self.rows.select(key_hash, facts_per_key)
            if facts_per_key
            else facts.groupBy(key_hash).count()
        )
        required_salts = F.ceil(
            F.col(facts_per_key or "count") / HOT_KEY_ROWS.of(facts)
        )
        hot_keys = MeasuredTable(
            key_counts.select("_key_hash", required_salts.alias("_shares")).filter(
                F.col("_shares") > 1
            )
        )
        if not hot_keys.count:
            return facts.join(self.join_side, self.key, how)

        def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = rows.select("*", key_hash).join(
                hot_keys.join_side, "_key_hash", "left"
            )
            return with_salt_counts.withColumn("_salt", salt).drop(
                "_key_hash", "_shares"
            )

        num_salts = F.coalesce("_shares", F.lit(1))
        # Salt by id to avoid reading the other columns, unless id is missing or part of the join key.
        salt_columns = (
            ["id"] if "id" in facts.columns and "id" not in self.key else facts.columns
        )
        salted_facts = add_salt(facts, F.pmod(F.xxhash64(*salt_columns), num_salts))
        replicated_lookup = add_salt(
            self.rows, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(
            replicated_lookup.hint(self._shuffled_join), [*self.key, "_salt"], how
        ).drop("_salt")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` with a null-safe semi join on all columns of `keys`. A small key set avoids shuffling `rows`."""
    distinct_keys = MeasuredTable(
        keys.select(F.struct(*keys.columns).alias("_wanted")).distinct()
    )
    candidates = distinct_keys.sift(
        rows.withColumn("_wanted", F.struct(*keys.columns)), "_wanted"
    ).drop("_wanted")
    return candidates.join(
        distinct_keys.join_side,
        F.struct(*keys.columns) == F.col("_wanted"),
        "left_semi",
    )
