"""Blocking: a linear-size representation of a potentially quadratic set of pairs.

A members table has at least the columns `block`, `id`, `is_left` and `is_right`. It represents all pairs
of a left and a right member in the same block. Jobs that output those pairs expand it with
`generate_block_pairs`; jobs that do not need them materialized work on the members (see `thinning`).
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.limits import TILE_SIZE
from kinfold.operators.lookup import Lookup
from kinfold.operators.sieve import BloomFilter
from kinfold.sources.scratch import checkpoint

_PAIRS_PER_TASK = 4_000_000
_MAX_TASKS = 200_000
_ROLE_COLUMNS = ("block", "is_left", "is_right")

# Pairs filtered out inside the join are cheap, so tiles and tasks can be scaled up by this factor.
_FILTERED_WIDTH = 16


class Blocks:
    """Pruned block `members`, also split into `ordinary` and `crowded` (skewed) blocks.

    Most records have no duplicate and few masters match a new record, so a count prunes nearly all blocks without pairs.
    Set `filtered` if nearly all pairs are filtered out immediately; tiles are then wider, which reduces member replication.
    """

    def __init__(self, members: DataFrame, *, filtered: bool = False) -> None:
        self._width = _FILTERED_WIDTH if filtered else 1
        tile_size = TILE_SIZE.of(members)
        self._columns, self._tile_side = members.columns, tile_size * self._width
        # Count by hash to keep shuffled rows small. A collision only overestimates a block's size.
        block_hash = F.xxhash64("block").alias("_block_hash")
        counts = members.groupBy(block_hash).agg(
            F.count_if("is_left").alias("_lefts"),
            F.count_if("is_right").alias("_rights"),
            F.count("*").alias("_size"),
        )
        pair_count = F.col("_lefts").cast("double") * F.col("_rights")
        is_skewed = pair_count > tile_size**2
        # A large one-sided block has no pairs, but is retained so that the lookup can detect it as a hot key.
        retained_blocks = counts.filter(
            (F.col("_size") > 1) & ((pair_count > 0) | (F.col("_size") > tile_size))
        )
        sizes = Lookup(
            retained_blocks,
            "_block_hash",
            crowded_pairs=F.sum(F.when(is_skewed, pair_count)),
        )
        candidates = sizes.sift(members.select("*", block_hash), "_block_hash")
        if sizes.is_small or not BloomFilter.can_hold(members, sizes.count):
            with_sizes = sizes.attach(candidates, "inner", facts_per_key="_size")
            with_sizes = with_sizes if sizes.is_small else checkpoint(with_sizes)
        else:
            # Only large blocks need their size, and there are few enough of them to avoid shuffling the members.
            large_blocks = Lookup(
                sizes.rows.filter(F.col("_size") > tile_size), "_block_hash"
            )
            with_sizes = (
                large_blocks.attach(candidates, facts_per_key="_size")
                .fillna({"_lefts": 1, "_rights": 1})
                .filter(pair_count > 0)
            )

        self._crowded_pairs = sizes.measures["crowded_pairs"]
        self._sized = with_sizes.filter(is_skewed)
        self.members = with_sizes.select(self._columns)
        self.ordinary = with_sizes.filter(~is_skewed).select(self._columns)
        self._paired = with_sizes.filter(
            ~is_skewed & (pair_count > 0) & F.col("block").isNotNull()
        ).select(self._columns)
        self.crowded = (
            self._sized.select(self._columns) if self._crowded_pairs else None
        )

    def ordinary_pairs(self) -> DataFrame:
        """Generate pairs for the non-skewed blocks, each of which fits in a single tile."""
        lefts = F.collect_list(
            F.when(F.col("is_left"), F.struct(*self._carried(1)))
        ).alias("_lefts")
        rights = F.collect_list(
            F.when(F.col("is_right"), F.struct(*self._carried(2)))
        ).alias("_rights")
        # A self-join would shuffle each member once per side. The hash comes first since it sorts much faster than strings.
        blocks = (
            self._paired.repartition("block")
            .groupBy(F.xxhash64("block"), "block")
            .agg(lefts, rights)
        )
        return (
            blocks.select(F.inline("_lefts"), "_rights")
            .select("*", F.inline("_rights"))
            .drop("_rights")
        )

    def crowded_pairs(self) -> DataFrame:
        """Generate pairs for the skewed blocks, salting each block into a grid of tiles distributed across tasks."""

        def bucket_count(size_col: str, other_size_col: str) -> Column:
            return F.ceil(
                F.col(size_col)
                / F.greatest(
                    F.lit(self._tile_side), self._tile_side**2 / F.col(other_size_col)
                )
            )

        def hash_bucket(num_buckets: Column) -> Column:
            return F.pmod(F.xxhash64("id"), num_buckets)

        def explode_buckets(num_buckets: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), num_buckets - 1))

        num_rows = bucket_count("_lefts", "_rights")
        num_columns = bucket_count("_rights", "_lefts")
        left = self._side(
            self._sized,
            1,
            hash_bucket(num_rows).alias("_row"),
            explode_buckets(num_columns).alias("_column"),
        )
        right = self._side(
            self._sized,
            2,
            explode_buckets(num_rows).alias("_row"),
            hash_bucket(num_columns).alias("_column"),
        )
        join_keys = ["block", "_row", "_column"]
        # Tiles have small inputs and large outputs, so size the partitions by pair count rather than input bytes.
        parallelism = left.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(parallelism, ceil(self._crowded_pairs / _PAIRS_PER_TASK / self._width)),
            _MAX_TASKS,
        )
        left = left.repartition(num_partitions, *join_keys)
        right = right.repartition(num_partitions, *join_keys)
        return left.join(right.hint("merge"), join_keys).drop(*join_keys)

    def _carried(self, side: int) -> list[Column]:
        return [
            F.col(name).alias(f"{name}_{side}")
            for name in self._columns
            if name not in _ROLE_COLUMNS
        ]

    def _side(self, members: DataFrame, side: int, *extra_cols: Column) -> DataFrame:
        return members.filter("is_left" if side == 1 else "is_right").select(
            "block", *self._carried(side), *extra_cols
        )


def generate_block_pairs(members: DataFrame, *, filtered: bool = False) -> DataFrame:
    """Return one row per block, left member and right member, with member columns suffixed _1 and _2.

    A member on both sides may be paired with itself; callers filter out self-pairs by comparing ids.
    """
    blocks = Blocks(members, filtered=filtered)
    pairs = blocks.ordinary_pairs()
    return (
        pairs if blocks.crowded is None else pairs.unionByName(blocks.crowded_pairs())
    )


def with_side_flags(
    df: DataFrame, *, left: Column | bool = True, right: Column | bool = True
) -> DataFrame:
    """Add `is_left` and `is_right` flags for the sides of a pair that each row can appear on."""
    return df.withColumns({"is_left": F.lit(left), "is_right": F.lit(right)})
