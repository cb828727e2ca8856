"""Near-duplicate document detection using SimHash with bit-sliced fingerprint comparison.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Each distinct fingerprint is split into
bands of bits. Two fingerprints within a small Hamming distance must match on most bands (Manku et al., 2007), so they
share a bucket keyed by those bands, where they are compared using `bit_planes`. Skewed buckets are split into tiles
distributed across the cluster, and each task emits only the edges needed to connect the components it found. There
are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm import bit_planes
from kinfold.llm.corpus import row_key, exclude_by_key
from kinfold.llm.ragged import RaggedArray, chunk_by_size, split_words
from kinfold.llm.tasks import (
    Batches,
    Columns,
    derive_columns,
    map_batches,
    slice_batches,
)
from kinfold.model import PAIR_COLUMNS
from kinfold.operators.components import (
    find_connected_components,
    with_cluster_aggregates,
)
from kinfold.operators.graph_tasks import union_components
from kinfold.operators.lookup import Lookup, MeasuredTable
from kinfold.sources.scratch import checkpoint, checkpoint_with_count

_MAX_BLOCKS_IN_MEMORY = 2**14
_COMPARISONS_PER_SHUFFLED_ROW = 500
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Two fingerprints match if their Hamming distance is at most `radius`.

    `tile_side` is the approximate maximum number of fingerprints on each side of a comparison tile. It only affects
    how the work is partitioned, never the result.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tile_side: int = 2048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.tile_side < 1 or not 0 <= self.radius < 32:
            raise ValueError(f"{self} needs positive sizes and a radius from 0 to 31")


def compute_fingerprints(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Replace `text` with its 64-bit `fingerprint`. Other columns are preserved, except an existing `fingerprint`.

    After ASCII lowercasing, each shingle of `shingle_words` words is joined with spaces and hashed with XXH64. A
    shorter text forms a single shingle. A fingerprint bit is set if it is set in more than half of the hashes. Null
    texts and texts without words get fingerprint 0.
    """
    return derive_columns(
        docs_df,
        "text",
        lambda texts: [_majority_bits(_hash_shingles(texts, config))],
        "fingerprint long",
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's doc_id, fingerprint, component_id (its component's smallest doc_id) and component_size.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are not truncated. Duplicate
    rows are preserved and count towards component_size. A component_id is null only if every doc_id in the group is
    null. Empty input gives empty output. Other columns are ignored. Only fingerprints are shuffled, not the texts.
    """
    groups_df = _assign_groups(docs_df, row_key(F.lit(0)), config)
    return groups_df.select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all its columns unchanged.

    The row with the smallest doc_id is kept, with nulls sorted last. Ties are broken by a hash of the row.
    """
    key = row_key("text")
    duplicates_df = _assign_groups(docs_df, key, config).filter(
        F.col("component_size") > 1
    )
    is_first = F.col("key") == F.col("first")
    retained_df = exclude_by_key(
        docs_df, key, duplicates_df.filter(~is_first).select("key")
    )
    tied_keys = MeasuredTable(
        duplicates_df.filter(is_first)
        .groupBy("key")
        .count()
        .filter(F.col("count") > 1)
        .select("key")
    )
    if not tied_keys.count:
        return retained_df
    row_struct = F.struct("*")
    resolved_ties_df = (
        docs_df.select(key.alias("key"), row_struct.alias("row"))
        .join(tied_keys.join_side, "key", "left_semi")
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return exclude_by_key(retained_df, key, tied_keys.rows).union(
        resolved_ties_df.select("row.*")
    )


def _assign_groups(docs_df: DataFrame, key: Column, config: SimHashConfig) -> DataFrame:
    """Return each row's key, fingerprint, `first` (the smallest key in its group) and component_size."""
    fingerprints_df = checkpoint(
        compute_fingerprints(docs_df.select(key.alias("key"), "text"), config)
    )
    distinct_df, n_fingerprints = checkpoint_with_count(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("own_first"), F.count("*").alias("copies")
        )
    )
    clusters_df = find_connected_components(
        _links(distinct_df.select("fingerprint"), n_fingerprints, config)
    )
    duplicates_df = checkpoint(
        distinct_df.join(
            clusters_df.withColumnRenamed("id", "fingerprint"), "fingerprint", "left"
        )
        .filter(F.col("cluster_id").isNotNull() | (F.col("copies") > 1))
        .withColumn("cluster_id", F.coalesce("cluster_id", "fingerprint"))
    )
    groups = with_cluster_aggregates(
        duplicates_df,
        F.min("own_first").alias("first"),
        F.sum("copies").alias("component_size"),
    )
    groups = Lookup(
        groups.select("fingerprint", "copies", "first", "component_size"), "fingerprint"
    )
    return groups.attach(fingerprints_df, facts_per_key="copies").select(
        "key",
        "fingerprint",
        F.coalesce("first", "key").alias("first"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def choose_bucket_masks(n_fingerprints: int, radius: int) -> np.ndarray:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    More bands give smaller buckets but more masks. The band count is chosen to minimize the estimated cost for
    `n_fingerprints`, which keeps buckets small regardless of corpus size.
    """

    def estimate_cost(n_bands: int) -> float:
        return comb(n_bands, radius) * (
            _COMPARISONS_PER_SHUFFLED_ROW
            + n_fingerprints / 2 ** (64 * (n_bands - radius) / n_bands)
        )

    n_bands = min(range(radius + 1, 65), key=estimate_cost)
    band_masks = [
        2**end - 2**start
        for start, end in pairwise(64 * i // n_bands for i in range(n_bands + 1))
    ]
    return np.array(
        [sum(subset) for subset in combinations(band_masks, n_bands - radius)],
        np.uint64,
    ).view(np.int64)


def _links(
    distinct_df: DataFrame, n_fingerprints: int, config: SimHashConfig
) -> DataFrame:
    """Return fingerprint edges that give the same connected components as all pairs within the radius."""
    fingerprint = F.col("fingerprint")
    bucket_cols = ["mask", "bits"]
    masks = choose_bucket_masks(n_fingerprints, config.radius).tolist()
    bucket_keys = F.array(
        *(fingerprint.bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    bucketed_df = distinct_df.select(
        fingerprint, F.posexplode(bucket_keys).alias(*bucket_cols)
    )
    skewed_buckets = Lookup(
        bucketed_df.groupBy(*bucket_cols)
        .count()
        .filter(F.col("count") > config.tile_side),
        *bucket_cols,
    )
    n_salts = F.ceil(F.coalesce("count", F.lit(1)) / config.tile_side)
    own_salt = F.col("own")
    other_salt = F.col("other")
    tiles_df = (
        skewed_buckets.attach(bucketed_df, facts_per_key="count")
        .withColumn("own", F.pmod(F.xxhash64(fingerprint), n_salts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .groupBy(
            *bucket_cols,
            F.least(own_salt, other_salt).alias("low"),
            F.greatest(own_salt, other_salt).alias("high"),
        )
        .agg(
            F.collect_list(F.when(own_salt <= other_salt, fingerprint)).alias(
                "queries"
            ),
            F.collect_list(F.when(own_salt > other_salt, fingerprint)).alias("others"),
        )
        .select(
            F.concat("queries", "others").alias("members"),
            F.size("queries").alias("n_queries"),
            (F.col("low") == F.col("high")).alias("on_diagonal"),
        )
        .withColumn("n_members", F.size("members"))
        .filter(F.col("n_members") > 1)
    )
    return map_batches(
        tiles_df,
        partial(_compare_tiles, config.radius),
        ",".join(f"{col_name} long" for col_name in PAIR_COLUMNS),
    )


def _compare_tiles(radius: int, batches: Batches) -> Iterator[Columns]:
    """Compare the fingerprints in each tile and yield edges from matched fingerprints to their component roots.

    The first `n_queries` members of a tile are its queries. Each query is compared with the non-query members or, in
    a diagonal tile, with the members that follow it.
    """
    for batch in slice_batches(batches, "n_members", unit_bytes=16):
        members = RaggedArray.of_lengths(
            batch["members"].flatten().to_numpy(), batch["n_members"].to_numpy()
        )
        query_ranges = RaggedArray.counting(batch["n_queries"].to_numpy())
        tile_ids = query_ranges.row_numbers()
        query_positions = members.offsets[tile_ids] + query_ranges.values
        on_diagonal = batch["on_diagonal"].to_numpy(zero_copy_only=False)[tile_ids]
        starts = np.where(
            on_diagonal,
            query_positions + 1,
            members.offsets[tile_ids] + query_ranges.lengths[tile_ids],
        )
        ends = members.offsets[tile_ids + 1]

        planes = bit_planes.to_bit_planes(members.values)
        fingerprints, node_ids = np.unique(members.values, return_inverse=True)
        roots = np.arange(len(fingerprints))
        for chunk in chunk_by_size(
            bit_planes.count_spanned_blocks(starts, ends), _MAX_BLOCKS_IN_MEMORY
        ):
            chunk_positions = query_positions[chunk]
            query_indices, match_positions = bit_planes.find_within_radius(
                planes,
                members.values[chunk_positions],
                starts[chunk],
                ends[chunk],
                radius,
            )
            roots = union_components(
                roots,
                node_ids[chunk_positions[query_indices]],
                node_ids[match_positions],
            )
        non_root_ids = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield fingerprints[non_root_ids], fingerprints[roots[non_root_ids]]


def _hash_shingles(texts: pa.Array, config: SimHashConfig) -> RaggedArray:
    words, row_indices = split_words(pc.ascii_lower(texts))
    # Append a space to each word so that every shingle is a contiguous byte range.
    word_bytes = RaggedArray.of_bytes(words).ending_with(ord(" "))
    words_by_text = RaggedArray.of_lengths(
        row_indices, np.bincount(row_indices, minlength=len(texts))
    )
    shingle_sizes = np.clip(words_by_text.lengths, 1, config.shingle_words)
    shingles = RaggedArray.counting(words_by_text.lengths - shingle_sizes + 1)
    first_word_indices = shingles.spread(words_by_text.offsets[:-1]) + shingles.values
    starts = word_bytes.offsets[first_word_indices]
    ends = word_bytes.offsets[first_word_indices + shingles.spread(shingle_sizes)] - 1
    shingle_bytes = map(
        word_bytes.values.tobytes().__getitem__, map(slice, starts.data, ends.data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(config.seed)),
        "<u8",
        len(first_word_indices),
    )
    return RaggedArray(hashes, shingles.offsets)


def _majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Compute the bitwise majority of each row's hashes, deriving the bit counts from per-byte histograms."""
    bin_offsets = hashes.row_numbers() * 256
    majority = []
    for byte_values in hashes.values.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(
            bin_offsets + byte_values, minlength=256 * len(hashes)
        ).reshape(-1, 256)
        majority.append(2 * (counts @ _BITS_OF_BYTE) > hashes.lengths[:, None])
    return (
        np.packbits(np.hstack(majority), axis=1, bitorder="little").view("<i8").ravel()
    )
