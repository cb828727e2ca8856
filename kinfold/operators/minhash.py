"""Approximate similarity join for long texts using MinHash LSH (Broder 1997; Indyk and Motwani 1998).

Texts that collide in any band become candidates, which are verified exactly, so there are no false positives.
A pair with similarity s is missed with probability (1 - s ** rows_per_band) ** num_bands: with the defaults, 0.4%
at 0.7 and less than one in a million at 0.8. Texts with identical trigrams are never missed.

Chance band collisions between dissimilar texts grow quadratically with table size. The join prunes them using the
`parity` of their trigrams, which never drops a similar pair, so they are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.similarity import parity, spelling_similarity, trigrams
from kinfold.functions.text import words
from kinfold.operators.blocks import generate_block_pairs, with_side_flags
from kinfold.operators.matching import order_pair_ids
from kinfold.sources.scratch import checkpoint

BANDS, ROWS = 64, 7

# A full record has too many trigrams for one parity bitmap, so their hashes are split in two by sign.
_HASH_HALF_FILTERS = {
    "low": lambda trigram_hash: trigram_hash < 0,
    "high": lambda trigram_hash: trigram_hash >= 0,
}

# Ensures rounding errors loosen the filter rather than tighten it.
_EPSILON = 1e-9


def _band_keys(hashes: Column, num_bands: int, rows_per_band: int) -> Column:
    """Compute one LSH key per band from a non-empty array of trigram hashes."""
    coefficients = np.random.default_rng(0).integers(
        2**64, size=(2, num_bands * rows_per_band), dtype=np.uint64
    ) | np.uint64(1)
    permutation_coefficients = coefficients[0].astype(np.uint32)
    band_coefficients = coefficients[1]

    @F.arrow_udf("array<long>")
    def compute_band_keys(hash_arrays: pa.Array) -> pa.Array:
        flat_hashes = hash_arrays.flatten().to_numpy().astype(np.uint32)
        end_offsets = np.cumsum(hash_arrays.value_lengths().to_numpy())
        signatures = np.stack(
            [
                np.multiply.outer(text_hashes, permutation_coefficients).min(axis=0)
                for text_hashes in np.split(flat_hashes, end_offsets[:-1])
            ]
        )
        band_hashes = (
            (signatures * band_coefficients)
            .reshape(-1, rows_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(band_hashes) + 1, num_bands, dtype=np.int32), band_hashes
        )

    return compute_band_keys(hashes)


def _could_be_similar(threshold: float) -> Column:
    hamming_distance = sum(
        F.bit_count(F.col(f"{half}_1").bitwiseXOR(F.col(f"{half}_2")))
        for half in _HASH_HALF_FILTERS
    )
    return (
        hamming_distance
        <= (1 - threshold) / (1 + threshold) * (F.col("size_1") + F.col("size_2"))
        + _EPSILON
    )


def find_similar_texts(
    records: DataFrame,
    text: Column,
    threshold: float,
    num_bands: int = BANDS,
    rows_per_band: int = ROWS,
) -> DataFrame:
    """Return matched_id_1, matched_id_2 and similarity for nearly all pairs with text similarity >= `threshold`."""
    normalized = checkpoint(
        records.select("id", words(text).alias("spelling")).dropna()
    )
    hashes = F.transform(
        trigrams(F.col("spelling")), lambda trigram: F.xxhash64(trigram)
    )
    distinct_texts = checkpoint(
        normalized.groupBy("spelling")
        .agg(F.min("id").alias("id"))
        .withColumn("trigrams", hashes)
    )
    band_keys = _band_keys(F.col("trigrams"), num_bands, rows_per_band)
    parities = (
        parity(F.filter("trigrams", predicate)).alias(half)
        for half, predicate in _HASH_HALF_FILTERS.items()
    )
    sketches = checkpoint(
        distinct_texts.select(
            "id",
            F.array_size("trigrams").alias("size"),
            *parities,
            band_keys.alias("block"),
        )
    )
    candidates = (
        generate_block_pairs(
            with_side_flags(sketches.withColumn("block", F.explode("block"))),
            filtered=True,
        )
        .filter((F.col("id_1") < F.col("id_2")) & _could_be_similar(threshold))
        .select("id_1", "id_2")
        .distinct()
    )
    for side in (1, 2):
        side_texts = distinct_texts["id", "spelling"].toDF(
            f"id_{side}", f"spelling_{side}"
        )
        candidates = candidates.join(side_texts.hint("merge"), f"id_{side}")
    left = F.col("spelling_1")
    right = F.col("spelling_2")
    scored_pairs = candidates.select(
        left, right, spelling_similarity(left, right)
    ).toDF("spelling", "block", "similarity")
    similar_pairs = checkpoint(scored_pairs).filter(F.col("similarity") >= threshold)

    # Expand to record pairs: each text's block holds its own records, plus those of similar texts on the left side.
    exact_members = normalized.select(
        "id",
        F.col("spelling").alias("block"),
        F.lit(None).cast("double").alias("similarity"),
    )
    fuzzy_members = normalized.join(similar_pairs, "spelling").drop("spelling")
    pairs = generate_block_pairs(
        with_side_flags(exact_members).unionByName(
            with_side_flags(fuzzy_members, right=False)
        )
    )
    return pairs.filter(
        F.col("similarity_1").isNotNull() | (F.col("id_1") < F.col("id_2"))
    ).select(
        *order_pair_ids("id_1", "id_2"),
        F.coalesce("similarity_1", F.lit(1.0)).alias("similarity"),
    )
