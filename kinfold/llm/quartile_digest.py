"""Quartile-based similarity digests, adapted from the TLSH locality-sensitive hash (Oliver et al., 2013).

Byte triplets from a sliding window are hashed into buckets and counted. The digest stores the quartile of each
bucket's count, which is robust to small edits, along with the text length and the spread of the counts.

Binary layout: one byte for the length, four bits each for the ratios Q1/Q3 and Q2/Q3 in sixteenths, then two bits
per bucket. Digests are compared with native column expressions, without Python UDFs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.ragged import RaggedArray
from kinfold.llm.tasks import derive_columns

BUCKETS = 512

_WINDOW_BYTES = 5
_STEP_BYTES = 2**16
_LENGTH_STEPS_PER_DOUBLING = 8
_HEADER_BYTES = 2
_WORD_BYTES = 8
_LOW_BITS_MASK = 0x5555555555555555

# Odd constants that mix the bits of a 32-bit word.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


def compute_quartile_digests(
    docs_df: DataFrame, buckets: int = BUCKETS, text: str = "text", name: str = "digest"
) -> DataFrame:
    """Replace the `text` column with a digest column called `name`. Identical texts have identical digests.

    Every text gets a digest: null is treated as empty, and both ends are padded so that even a single byte is
    counted. Long texts are not truncated. Buckets with tied counts are assigned the lower quartile. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns are preserved, except
    an existing `name` column. No shuffle is required.
    """
    if buckets.bit_count() != 1 or not 16 <= buckets <= 1024:
        raise ValueError(
            f"buckets must be a power of two from 16 to 1024, not {buckets}"
        )
    return derive_columns(
        docs_df,
        text,
        lambda texts: [_compute_digests(RaggedArray.of_bytes(texts), buckets)],
        f"`{name}` binary",
    )


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to at most twice the bucket count.

    Each bucket contributes the distance between its two quartiles, or 6 between the lowest and the highest. The length
    contributes up to 0.5 per bucket, reached at a length ratio of four, and the two quartile ratios up to 0.125 each.
    The result is null if either digest is null or their bucket counts differ.
    """

    def header_field_distance(shift: int, mask: int, max_distance: int) -> Column:
        fields = [
            F.shiftright(_read_int64(digest, 1, _HEADER_BYTES), shift).bitwiseAND(mask)
            for digest in (left, right)
        ]
        return F.least(F.abs(fields[0] - fields[1]), F.lit(max_distance)) / max_distance

    def read_words(digest: Column) -> Column:
        starts = F.sequence(
            F.lit(_HEADER_BYTES + 1), F.length(digest), F.lit(_WORD_BYTES)
        )
        return F.transform(
            starts, lambda start: _read_int64(digest, start, _WORD_BYTES)
        )

    def word_distance(left_codes: Column, right_codes: Column) -> Column:
        diff_bits = left_codes.bitwiseXOR(right_codes)
        low_diff = diff_bits.bitwiseAND(_LOW_BITS_MASK)
        high_diff = F.shiftright(diff_bits, 1).bitwiseAND(_LOW_BITS_MASK)
        # If both bits differ, the base score is 1 + 2. Add 3 for the outer quartiles and subtract 2 for the inner ones.
        both_diff = low_diff.bitwiseAND(high_diff)
        inner_mask = left_codes.bitwiseXOR(F.shiftright(left_codes, 1))
        corrections = 3 * F.bit_count(both_diff) - 5 * F.bit_count(
            both_diff.bitwiseAND(inner_mask)
        )
        return F.bit_count(low_diff) + 2 * F.bit_count(high_diff) + corrections

    buckets = _bucket_count(left)
    body_distance = F.aggregate(
        F.zip_with(read_words(left), read_words(right), word_distance),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    header_distance = (
        header_field_distance(8, 0xFF, 2 * _LENGTH_STEPS_PER_DOUBLING) / 2
        + (header_field_distance(4, 0xF, 8) + header_field_distance(0, 0xF, 8)) / 8
    )
    return F.when(
        F.length(left) == F.length(right),
        F.least(body_distance + F.ceil(header_distance * buckets), 2 * buckets),
    )


def likeness(left: Column, right: Column) -> Column:
    """Convert `difference` to a similarity score from 0 (maximum distance) to 1 (identical digests)."""
    return 1 - difference(left, right) / (2 * _bucket_count(left))


def _bucket_count(digest: Column) -> Column:
    return 4 * (F.length(digest) - _HEADER_BYTES)


def _read_int64(digest: Column, start: Column | int, n_bytes: int) -> Column:
    """Read up to eight bytes as a signed 64-bit integer."""
    return F.conv(F.hex(F.substring(digest, start, n_bytes)), 16, -10).cast("long")


def _compute_digests(texts: RaggedArray, buckets: int) -> list[bytes]:
    counts = _count_triplets(texts, buckets)
    quartiles = np.sort(counts, axis=1)[:, buckets // 4 - 1 : -1 : buckets // 4]
    codes = sum((counts > quartile[:, None]).view(np.uint8) for quartile in quartiles.T)
    body = (
        codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    )
    log_lengths = np.floor(_LENGTH_STEPS_PER_DOUBLING * np.log2(texts.lengths + 1))
    ratios = np.minimum(16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1), 15)
    header = np.column_stack([log_lengths, ratios[:, 0] << 4 | ratios[:, 1]]).astype(
        np.uint8
    )
    return [digest.tobytes() for digest in np.hstack([header, body])]


def _count_triplets(texts: RaggedArray, buckets: int) -> np.ndarray:
    """Return counts indexed by [text, bucket]. Each window yields six triplets: its last byte with any two others."""
    padding = _WINDOW_BYTES - 1
    # Zero padding prevents windows from spanning two texts. A window belongs to the text it ends in or just after.
    padded_bytes = np.insert(texts.values, np.repeat(texts.offsets, padding), 0)
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), texts.lengths + padding
    )
    counts = np.zeros((len(texts), buckets), np.int64)
    for start in range(0, len(row_indices), _STEP_BYTES):
        rows = row_indices[start : start + _STEP_BYTES]
        window = [
            padded_bytes[start + offset :][: len(rows)].astype(np.uint32)
            for offset in range(_WINDOW_BYTES)
        ]
        counts_view = counts[rows[0] : rows[-1] + 1].reshape(-1)
        bin_offsets = (rows - rows[0]) * np.uint32(buckets)
        for salt, (first, second) in enumerate(combinations(window[:-1], 2), 1):
            hashes = (
                np.uint32(salt << 24) | first << 16 | second << 8 | window[-1]
            ) * _HASH_MULTIPLIERS[0]
            hashes = (hashes ^ hashes >> 15) * _HASH_MULTIPLIERS[1]
            counts_view += np.bincount(
                bin_offsets + (hashes >> 33 - buckets.bit_length()),
                minlength=len(counts_view),
            )
    return counts
