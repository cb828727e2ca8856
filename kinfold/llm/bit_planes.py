"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed: plane b is one machine word holding bit b of every fingerprint. One XOR
with a query bit then compares all 64 lanes. Carry-save adders accumulate the differences into bit-sliced counters,
and a block is pruned as soon as all its counters exceed the radius.
"""

from __future__ import annotations

from functools import reduce
from itertools import zip_longest

import numpy as np

from kinfold.llm.ragged import RaggedArray

LANES = 64

_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_STEP = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into planes[bit, block], padding the last block with the last fingerprint."""
    bits = _bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES), "edge"))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the stored fingerprints in its [start, end) range.

    Returns the query and fingerprint indices of all pairs with a Hamming distance of at most `radius`.
    """
    block_offsets = RaggedArray.counting(count_spanned_blocks(starts, ends))
    query = block_offsets.row_numbers()
    block = starts[query] // LANES + block_offsets.values
    # Reject lanes outside the range up front.
    rejected = _low_lanes_mask(starts[query] - block * LANES) | ~_low_lanes_mask(
        ends[query] - block * LANES
    )
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    bias = 2 ** radius.bit_length() - 1 - radius
    counters = [
        np.full_like(rejected, _ALL_LANES if bias >> i & 1 else 0)
        for i in range(radius.bit_length())
    ]
    stride = 64 // _PLANES_PER_STEP
    for step in range(stride):
        # Candidates already match on some runs of bits, so each step samples planes across the whole fingerprint.
        query_bits = queries.view(np.int64)[query]
        differences = [
            planes[bit][block] ^ (query_bits << 63 - bit >> 63).view(np.uint64)
            for bit in range(step, 64, stride)
        ]
        counters, overflow = _add_to_counters(counters, differences)
        rejected |= overflow
        active = np.flatnonzero(rejected != _ALL_LANES)
        if len(active) < len(rejected):
            query, block, rejected, *counters = (
                array[active] for array in (query, block, rejected, *counters)
            )
    hit, lane = np.nonzero(_bits(~rejected))
    return query[hit], block[hit] * LANES + lane


def count_spanned_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.where(starts < ends, -(-ends // LANES) - starts // LANES, 0)


def _add_to_counters(
    counters: list[np.ndarray], addends: list[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Add one-bit planes to bit-sliced counters (LSB first). Return the new counters and the overflow mask."""
    sums = []
    for plane in counters:
        carries = []
        for a, b in zip_longest(addends[::2], addends[1::2], fillvalue=np.uint64(0)):
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & plane)
            plane = partial_sum ^ plane
        sums.append(plane)
        addends = carries
    return sums, reduce(np.bitwise_or, addends)


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    lanes = np.clip(count, 0, LANES).astype(np.uint64)
    return np.where(
        lanes == LANES, _ALL_LANES, (np.uint64(1) << lanes % LANES) - np.uint64(1)
    )


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
