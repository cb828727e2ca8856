import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from kinfold.llm import bit_planes
from kinfold.llm.queries import simhash_groups
from kinfold.llm.simhash import (
    SimHashConfig,
    choose_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, documents, stored, tables


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = [
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def reference_components(fingerprints: list[int], radius: int = 4) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def generate_near_duplicates(count: int) -> list[str]:
    """Generate dense clusters, chains and singletons by replacing a few words in earlier texts."""
    rng = random.Random(count)
    texts = [[f"w{i}" for i in range(300)]]
    while len(texts) < count:
        texts.append(list(rng.choice([texts[0], texts[-1], texts[-1], texts[-1]])))
        for position in rng.sample(range(300), rng.randrange(4)):
            texts[-1][position] = f"x{rng.random()}"
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_hamming_search_matches_popcount(radius):
    rng = np.random.default_rng(radius)
    flips = rng.random((700, 64)) < (radius + 1) / 110
    values = np.packbits(flips, axis=1).view(np.int64).ravel() ^ -0x1234567890ABCDEF
    starts, ends = rng.integers(0, 701, (2, 700))
    actual = bit_planes.find_within_radius(
        bit_planes.to_bit_planes(values), values, starts, ends, radius
    )
    in_range = (starts[:, None] <= np.arange(700)) & (np.arange(700) < ends[:, None])
    expected = np.nonzero(
        in_range
        & (np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius)
    )
    assert 0 < len(expected[0]) < in_range.sum() and np.array_equal(actual, expected)


@pytest.mark.parametrize("count", [0, 10**6, 10**8, 10**11])
def test_close_fingerprints_share_a_small_bucket_at_any_corpus_size(count):
    masks = choose_bucket_masks(count, 4).view(np.uint64).tolist()
    rng = random.Random(count)
    assert (
        len(masks) <= 70 and count / 2 ** min(mask.bit_count() for mask in masks) < 2000
    )
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not difference & mask for mask in masks)


@pytest.mark.parametrize(
    ("session", "tile_side"), [("spark", 2048), ("tight_spark", 9)]
)
def test_groups_match_all_pairs_reference(request, session, tile_side):
    texts = EDGE_CASE_TEXTS + generate_near_duplicates(500)
    docs = documents(request.getfixturevalue(session), texts)
    rows = by_id(find_near_duplicate_groups(docs, SimHashConfig(tile_side=tile_side)))
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = reference_components(fingerprints)
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [(row["component_id"], row["component_size"]) for row in rows] == [
        (c, components.count(c)) for c in components
    ]
    assert len(set(components)) > 50 and max(Counter(components).values()) > 100


def test_deduplication_keeps_one_row_per_group(either_spark):
    texts = ["a b", "A  b", "a b", "c d", "c d", "e f", "g h", "g h", None, " "]
    ids = [4, 2, None, 7, 7, 7, None, None, 9, 8]
    docs = documents(either_spark, texts, ids, key=["x"] * 10, fingerprint=[None] * 10)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, "A  b"), (7, "c d"), (7, "e f"), (None, "g h"), (8, " ")]
    assert Counter(map(tuple, deduplicated.collect())) == Counter(
        (*row, "x", None) for row in expected
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_outputs_hex_fingerprints(spark):
    fingerprints = [reference_fingerprint(doc["text"]) for doc in stored("documents")]
    expected = [
        (f"{value:016x}", label)
        for value, label in zip(fingerprints, reference_components(fingerprints))
    ]
    assert [
        (row["fingerprint"], row["component_id"])
        for row in by_id(simhash_groups(spark, tables()))
    ] == expected
