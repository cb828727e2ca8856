import math
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from kinfold.llm.quartile_digest import (
    BUCKETS,
    difference,
    likeness,
    compute_quartile_digests,
)
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, documents, stored


def reference_digest(text: str | None, buckets: int) -> str:
    data = bytes(4) + (text or "").encode() + bytes(4)
    counts = [0] * buckets
    for end in range(4, len(data)):
        for salt, pair in enumerate(combinations(data[end - 4 : end], 2), 1):
            hashed = int.from_bytes([salt, *pair, data[end]]) * 0x9E3779B1 % 2**32
            counts[(hashed ^ hashed >> 15) * 0x85EBCA6B % 2**32 * buckets >> 32] += 1
    quartiles = [sorted(counts)[buckets * quarter // 4 - 1] for quarter in (1, 2, 3)]
    codes = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    ratios = "".join(
        f"{min(15, 16 * quartile // max(1, quartiles[2])):x}"
        for quartile in quartiles[:2]
    )
    return f"{int(8 * math.log2(len(data) - 7)):02x}{ratios}{int(codes, 4):0{buckets // 2}x}"


def reference_difference(left: str, right: str) -> int:
    codes = (
        [int(digest[4:], 16) >> 2 * bucket & 3 for bucket in range(BUCKETS)]
        for digest in (left, right)
    )
    body_distance = sum((0, 1, 2, 6)[abs(a - b)] for a, b in zip(*codes))
    length_diff, *ratio_diffs = (
        abs(int(left[field], 16) - int(right[field], 16)) for field in (slice(2), 2, 3)
    )
    header_distance = (
        min(length_diff, 16) / 32 + sum(min(diff, 8) for diff in ratio_diffs) / 64
    )
    return min(2 * BUCKETS, body_distance + math.ceil(header_distance * BUCKETS))


def compare_digests(
    spark, left_texts: list[str | None], right_texts: list[str | None]
) -> list[dict]:
    digests_df = compute_quartile_digests(
        compute_quartile_digests(
            documents(spark, left_texts, other=right_texts), name="one"
        ),
        text="other",
        name="other",
    )
    digest_cols = F.col("one"), F.col("other")
    return by_id(
        digests_df.withColumns(
            {"difference": difference(*digest_cols), "likeness": likeness(*digest_cols)}
        )
    )


@pytest.mark.parametrize("buckets", [16, BUCKETS])
def test_digests_match_reference(spark, buckets):
    rows = by_id(
        compute_quartile_digests(documents(spark, EDGE_CASE_TEXTS).coalesce(1), buckets)
    )
    assert [row["digest"].hex() for row in rows] == [
        reference_digest(text, buckets) for text in EDGE_CASE_TEXTS
    ]


def test_distance_matches_reference_and_similarity_is_bounded(spark):
    texts = [*EDGE_CASE_TEXTS[:-3], *(doc["text"] for doc in stored("documents")[:8])]
    pairs = [(left, right) for left in texts for right in texts]
    for row, (left, right) in zip(
        compare_digests(spark, *map(list, zip(*pairs))), pairs, strict=True
    ):
        assert row["difference"] == reference_difference(
            row["one"].hex(), row["other"].hex()
        )
        assert 0 <= row["likeness"] <= 1 and (row["likeness"] == 1) == (
            (left or "") == (right or "")
        )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    texts = sorted(
        {
            doc["text"]
            for doc in stored("documents")
            if doc["lang"] == "en" and doc["n_chars"] > 300
        },
        key=len,
    )
    scores = []
    for fraction in (0.05, 0.33, 1):
        edited = [
            text[int(fraction * len(text)) :] + other[: int(fraction * len(text))]
            for text, other in zip(texts, texts[5:])
        ]
        scores.append(
            [row["likeness"] for row in compare_digests(spark, texts[:-5], edited)]
        )
    assert (
        mean(
            minor_edit > major_edit > unrelated
            for minor_edit, major_edit, unrelated in zip(*scores)
        )
        > 0.95
    )


def test_similarity_is_null_for_null_digests_or_mismatched_lengths(spark):
    pairs_df = spark.createDataFrame(
        [(None, bytes(6)), (bytes(6), None), (bytes(6), bytes(10))],
        "one binary, other binary",
    )
    assert [
        row[0]
        for row in pairs_df.select(likeness(pairs_df.one, pairs_df.other)).collect()
    ] == [None] * 3


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    rows = by_id(
        compute_quartile_digests(
            documents(spark, ["a", "a", "a"], [1, 1, None], digest=["x"] * 3), 16
        )
    )
    assert rows == [
        {"doc_id": doc_id, "digest": bytes.fromhex(reference_digest("a", 16))}
        for doc_id in (None, 1, 1)
    ]
    assert compute_quartile_digests(documents(spark, [])).collect() == []
