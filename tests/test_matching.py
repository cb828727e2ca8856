"""Test blocking, similarity joins and pair pruning against a brute-force comparison of all pairs."""

import random
from itertools import combinations, product

import pytest

from kinfold.operators.matching import find_matches, find_matches_between
from kinfold.operators.survivorship import build_golden_values
from kinfold.operators.thinning import find_spanning_pairs
from kinfold.plans.resolution import Resolution
from kinfold.policies import CUSTOMERS
from kinfold.rules import RuleError, rules_from_config
from tests import by_hand
from tests.helpers import frame, sorted_tuples
from tests.made_up import make_decision, person


def fuzzy_comparison(column: str, threshold: float) -> dict:
    return {"column": column, "similarity": threshold}


CONFIG = {
    1: [[fuzzy_comparison("first_name", 0.2)], ["country"]],
    2: [[fuzzy_comparison("first_name", 0.5)], [fuzzy_comparison("last_name", 0.4)]],
    3: [
        [fuzzy_comparison("first_name", 0.3)],
        [fuzzy_comparison("last_name", 1 / 3)],
        [fuzzy_comparison("address", 0.35)],
    ],
    4: [
        [
            fuzzy_comparison("address", 0.8),
            fuzzy_comparison("last_name", 1),
            "first_name",
        ]
    ],
    5: [[fuzzy_comparison("address", 0.6)]],
}


def holds(conditions: list, left: dict, right: dict) -> bool:
    def compare(comparison) -> bool:
        if isinstance(comparison, str):
            return (
                left[comparison] is not None and left[comparison] == right[comparison]
            )
        return (
            by_hand.similarity(left[comparison["column"]], right[comparison["column"]])
            >= comparison["similarity"]
        )

    return all(any(map(compare, condition)) for condition in conditions)


@pytest.fixture(scope="module")
def lookalikes() -> list[dict]:
    rng = random.Random(0)

    def generate_text(max_length: int) -> str | None:
        return "".join(rng.choices("aaaabbB ", k=rng.randint(0, max_length))) or None

    return [
        person(
            n,
            generate_text(5),
            generate_text(6),
            address=generate_text(16),
            country=rng.choice(["x", "y", None]),
        )
        for n in range(70)
    ]


def test_configured_rules_find_same_pairs_as_brute_force(either_spark, lookalikes):
    matches = find_matches(
        frame(either_spark, "stg_customer", lookalikes), rules_from_config(CONFIG)
    )
    expected = [
        (left["id"], right["id"], rule_id)
        for left, right in combinations(lookalikes, 2)
        for rule_id, conditions in CONFIG.items()
        if holds(conditions, left, right)
    ]
    assert {rule_id for _, _, rule_id in expected} == CONFIG.keys()
    assert sorted_tuples(matches) == expected


def test_matching_two_tables_returns_only_cross_table_pairs(either_spark, lookalikes):
    sides = lookalikes[:45], lookalikes[40:]
    matches = find_matches_between(
        *(frame(either_spark, "stg_customer", side) for side in sides),
        rules_from_config(CONFIG),
    )
    expected = [
        (left["id"], right["id"], rule_id)
        for left, right in product(*sides)
        for rule_id, conditions in CONFIG.items()
        if holds(conditions, left, right)
    ]
    assert sorted_tuples(matches) == expected


def test_pair_matching_a_rule_in_multiple_ways_is_deduplicated(spark, lookalikes):
    conditions = [
        ["country", "first_name", fuzzy_comparison("address", 0.5)],
        ["last_name", "country", "address"],
    ]
    matches = find_matches(
        frame(spark, "stg_customer", lookalikes), rules_from_config({1: conditions})
    )
    expected = [
        (a["id"], b["id"], 1)
        for a, b in combinations(lookalikes, 2)
        if holds(conditions, a, b)
    ]
    assert sorted_tuples(matches) == expected


def test_similarity_threshold_is_inclusive(spark):
    assert by_hand.similarity("abcdefg", "abcdefg x") == 0.8
    people = [
        person(1, "abcdefg", "Lee"),
        person(2, "abcdefg x", "LEE"),
        person(3, "?", "Lee"),
        person(4, "?", "Lee"),
    ]
    assert sorted_tuples(
        find_matches(frame(spark, "stg_customer", people), CUSTOMERS.rules)
    ) == [(1, 2, 4)]


@pytest.mark.parametrize(
    "conditions", [[["shoe_size"]], [[fuzzy_comparison("first_name", 0)]], [], [[]]]
)
def test_invalid_rules_raise_rule_error(spark, conditions):
    with pytest.raises(RuleError):
        find_matches(
            frame(spark, "stg_customer", [person(1)]),
            rules_from_config({1: conditions}),
        )


def test_large_block_generates_linear_number_of_pairs(spark):
    block_size = 3000
    people = [
        person(n, "Walk", "In", address=f"{n} Row" if n % 1000 == 999 else None)
        for n in range(block_size)
    ]
    decisions = [
        make_decision(5, 999, 4),
        make_decision(1999, 5, 4),
        make_decision(0, 1, 4),
    ]
    resolution = Resolution(
        frame(spark, "stg_customer", people),
        frame(spark, "review_decisions", decisions),
    )

    assert resolution.deciding_pairs.count() <= 3 * block_size
    assert (
        find_spanning_pairs(resolution.block_members, resolution.rejections).count()
        <= 2 * block_size
    )
    assert sorted_tuples(
        resolution.clusters.select("cluster_id", "cluster_size").distinct()
    ) == [(0, block_size)]
    golden = build_golden_values(
        resolution.deciding_pairs, resolution.records, CUSTOMERS
    )
    expected = {
        n: f"{(n + 1) // 1000 * 1000 + 999} Row" for n in range(block_size - 1)
    } | {5: "2999 Row"}
    assert dict(sorted_tuples(golden, "reference_id", "address")) == expected
