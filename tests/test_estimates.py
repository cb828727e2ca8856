"""Tests that validate approximate results and samples against exact counts."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations
from math import ceil

import pytest

from kinfold.model import PAIR_COLUMNS
from kinfold.operators.matching import block_members
from kinfold.operators.sampling import sample_matches
from kinfold.plans.estimates import MONITORED_COLUMNS
from kinfold.plans.reviews import review_sample
from kinfold.rules import rules_from_config
from tests import by_hand, made_up
from tests.helpers import run_sql_definition, frame, parametrize_job, sorted_tuples


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_job("approx_distinct_keys", "medium", "odd", "crowded", "empty")
def test_distinct_counts(tables, result, folders):
    customers = run_sql_definition("cleanse_load_customers", folders[tables])
    assert len(result) == 7 * len({None, *(row["source_system"] for row in customers)})
    for estimate in result:
        rows = (
            row
            for row in customers
            if estimate["source_system"] in (None, row["source_system"])
        )
        values = [
            row[estimate["column_name"]]
            for row in rows
            if row[estimate["column_name"]] is not None
        ]
        assert (estimate["value_count"], estimate["distinct_estimate"]) == (
            len(values),
            approx_count(len(set(values))),
        )


@parametrize_job("approx_frequent_values", "medium", "odd", "crowded")
def test_frequent_values(tables, result, folders):
    for entity, columns in MONITORED_COLUMNS.items():
        rows = by_hand.load(
            by_hand.table(folders[tables], f"stg_{entity.name}"), {}, entity.key
        ).values()
        for column in columns:
            counts = Counter(
                str(row[column]) for row in rows if row[column] is not None
            )
            total = counts.total()
            reported = {
                row["frequent_value"]: row
                for row in result
                if row["column_name"] == column
            }
            assert {
                value for value, count in counts.items() if count >= 0.004 * total
            } <= reported.keys()
            for value, row in reported.items():
                assert counts[value] >= 0.002 * total
                assert abs(row["count_estimate"] - counts[value]) <= 0.002 * total
                assert row["value_count"] == total


@parametrize_job("approx_record_matches", "small", "crowded")
def test_whole_record_matches(tables, result, folders):
    cycle = by_hand.first_cycle(folders[tables])
    columns = ("first_name", "last_name", "email_address", "address")
    texts = {
        record_id: " ".join(row[column] or "" for column in columns)
        for record_id, row in cycle.customers.items()
    }
    scores = {
        (a, b): by_hand.similarity(texts[a], texts[b])
        for a, b in combinations(sorted(texts), 2)
    }
    rule_matched_pairs = {match[:2] for match in cycle.matches}
    expected = {
        (*pair, score, pair not in rule_matched_pairs)
        for pair, score in scores.items()
        if score >= 0.7
    }
    actual = {tuple(row.values()) for row in result}
    assert len(actual) == len(result) and actual <= expected
    assert len(expected - actual) <= ceil(0.05 * len(expected))
    assert all(score < 1 for _, _, score, _ in expected - actual)


@parametrize_job("approx_spend_quantiles", "medium", "odd", "crowded")
def test_spend_quantiles(tables, result, folders):
    amounts_by_currency = defaultdict(list)
    for row in run_sql_definition("master_sales_summary", folders[tables]):
        amounts_by_currency[row["currency"]].append(row["amount"])
    assert len(result) == 5 * len(amounts_by_currency.keys() - {None})
    for row in result:
        amounts, estimate, percentile = (
            amounts_by_currency[row["currency"]],
            row["amount_estimate"],
            row["percentile"],
        )
        assert row["master_count"] == len(amounts) and estimate in amounts
        assert 100 * sum(amount <= estimate for amount in amounts) >= (
            percentile - 1
        ) * len(amounts)
        assert 100 * sum(amount < estimate for amount in amounts) <= (
            percentile + 1
        ) * len(amounts)


@parametrize_job("approx_active_masters", "small", "odd", "crowded")
def test_active_masters(tables, result, folders):
    sales = [
        sale
        for sale in run_sql_definition("link_sales_to_masters", folders[tables])
        if sale["transaction_date"]
    ]
    assert sorted(row["transaction_date"] for row in result) == sorted(
        {sale["transaction_date"] for sale in sales}
    )
    for row in result:
        day = row["transaction_date"]
        master_ids = [
            sale["customer_master_id"]
            for sale in sales
            if 0 <= (day - sale["transaction_date"]).days < 30
        ]
        assert (row["sale_count"], row["active_estimate"]) == (
            len(master_ids),
            approx_count(len(set(master_ids))),
        )


@parametrize_job("review_sample", "odd", "crowded")
def test_sample_is_stratified_and_ignores_row_order(
    tables, result, folders, spark, tmp_path
):
    strata = defaultdict(set)
    for row in run_sql_definition("reviewed_pairs", folders[tables]):
        strata[row["rule_set"]].add((row["matched_id_1"], row["matched_id_2"]))
    assert max(map(len, strata.values())) > 50
    for rule_set, pairs in strata.items():
        sample = [row for row in result if row["rule_set"] == rule_set]
        assert sorted(row["draw_number"] for row in sample) == list(
            range(1, min(50, len(pairs)) + 1)
        )
        assert len(
            {(row["matched_id_1"], row["matched_id_2"]) for row in sample} & pairs
        ) == len(sample)
        assert {row["stratum_size"] for row in sample} == {len(pairs)}
    reordered_dir = made_up.write_tables(
        tmp_path, {"stg_customer": by_hand.table(folders[tables], "stg_customer")[::-1]}
    )
    assert by_hand.to_multiset(
        row.asDict() for row in review_sample(spark, reordered_dir).collect()
    ) == by_hand.to_multiset(result)


def test_full_size_sample_contains_every_pair_once(tight_spark, folders):
    sample_df = review_sample(tight_spark, folders["crowded"], size=10_000)
    columns = ("rule_set", "matched_id_1", "matched_id_2")
    pairs = run_sql_definition("reviewed_pairs", folders["crowded"])
    assert sorted_tuples(sample_df, *columns) == sorted(
        tuple(row[name] for name in columns) for row in pairs
    )


def test_pair_sampling_is_uniform_regardless_of_block_size(spark):
    # Six pairs come from one block of four records, and six from blocks of two.
    names = ["a"] * 4 + list("bbccddeeffgg")
    rules = rules_from_config({1: [["first_name"]]})
    members = block_members(
        frame(spark, "stg_customer", list(map(made_up.person, range(16), names))), rules
    )
    with ThreadPoolExecutor(6) as pool:
        samples = pool.map(
            lambda seed: sorted_tuples(
                sample_matches(members, rules, 4, seed), *PAIR_COLUMNS
            ),
            range(45),
        )
        pair_counts = Counter(pair for sample in samples for pair in sample)
    assert (
        len(pair_counts) == 12
        and sum((count - 15) ** 2 / 15 for count in pair_counts.values()) < 20
    )
    assert sum(
        count for (_, right_id), count in pair_counts.items() if right_id < 4
    ) == pytest.approx(90, abs=15)
