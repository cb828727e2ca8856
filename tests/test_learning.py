"""Evaluate the machine learning jobs on held-out labels."""

import random
from collections import defaultdict
from datetime import date, timedelta
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinfold.learning import candidates, features, matcher, trust, weights
from kinfold.limits import TILE_SIZE
from kinfold.model import CUSTOMER
from kinfold.operators.loading import standardize
from kinfold.plans.resolution import loaded
from kinfold.sources.inputs import Inputs
from kinfold.sources.warehouse import Warehouse
from tests import by_hand
from tests.helpers import frame, parametrize_job, sorted_tuples
from tests.made_up import person, write_tables


def pair(label: dict) -> tuple[int, int]:
    return tuple(sorted((label["id_1"], label["id_2"])))


def load_usable_labels(folder: str) -> list[dict]:
    customers = by_hand.load(by_hand.table(folder, "stg_customer"), {}, "customer_id")
    return [
        label
        for label in by_hand.table(folder, "match_labels")
        if set(pair(label)) <= customers.keys()
    ]


@parametrize_job("learned_match_scores", "medium")
def test_matcher_accuracy_on_held_out_pairs(tables, result, folders):
    ground_truth = {
        label["label_id"]: label["same_person"]
        for label in load_usable_labels(folders[tables])
    }
    correct = [
        row["predicted_same"] == ground_truth[row["label_id"]]
        for row in result
        if ground_truth[row["label_id"]] is not None
    ]
    assert len(correct) >= 200 and np.mean(correct) >= 0.88


@parametrize_job("learned_match_scores", "odd", "crowded")
def test_matcher_scores_every_held_out_label_symmetrically(tables, result, folders):
    held_out_ids = [
        label["label_id"]
        for label in load_usable_labels(folders[tables])
        if label["held_out"]
    ]
    assert sorted(row["label_id"] for row in result) == sorted(held_out_ids)
    scores = defaultdict(set)
    for row in result:
        assert 0 <= row["score"] <= 1 and row["predicted_same"] == (row["score"] >= 0.5)
        scores[pair(row)].add(row["score"])
    assert len(scores) < len(result) and all(
        len(pair_scores) == 1 for pair_scores in scores.values()
    )


def test_held_out_labels_affect_only_quality_reports(spark, folders):
    customers = loaded(spark, folders["small"], CUSTOMER)
    labels = Inputs(spark, folders["small"]).labels()
    flipped_labels = labels.withColumn(
        "same_person", F.col("same_person") != F.col("held_out")
    )
    reports = {
        matcher.held_out_scores: "matcher_quality",
        candidates.learn_candidates: "candidate_quality",
    }
    for train, report in reports.items():
        baseline_warehouse = Warehouse(spark)
        flipped_warehouse = Warehouse(spark)
        assert sorted_tuples(
            train(baseline_warehouse, customers, labels)
        ) == sorted_tuples(train(flipped_warehouse, customers, flipped_labels))
        assert sorted_tuples(
            baseline_warehouse.read(report).drop("model")
        ) != sorted_tuples(flipped_warehouse.read(report).drop("model"))


def test_unsupervised_scores_rank_true_matches_higher(spark, folders):
    folder = folders["medium"]
    warehouse = Warehouse(spark)
    scored = weights.score_without_labels(
        warehouse, loaded(spark, folder, CUSTOMER), Inputs(spark, folder).labels()
    )
    scores = {(id_1, id_2): score for id_1, id_2, score in scored.collect()}
    labels = [label for label in load_usable_labels(folder) if pair(label) in scores]
    positives, negatives = (
        [scores[pair(label)] for label in labels if label["same_person"] is is_match]
        for is_match in (True, False)
    )
    auc = np.mean(np.sign(np.subtract.outer(positives, negatives)) / 2 + 0.5)
    assert auc >= 0.75
    assert np.isclose(warehouse.read("ranking_quality").first()["ranking_quality"], auc)
    match_weights = {
        (name, level): bits
        for name, level, bits in warehouse.read("attribute_weights").collect()
    }
    assert (
        match_weights["email_address", "same"]
        > 0
        > match_weights["email_address", "different"]
    )


@parametrize_job("unsupervised_match_scores", "odd", "crowded")
def test_every_matched_pair_gets_a_score(tables, result, folders):
    pairs = {match[:2] for match in by_hand.first_cycle(folders[tables]).matches}
    assert sorted(
        (row["matched_id_1"], row["matched_id_2"]) for row in result
    ) == sorted(pairs)
    assert all(0 <= row["score"] <= 1 for row in result)


@parametrize_job("learned_candidate_rules", "medium", "odd", "crowded")
def test_candidate_pairs_stay_within_budget(tables, result, folders):
    pairs = {(row["matched_id_1"], row["matched_id_2"]) for row in result}
    assert len(pairs) == len(result) and all(id_1 < id_2 for id_1, id_2 in pairs)
    assert len(pairs) <= 10 * len(
        by_hand.load(by_hand.table(folders[tables], "stg_customer"), {}, "customer_id")
    )


@parametrize_job("learned_candidate_rules", "medium")
def test_candidate_recall_on_held_out_duplicates(tables, result, folders):
    pairs = {(row["matched_id_1"], row["matched_id_2"]) for row in result}
    covered = [
        pair(label) in pairs
        for label in load_usable_labels(folders[tables])
        if label["held_out"] and label["same_person"]
    ]
    assert len(covered) >= 100 and np.mean(covered) >= 0.9


def test_over_budget_blocking_condition_is_replaced_by_narrower_one():
    costs = {("born",): 1000, ("name",): 900, ("name", "born"): 5, ("phone",): 8}
    agreements = {
        frozenset({"name", "born"}): 9,
        frozenset({"phone"}): 2,
        frozenset({"born"}): 1,
    }
    assert candidates.select_blocking_conditions(costs, agreements, 100) == [
        (("name", "born"), 9),
        (("phone",), 2),
    ]


@parametrize_job("learned_review_queue", "medium", "odd", "crowded")
def test_review_queue_ranks_unlabeled_uncertain_pairs_by_priority(
    tables, result, folders
):
    queue = sorted(result, key=lambda row: row["queue_rank"])
    pairs = {(row["matched_id_1"], row["matched_id_2"]) for row in queue}
    assert len(pairs) == 100 and pairs.isdisjoint(
        map(pair, by_hand.table(folders[tables], "match_labels"))
    )
    assert [(row["sitting"], row["queue_rank"]) for row in queue] == [
        (n // 20 + 1, n + 1) for n in range(100)
    ]
    assert [row["worth"] for row in queue] == sorted(
        (row["worth"] for row in queue), reverse=True
    )
    assert np.mean([abs(row["score"] - 0.5) for row in queue[:20]]) < 0.25


def test_review_queue_is_independent_of_configured_limits(spark, tight_spark, folders):
    large_tile_spark = spark.newSession()
    large_tile_spark.conf.set(TILE_SIZE.setting, 40_000)
    queues = [
        sorted_tuples(matcher.learned_review_queue(session, folders["crowded"]))
        for session in (spark, tight_spark, large_tile_spark)
    ]
    assert len(queues[0]) == 100 and queues[0] == queues[1] == queues[2]


@pytest.mark.parametrize("times", [1, 4, 50])
def test_placeholders_are_detected_regardless_of_row_duplication(spark, folders, times):
    duplicated = loaded(spark, folders["medium"], CUSTOMER).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), times))
    )
    assert features.find_placeholder_values(standardize(duplicated)) == {
        "email_address": ["none@noreply.invalid"],
        "phone_number": [],
        "address": ["no fixed address"],
        "date_of_birth": ["1900-01-01"],
    }


def test_labeling_review_queue_improves_matcher_accuracy(spark):
    # Each synthetic person has an exact duplicate, a record at a new address, a twin and a namesake.
    rng, people = random.Random(0), []

    def generate_attributes(*columns: str) -> dict:
        word = "".join(rng.sample(ascii_lowercase, 14))
        values = {
            "first_name": word[:7],
            "last_name": word[7:],
            "email_address": f"{word}@mail.example",
            "phone_number": str(rng.randrange(10**8, 10**9)),
            "address": word[::-1],
            "date_of_birth": date(1950, 1, 1) + timedelta(rng.randrange(20_000)),
        }
        return {name: values[name] for name in columns or values}

    for base_id in range(0, 300, 5):
        attributes = generate_attributes()
        moved, twin = generate_attributes(
            "address", "phone_number"
        ), generate_attributes("first_name", "email_address")
        namesake = generate_attributes(
            "email_address", "phone_number", "address", "date_of_birth"
        )
        people += [
            person(base_id + n, **attributes | overrides)
            for n, overrides in enumerate([{}, {}, moved, twin, namesake])
        ]

    def make_label(id_1: int, id_2: int, held_out: bool = False) -> dict:
        is_match = id_1 // 5 == id_2 // 5 and max(id_1 % 5, id_2 % 5) < 3
        return {
            "label_id": 1000 * id_1 + id_2,
            "id_1": id_1,
            "id_2": id_2,
            "same_person": is_match,
            "held_out": held_out,
        }

    def evaluate_accuracy(known_labels: list[dict]) -> float:
        scored = matcher.held_out_scores(
            Warehouse(spark), customers, frame(spark, "match_labels", known_labels)
        )
        return np.mean(
            [
                row["predicted_same"] == make_label(*pair(row))["same_person"]
                for row in scored.collect()
            ]
        )

    customers = frame(spark, "stg_customer", people)
    labels = [
        make_label(base_id, base_id + offset)
        for base_id in range(0, 100, 5)
        for offset in (1, 5)
    ]
    labels += [
        make_label(base_id, base_id + offset, True)
        for base_id in range(200, 300, 5)
        for offset in (2, 3, 4)
    ]
    queue = matcher.build_review_queue(
        customers, frame(spark, "match_labels", labels), sittings=2
    )
    review_labels = [
        make_label(*queued_pair)
        for queued_pair in sorted_tuples(queue, "matched_id_1", "matched_id_2")
    ]
    assert evaluate_accuracy(labels) < 0.95 <= evaluate_accuracy(labels + review_labels)


def test_source_trust_reflects_error_rates(either_spark):
    rng = random.Random(0)
    error_rates = {"careful": 0.02, "fair": 0.25, "sloppy": 0.6}
    rows = [
        (
            3 * person_index + source_index,
            3 * person_index,
            source,
            f"bad{source_index}" if rng.random() < rate else "right",
        )
        for person_index in range(300)
        for source_index, (source, rate) in enumerate(error_rates.items())
    ]
    rows += [(-1, -1, "alone", "right"), (-2, 0, None, "right"), (-3, 0, "fair", None)]
    people = either_spark.createDataFrame(
        rows, "id long, cluster_id long, source_system string, address string"
    )
    claims = trust.build_claims(
        people.select("id", "cluster_id"), people.drop("cluster_id"), ["address"]
    )
    source_trust = trust.estimate_source_trust(claims)
    assert [
        source
        for _, source in sorted_tuples(source_trust.rows, "trust", "source_system")
    ] == ["sloppy", "fair", "careful"]
    selected = sorted_tuples(
        trust.select_most_trusted_values(claims, source_trust, people, ["address"]),
        "address",
    )
    assert len(selected) == 301 and selected.count(("right",)) >= 0.97 * len(selected)


@parametrize_job("learned_source_trust", "small", "odd", "crowded")
def test_trust_is_a_probability_per_source_and_attribute(result):
    assert len({(row["source_system"], row["attribute"]) for row in result}) == len(
        result
    )
    assert {row["attribute"] for row in result} == set(by_hand.ATTRIBUTES)
    assert all(0 < row["trust"] < 1 and row["people"] > 0 for row in result)


@parametrize_job("trusted_golden_records", "odd", "crowded")
def test_trusted_values_come_from_cluster_members(tables, result, folders):
    cycle = by_hand.first_cycle(folders[tables])
    clusters = by_hand.groups(cycle.customers, cycle.links)
    assert sorted(row["cluster_id"] for row in result) == sorted(
        set(map(min, clusters.values()))
    )
    for row in result:
        for name in by_hand.ATTRIBUTES:
            values = {
                cycle.customers[member_id][name]
                for member_id in clusters[row["cluster_id"]]
            }
            assert row[name] in (values - {None, " "} or {None})


@parametrize_job("learned_source_trust", "medium")
def test_source_name_variants_are_not_separate_sources(result):
    sources = ["CRM", "Call Centre", "Social", "Store", "Webshop"]
    assert sorted(row["source_system"] for row in result) == sorted(
        sources * len(by_hand.ATTRIBUTES)
    )


def test_real_values_take_precedence_over_placeholders_and_blanks(
    either_spark, tmp_path
):
    placeholders = {"address": "No fixed address", "date_of_birth": date(1900, 1, 1)}
    real_values = {
        "address": "1 Elm St",
        "date_of_birth": date(1980, 2, 3),
        "email_address": "a@mail.example",
        "country": "Avalon",
    }
    people = [
        person(
            record_id,
            "Ann",
            "Lee",
            **placeholders,
            email_address="broken",
            country="\t",
        )
        for record_id in range(3)
    ]
    people += [person(3, "Ann", "Lee", **real_values)]
    people += [
        person(record_id, "Bob", "Fox", address=address)
        for record_id, address in enumerate(["1 Ash", "2 Oak Rd", "2 oak road"], 4)
    ]
    people += [
        person(record_id, name, name, **placeholders)
        for record_id, name in enumerate(["Cy", "Di", "Ed", "Flo", "Gil"], 7)
    ]
    golden = trust.trusted_golden_records(
        either_spark, write_tables(tmp_path, {"stg_customer": people})
    )
    assert sorted_tuples(
        golden.filter("cluster_id <= 7"), "cluster_id", *real_values
    ) == [
        (0, *real_values.values()),
        (4, "2 Oak Rd", None, None, None),
        (7, *placeholders.values(), None, None),
    ]
