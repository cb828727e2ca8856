"""Learn blocking schemes for candidate pair generation (Bilenko, Kamath and Mooney 2006).

A blocking condition is a set of columns on which two records must agree. Its cost is the number of candidate pairs
it generates, computed from block sizes; its gain is the number of additional known duplicates it covers. Conditions
are selected greedily by gain-to-cost ratio within a budget of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.functions.text import composite_key
from kinfold.jobs import job
from kinfold.learning import features
from kinfold.learning.matcher import LABELLED_IDS, get_training_labels
from kinfold.model import CUSTOMER, PAIR_COLUMNS
from kinfold.operators.matching import find_matches, order_pair_ids, with_records
from kinfold.plans.resolution import loaded
from kinfold.rules import rules_from_config
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint_with_count
from kinfold.sources.warehouse import Warehouse

BlockingCondition = tuple[str, ...]

_HIGH_CARDINALITY_KEYS = (
    "customer_id",
    "email_address",
    "phone_number",
    "address",
    "name_words",
)
_LOW_CARDINALITY_KEYS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "first_sound",
    "last_sound",
)
BLOCKING_CONDITIONS: tuple[BlockingCondition, ...] = (
    *((key,) for key in (*_HIGH_CARDINALITY_KEYS, *_LOW_CARDINALITY_KEYS)),
    *combinations(_LOW_CARDINALITY_KEYS, 2),
)


def _with_blocking_keys(records: DataFrame) -> DataFrame:
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    return records.withColumns(
        {
            "name_words": F.array_join(F.array_sort(F.split(full_name, " ")), " "),
            "first_sound": F.soundex("first_name"),
            "last_sound": F.soundex("last_name"),
        }
    )


def _count_pairs_per_condition(records: DataFrame) -> dict[BlockingCondition, float]:
    keys = (
        {"place": index, "key": composite_key("", *map(F.col, condition))}
        for index, condition in enumerate(BLOCKING_CONDITIONS)
    )
    block_size = F.col("count").cast("double")
    blocks = (
        records.select(inline_rows(keys))
        .dropna()
        .groupBy("place", F.xxhash64("key"))
        .count()
    )
    pair_counts = blocks.groupBy("place").agg(F.sum(block_size * (block_size - 1) / 2))
    return {
        BLOCKING_CONDITIONS[index]: pair_count
        for index, pair_count in pair_counts.collect()
    }


def _count_agreement_patterns(
    duplicates: DataFrame, records: DataFrame
) -> dict[frozenset[str], int]:
    """Count known duplicate pairs by the exact set of keys they agree on, with at most one entry per key set."""
    matching_keys = (
        F.when(F.col("record_1")[key] == F.col("record_2")[key], key)
        for key in (*_HIGH_CARDINALITY_KEYS, *_LOW_CARDINALITY_KEYS)
    )
    patterns = (
        with_records(duplicates, records, LABELLED_IDS)
        .groupBy(F.array_compact(F.array(*matching_keys)))
        .count()
    )
    return {frozenset(keys): count for keys, count in patterns.collect()}


def select_blocking_conditions(
    costs: Mapping[BlockingCondition, float],
    pattern_counts: Mapping[frozenset[str], int],
    budget: float,
) -> list[tuple[BlockingCondition, int]]:
    """Select conditions greedily and return them in order, each with its count of newly covered duplicates."""
    selected, uncovered = [], dict(pattern_counts)
    while True:
        within_budget = sorted(
            condition for condition, cost in costs.items() if cost <= budget
        )
        gains = {
            condition: sum(
                n for keys, n in uncovered.items() if keys.issuperset(condition)
            )
            for condition in within_budget
        }
        best = max(
            within_budget,
            key=lambda condition: gains[condition] / (costs[condition] + 1),
            default=None,
        )
        if best is None or not gains[best]:
            return selected
        selected.append((best, gains[best]))
        budget -= costs[best]
        uncovered = {
            keys: n for keys, n in uncovered.items() if not keys.issuperset(best)
        }


def _generate_candidate_pairs(
    records: DataFrame, conditions: Sequence[BlockingCondition]
) -> DataFrame:
    if not conditions:
        return records.select(
            *(F.col("id").alias(id_col) for id_col in PAIR_COLUMNS)
        ).limit(0)
    rules = rules_from_config(
        {
            number: [[key] for key in condition]
            for number, condition in enumerate(conditions, start=1)
        }
    )
    return find_matches(records, rules).select(*PAIR_COLUMNS).distinct()


def learn_candidates(
    warehouse: Warehouse,
    customers: DataFrame,
    labels: DataFrame,
    pairs_per_record: int = 10,
) -> DataFrame:
    """Learn blocking conditions and return their candidate pairs. Persist the conditions, pairs and held-out recall."""
    records, record_count = checkpoint_with_count(
        _with_blocking_keys(features.prepare_for_comparison(customers))
    )
    duplicates = labels.filter(F.col("same_person") & (F.col("id_1") != F.col("id_2")))
    costs = _count_pairs_per_condition(records)
    selected = select_blocking_conditions(
        costs,
        _count_agreement_patterns(get_training_labels(duplicates), records),
        pairs_per_record * record_count,
    )
    condition_rows = [
        (" and ".join(condition), int(costs[condition]), gain)
        for condition, gain in selected
    ]
    with warehouse.change() as change:
        schema = "equal_in string, pair_count long, duplicates_added long"
        change.replace(
            "candidate_conditions",
            warehouse.spark.createDataFrame(condition_rows, schema).coalesce(1),
        )
        pairs = change.replace(
            "candidate_pairs",
            _generate_candidate_pairs(
                records, [condition for condition, _ in selected]
            ),
        )
        metrics = (
            with_records(
                duplicates.filter("held_out"), records.select("id"), LABELLED_IDS
            )
            .select(*order_pair_ids(*LABELLED_IDS))
            .join(pairs.withColumn("found", F.lit(True)), list(PAIR_COLUMNS), "left")
            .agg(
                F.lit(pairs.count()).cast("long").alias("pair_count"),
                F.try_divide(F.count("found"), F.count("*")).alias("held_out_recall"),
            )
        )
        change.replace("candidate_quality", metrics)
    return pairs


@job
def learned_candidate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a small, high-recall set of candidate pairs using blocking conditions learned from labelled pairs."""
    return learn_candidates(
        Warehouse(spark),
        loaded(spark, folder, CUSTOMER),
        Inputs(spark, folder).labels(),
    )
