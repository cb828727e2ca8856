"""Evaluate the cost, overlap and accuracy of the matching rules."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import any_of, unordered_pair_count, inline_rows, total
from kinfold.functions.text import composite_key, words
from kinfold.jobs import job
from kinfold.model import CUSTOMER, PAIR_COLUMNS
from kinfold.operators import review
from kinfold.operators.blocks import Blocks
from kinfold.operators.copies import collapse_exact_duplicates, match_collapsed_records
from kinfold.operators.lookup import Lookup
from kinfold.operators.matching import with_records
from kinfold.operators.partners import count_partners
from kinfold.plans.resolution import Resolution, loaded, load_customers
from kinfold.policies import CUSTOMERS
from kinfold.rules import expand_alternatives, compared_columns, build_similarity_rule
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint


@job
def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched pairs, customers and steward rejections for each combination of rules."""
    resolution = Resolution.of_customers(spark, folder)
    match_counts = (
        count_partners(
            Blocks(resolution.block_members), CUSTOMERS.rules, one_table=True
        )
        .groupBy("rule_set")
        .agg(
            F.shiftright(F.sum("partners"), 1).alias("pair_count"),
            F.count("*").alias("customer_count"),
        )
    )
    is_active = F.col("active_rules").isNotNull()
    rejection_counts = (
        review.disputed_pairs(
            resolution.records, CUSTOMERS.rules, resolution.rejections
        )
        .groupBy("rule_set")
        .agg(
            F.count_if(~is_active).alias("fully_rejected"),
            F.count_if(is_active).alias("partly_rejected"),
        )
    )
    return match_counts.join(rejection_counts, "rule_set", "left").fillna(0)


@job
def match_key_hot_spots(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Find the hot keys that produce the most pairs under the exact-match rules, without generating pairs."""
    match_keys = [
        {
            "name_column": name_column,
            "other_column": other_column,
            "name_value": F.col(name_column),
            "other_value": F.col(other_column).cast("string"),
        }
        for name_column, other_column in (
            alt.equal for alt in expand_alternatives(CUSTOMERS.numbered(2, 3))
        )
    ]
    key = ["name_column", "other_column"]
    values = ["name_value", "other_value"]
    key_counts = checkpoint(
        loaded(spark, folder, CUSTOMER)
        .select(inline_rows(match_keys))
        .dropna()
        .groupBy(*key, *values)
        .agg(F.count("*").alias("record_count"))
        .filter(F.col("record_count") > 1)
        .withColumn("pair_count", unordered_pair_count(F.col("record_count")))
    )
    # Spark applies the rank limit in every task before the shuffle, so only each task's top rows are shuffled.
    rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.desc("record_count"), *values)
    )
    hot_keys = key_counts.withColumn("size_rank", rank).filter(
        F.col("size_rank") <= count
    )
    totals = Lookup(
        key_counts.groupBy(*key).agg(F.sum("pair_count").alias("key_pair_total")), *key
    )
    return totals.attach(hot_keys).select(
        *key, "size_rank", *values, "record_count", "pair_count", "key_pair_total"
    )


def _inclusion_exclusion(
    column_sets: Iterable[Iterable[str]],
) -> dict[frozenset[str], int]:
    """Return inclusion-exclusion coefficients that count a pair exactly once if it matches on any column set."""
    coefficients: Counter[frozenset[str]] = Counter()
    for columns in map(frozenset, column_sets):
        for previous_columns, coefficient in list(coefficients.items()):
            coefficients[previous_columns | columns] -= coefficient
        coefficients[columns] += 1
    return {
        columns: coefficient
        for columns, coefficient in coefficients.items()
        if coefficient
    }


@job
def fuzzy_threshold_sweep(
    spark: SparkSession, folder: str, percents: Sequence[int] = (60, 70, 80, 90, 100)
) -> DataFrame:
    """Count the pairs and customers that the fuzzy name rule would match at each threshold.

    Record pairs are counted without being materialized: the count for two names is the product of their
    record counts. Pairs that also match an exact rule are subtracted by inclusion-exclusion for fuzzy_only_count.
    """
    name_columns = ["first_words", "last_words"]
    customers = load_customers(spark, folder).withColumns(
        {
            "first_words": words(F.col("first_name")),
            "last_words": words(F.col("last_name")),
        }
    )
    distinct_names = checkpoint(
        collapse_exact_duplicates(customers.dropna(subset=name_columns), name_columns)
    )
    name_pairs = match_collapsed_records(
        distinct_names, [build_similarity_rule(name_columns, min(percents) / 100)]
    )
    name_pairs = checkpoint(name_pairs.select(*PAIR_COLUMNS, "pairs", "score"))
    best_scores = (
        review.explode_pair_ids(name_pairs, "score")
        .groupBy("id")
        .agg(F.max("score").alias("score"))
    )
    name_lookup = Lookup(
        distinct_names.join(best_scores, "id").withColumnRenamed("id", "name_id"),
        *name_columns,
    )

    coefficients = _inclusion_exclusion(
        alt.equal for alt in expand_alternatives(CUSTOMERS.rules) if not alt.similar
    )
    terms = [
        {
            "sign": coefficient,
            "values": composite_key(str(index), *map(F.col, sorted(columns))),
        }
        for index, (columns, coefficient) in enumerate(coefficients.items())
    ]
    key_groups = (
        name_lookup.attach(customers, "inner")
        .select("name_id", inline_rows(terms))
        .dropna()
    )
    key_groups = checkpoint(key_groups.groupBy("name_id", "sign", "values").count())
    count_1 = F.col("count_1")
    count_2 = F.col("count_2")
    pair_count = F.when(
        F.col("matched_id_1") == F.col("matched_id_2"), unordered_pair_count(count_1)
    ).otherwise(count_1 * count_2)
    exact_pair_counts = (
        name_pairs.join(
            key_groups.toDF("matched_id_1", "sign", "values", "count_1"), "matched_id_1"
        )
        .join(
            key_groups.toDF("matched_id_2", "sign", "values", "count_2"),
            ["matched_id_2", "sign", "values"],
        )
        .select("score", (F.col("sign") * pair_count).alias("exact_pairs"))
    )

    def sum_at_threshold(percent: int, count: str) -> Column:
        return total(F.when(F.col("score") >= percent / 100, F.col(count)))

    results = [
        F.struct(
            F.lit(percent).alias("threshold_percent"),
            sum_at_threshold(percent, "pairs").alias("pair_count"),
            (
                sum_at_threshold(percent, "pairs")
                - sum_at_threshold(percent, "exact_pairs")
            ).alias("fuzzy_only_count"),
            sum_at_threshold(percent, "copies").alias("customer_count"),
        )
        for percent in percents
    ]
    return (
        exact_pair_counts.unionByName(
            name_pairs.select("score", "pairs"), allowMissingColumns=True
        )
        .unionByName(
            name_lookup.rows.select("score", "copies"), allowMissingColumns=True
        )
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )


@job
def rule_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall on the labeled pairs for each rule and for all rules combined (rule 0)."""
    labels = (
        Inputs(spark, folder)
        .labels()
        .dropna(subset=["same_person"])
        .filter(F.col("id_1") != F.col("id_2"))
    )
    records = loaded(spark, folder, CUSTOMER).select(
        "id", *compared_columns(CUSTOMERS.rules)
    )
    predictions = {
        f"rule_{r.number}": r.holds(F.col("record_1"), F.col("record_2"))
        for r in CUSTOMERS.rules
    }
    pairs = with_records(labels, records, ["id_1", "id_2"]).withColumns(predictions)
    pairs = pairs.withColumn("rule_0", any_of(map(F.col, predictions)))

    def confusion_matrix(rule_number: int) -> Column:
        predicted = F.col(f"rule_{rule_number}")
        actual = F.col("same_person")
        return F.struct(
            F.lit(rule_number).alias("rule_number"),
            F.count_if(predicted & actual).alias("true_positives"),
            F.count_if(predicted & ~actual).alias("false_positives"),
            F.count_if(~predicted & actual).alias("false_negatives"),
            F.count_if(~predicted & ~actual).alias("true_negatives"),
        )

    true_positives = F.col("true_positives")
    return (
        pairs.agg(
            F.array(
                confusion_matrix(0),
                *(confusion_matrix(r.number) for r in CUSTOMERS.rules),
            ).alias("results")
        )
        .select(F.inline("results"))
        .withColumn(
            "match_precision",
            F.try_divide(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "match_recall",
            F.try_divide(true_positives, true_positives + F.col("false_negatives")),
        )
    )
