"""Supervised record matching, with active learning to select the next pairs to label."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.jobs import job
from kinfold.learning import features
from kinfold.model import CUSTOMER, PAIR_COLUMNS
from kinfold.operators.copies import collapse_exact_duplicates
from kinfold.operators.lookup import Lookup
from kinfold.operators.matching import find_matches, order_pair_ids, with_records
from kinfold.plans.resolution import loaded, load_customers
from kinfold.policies import CUSTOMERS
from kinfold.rules import rules_from_config
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint, checkpoint_with_count
from kinfold.sources.warehouse import Warehouse

LABELLED_IDS = ("id_1", "id_2")

_EXAMPLES_PER_TASK = 200_000

# Cap identical training examples at this count and upweight them to compensate, which avoids partition skew.
_MAX_COPIES = 100

# Applied to standardized records without placeholders, these find likely duplicates that the matching rules miss.
_LOOSE_RULES = rules_from_config(
    {1: [["email_address", "phone_number"]], 2: [["address"], ["date_of_birth"]]}
)


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return the non-null labels that are not held out for evaluation."""
    return labels.filter(~F.col("held_out") & F.col("same_person").isNotNull())


@dataclass(frozen=True)
class Matcher:
    """A random forest that estimates match probability. Without training labels, it scores every pair as 0.5."""

    forest: RandomForestRegressionModel | None

    @classmethod
    def train(cls, labels: DataFrame, records: DataFrame) -> Matcher:
        """Train on labelled pairs of records from `features.prepare_for_comparison`."""
        example_cols = features.measures().alias("features"), F.col("same_person").cast(
            "double"
        ).alias("label")
        distinct_examples = (
            with_records(labels, records, LABELLED_IDS)
            .select(*example_cols)
            .groupBy("features", "label")
            .count()
        )
        num_copies = F.least("count", F.lit(_MAX_COPIES))
        weights = F.explode(
            F.array_repeat(F.col("count") / num_copies, num_copies.cast("int"))
        ).alias("weight")
        examples, example_count = checkpoint_with_count(
            distinct_examples.select("features", "label", weights)
        )
        if not example_count:
            return cls(None)
        # The forest samples rows by position, so partition and sort by value to make training deterministic.
        train_df = examples.repartition(
            ceil(example_count / _EXAMPLES_PER_TASK), "features"
        )
        train_df = train_df.sortWithinPartitions("features", "label").withColumn(
            "features", array_to_vector("features")
        )
        regressor = RandomForestRegressor(
            numTrees=30, maxDepth=7, minInstancesPerNode=2, weightCol="weight", seed=0
        )
        return cls(regressor.fit(train_df))

    @classmethod
    def load(cls, path: str) -> Matcher:
        return cls(RandomForestRegressionModel.load(path))

    def saved(self, path: str) -> Matcher:
        """Save the model to a new directory and return the reloaded matcher."""
        if self.forest is None:
            return self
        self.forest.save(path)
        return self.load(path)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that record_1 and record_2 refer to the same person."""
        if self.forest is None:
            return pairs.withColumn("score", F.lit(0.5))
        scored = self.forest.transform(
            pairs.withColumn("features", array_to_vector(features.measures()))
        )
        return scored.drop("features").withColumnRenamed("prediction", "score")


def held_out_scores(
    warehouse: Warehouse, customers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train and save a matcher, score the held-out pairs, and store its precision and recall."""
    records = features.prepare_for_comparison(customers)
    model_path = f"{warehouse.root}/matcher/{warehouse.version}"
    matcher = Matcher.train(get_training_labels(labels), records).saved(model_path)
    scored = matcher.score(
        with_records(labels.filter("held_out"), records, LABELLED_IDS)
    )
    predicted = F.col("predicted_same")
    actual = F.col("same_person")
    with warehouse.change() as change:
        scored = scored.withColumn("predicted_same", F.col("score") >= 0.5)
        scored = change.replace(
            "matcher_scores",
            scored.select("label_id", *LABELLED_IDS, "score", predicted, actual),
        )
        metrics = scored.filter(actual.isNotNull()).agg(
            F.count("*").alias("judged_pairs"),
            F.try_divide(F.count_if(predicted & actual), F.count_if(predicted)).alias(
                "match_precision"
            ),
            F.try_divide(F.count_if(predicted & actual), F.count_if(actual)).alias(
                "match_recall"
            ),
            F.lit(model_path).alias("model"),
        )
        change.replace("matcher_quality", metrics)
    return scored.drop(actual)


@job
def learned_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the match probability of each held-out pair."""
    return held_out_scores(
        Warehouse(spark),
        loaded(spark, folder, CUSTOMER),
        Inputs(spark, folder).labels(),
    )


def build_review_queue(
    customers: DataFrame, labels: DataFrame, sittings: int = 5, batch_size: int = 20
) -> DataFrame:
    """Queue unlabelled pairs for data steward review in up to `sittings` batches, most informative first.

    Every pair that satisfies a matching rule or shares contact details is scored. Records that are identical in all
    compared columns would get the same scores and labels, so they are deduplicated to the one with the smallest id.

    A pair has high priority if the matcher is uncertain about it and its agreement pattern is common but has few
    labels. Each queued pair lowers the priority of the next with the same pattern, which keeps the queue diverse.
    Rerunning with the review results added to `labels` retrains the matcher and continues the queue.
    """
    records = features.prepare_for_comparison(customers)
    matcher = Matcher.train(get_training_labels(labels), records)
    deduplicated = checkpoint(
        collapse_exact_duplicates(customers, features.COMPARED_COLUMNS)
    )
    match_inputs = (deduplicated, CUSTOMERS.rules), (
        records.join(deduplicated["id", "copies"], "id"),
        _LOOSE_RULES,
    )
    unlabelled = (
        reduce(
            DataFrame.unionByName,
            (find_matches(df, rules, ["copies"]) for df, rules in match_inputs),
        )
        .select(*PAIR_COLUMNS, (F.col("copies_1") * F.col("copies_2")).alias("pairs"))
        .distinct()
        .join(
            labels.select(*order_pair_ids(*LABELLED_IDS)),
            list(PAIR_COLUMNS),
            "left_anti",
        )
    )
    pattern = F.array_join(features.agreement_levels().cast("array<string>"), "").alias(
        "kind"
    )
    candidates = checkpoint(
        matcher.score(with_records(unlabelled, records)).select(
            *PAIR_COLUMNS, "pairs", "score", pattern
        )
    )
    labelled_patterns = with_records(
        get_training_labels(labels), records, LABELLED_IDS
    ).select(pattern)
    pattern_counts = (
        candidates.unionByName(labelled_patterns, allowMissingColumns=True)
        .groupBy("kind")
        .agg(
            F.sum("pairs").alias("similar_pairs"),
            F.count_if(F.col("score").isNull()).alias("similar_judged"),
        )
    )
    queue_size = sittings * batch_size
    uncertainty = F.col("score") * (1 - F.col("score"))
    # Both windows have a rank limit, which Spark pushes down to each task before the shuffle.
    rank_in_pattern = F.row_number().over(
        Window.partitionBy("kind").orderBy(uncertainty.desc(), *PAIR_COLUMNS)
    )
    priority = (
        uncertainty
        * F.log1p("similar_pairs")
        / F.sqrt(F.col("similar_judged") + F.col("asked"))
    )
    queue = (
        Lookup(pattern_counts, "kind")
        .attach(
            candidates.withColumn("asked", rank_in_pattern).filter(
                F.col("asked") <= queue_size
            )
        )
        .withColumn("worth", priority)
        .withColumn(
            "queue_rank",
            F.row_number().over(Window.orderBy(F.desc("worth"), *PAIR_COLUMNS)),
        )
        .filter(F.col("queue_rank") <= queue_size)
    )
    batch_number = F.ceil(F.col("queue_rank") / batch_size).cast("int").alias("sitting")
    return queue.select(
        batch_number,
        "queue_rank",
        *PAIR_COLUMNS,
        "score",
        "similar_pairs",
        "similar_judged",
        "worth",
    )


@job
def learned_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Select the unlabelled pairs whose review would most improve the trained matcher."""
    return build_review_queue(
        load_customers(spark, folder), Inputs(spark, folder).labels()
    )
