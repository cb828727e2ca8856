"""Unsupervised match scoring with a latent class model fitted by expectation maximisation (EM).

Rule matches are modelled as a mixture of true duplicates, people who share a name, and household members (Fellegi
and Sunter 1969; three classes after Winkler 1993). Spark aggregates the pairs into counts per agreement pattern.
There are at most 4^3 * 3^5 patterns regardless of the number of pairs, and the fit needs only those counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.jobs import job
from kinfold.learning import features
from kinfold.learning.features import COMPARED_COLUMNS, LEVELS, LEVEL_NAMES
from kinfold.model import PAIR_COLUMNS
from kinfold.operators.matching import find_matches, order_pair_ids, with_records
from kinfold.operators.review import explode_pair_ids
from kinfold.plans.resolution import load_customers
from kinfold.policies import CUSTOMERS
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import checkpoint
from kinfold.sources.warehouse import Warehouse

# Columns expected to agree in each latent class, used to initialise EM. The first class is the true match.
_LATENT_CLASSES = (
    COMPARED_COLUMNS,
    ("first_name", "last_name"),
    ("last_name", "address", "phone_number", "date_of_birth", "country"),
)
# Prior probabilities of the levels (missing, different, close, same), and the prior's weight as a pseudo-count.
_AGREEING = (0.1, 0.15, 0.1, 0.65)
_DISAGREEING = (0.1, 0.8, 0.02, 0.08)
_PRIOR_WEIGHT = 10


def _compute_pattern_weights(pairs: DataFrame) -> DataFrame:
    """Sum weights per pattern. Each record splits a weight of 1 across its pairs, so large groups do not dominate."""
    # A record has at most one row per pattern, which bounds the window. Decimals make the sum order-independent.
    weight = (F.col("count") / F.sum("count").over(Window.partitionBy("id"))).cast(
        "decimal(10,9)"
    )
    record_counts = explode_pair_ids(pairs, "levels").groupBy("id", "levels").count()
    return record_counts.withColumn("share", weight).groupBy("levels").sum("share")


@dataclass(frozen=True)
class AgreementModel:
    shares: np.ndarray
    """Mixture weight of each latent class."""
    chances: np.ndarray
    """Conditional probability of each agreement level, indexed by [class, column, level]."""

    @classmethod
    def fit(cls, pairs: DataFrame, tolerance: float = 1e-7) -> AgreementModel:
        """Run EM to convergence on pairs with a `levels` column produced by `features.agreement_levels`."""
        patterns = sorted(_compute_pattern_weights(pairs).collect())
        counts = np.array([count for _, count in patterns], dtype=float)
        levels = np.array([levels for levels, _ in patterns], dtype=int).reshape(
            -1, len(COMPARED_COLUMNS)
        )
        one_hot = np.eye(len(LEVELS))[levels]
        prior = np.array(
            [
                [_AGREEING if c in cols else _DISAGREEING for c in COMPARED_COLUMNS]
                for cols in _LATENT_CLASSES
            ]
        )
        class_probs = np.full(len(_LATENT_CLASSES), 1 / len(_LATENT_CLASSES))
        level_probs = prior
        while True:
            likelihood = class_probs * np.exp(
                np.einsum("pcl,kcl->pk", one_hot, np.log(level_probs))
            )
            soft_counts = (
                likelihood / likelihood.sum(axis=1, keepdims=True) * counts[:, None]
            )
            sizes = soft_counts.sum(axis=0) + _PRIOR_WEIGHT
            class_probs = sizes / sizes.sum()
            new_probs = (
                np.einsum("pk,pcl->kcl", soft_counts, one_hot) + _PRIOR_WEIGHT * prior
            ) / sizes[:, None, None]
            if np.abs(new_probs - level_probs).max() < tolerance:
                return cls(class_probs, new_probs)
            level_probs = new_probs

    def score(self, levels: Column) -> Column:
        """Return the posterior probability that a pair with these agreement levels is a true match."""
        log_probs = (
            sum(
                F.lit(row)[levels[i]]
                for i, row in enumerate(np.log(level_probs).tolist())
            )
            for level_probs in self.chances
        )
        likelihoods = [
            class_prob * F.exp(log_prob)
            for class_prob, log_prob in zip(self.shares.tolist(), log_probs)
        ]
        return likelihoods[0] / sum(likelihoods)

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the match weight (log2 likelihood ratio) for each attribute and agreement level."""
        log_ratios = np.log2(
            self.chances[0]
            / np.average(self.chances[1:], axis=0, weights=self.shares[1:])
        )
        return spark.range(0, 1, 1, 1).select(
            inline_rows(
                {"attribute": name, "agreement": level, "weight": weight}
                for name, row in zip(COMPARED_COLUMNS, log_ratios.tolist())
                for level, weight in zip(LEVEL_NAMES, row)
            )
        )


def ranking_quality(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a labelled match outscores a non-match, with ties counting as half."""
    is_match = F.col("same_person")
    # There is one score per agreement pattern, which bounds the window.
    counts_by_score = (
        labels.select(*order_pair_ids("id_1", "id_2"), is_match)
        .join(scored, list(PAIR_COLUMNS))
        .groupBy("score")
        .agg(F.count_if(is_match).alias("trues"), F.count_if(~is_match).alias("falses"))
    )
    negatives_below = (
        F.sum("falses").over(Window.orderBy("score")) - F.col("falses") / 2
    )
    return counts_by_score.withColumn("wins", F.col("trues") * negatives_below).agg(
        F.sum("trues").alias("true_pairs"),
        F.sum("falses").alias("false_pairs"),
        F.try_divide(
            F.sum("wins"), F.sum("trues").cast("double") * F.sum("falses")
        ).alias("ranking_quality"),
    )


def score_without_labels(
    warehouse: Warehouse, customers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Score every matched pair and store the attribute weights. Labels are used only for the stored evaluation."""
    pairs = find_matches(customers, CUSTOMERS.rules).select(*PAIR_COLUMNS).distinct()
    comparisons = with_records(pairs, features.prepare_for_comparison(customers))
    comparisons = checkpoint(
        comparisons.select(*PAIR_COLUMNS, features.agreement_levels().alias("levels"))
    )
    model = AgreementModel.fit(comparisons)
    scored = comparisons.select(
        *PAIR_COLUMNS, model.score(F.col("levels")).alias("score")
    )
    with warehouse.change() as transaction:
        transaction.replace("attribute_weights", model.weights(warehouse.spark))
        transaction.replace("ranking_quality", ranking_quality(scored, labels))
    return scored


@job
def unsupervised_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the match probability of each matched pair, without training labels."""
    return score_without_labels(
        Warehouse(spark), load_customers(spark, folder), Inputs(spark, folder).labels()
    )
