"""An exact similarity join on distinct spellings.

Each spelling's trigrams are sorted by global frequency, rarest first. Two spellings can only reach the threshold
if their prefixes in that order share two trigrams, so pairs of prefix trigrams serve as join keys. False candidates
grow quadratically with the number of spellings, so the join prunes them using their trigram `parity` bitmaps. The
rest are fully verified, so there are no false negatives or approximations. (Prefix and position filters: Bayardo, Ma
and Srikant 2007; Xiao, Wang, Lin and Yu 2008; longer prefixes: Wang, Li and Feng 2012.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.columns import inline_rows
from kinfold.functions.similarity import parity, spelling_similarity, trigrams
from kinfold.operators.blocks import generate_block_pairs
from kinfold.operators.lookup import Lookup
from kinfold.sources.scratch import checkpoint

# Number of hash buckets for trigram frequencies. Bounds the broadcast size for any alphabet.
_FREQUENCY_BUCKETS = 2**18

# In scopes with at most this many spellings, single trigrams are selective enough as join keys.
_SMALL_SCOPE_SIZE = 200

# Tolerance so that floating-point errors loosen the filters rather than tighten them.
_EPSILON = 1e-9


def _with_ordered_trigrams(spellings: DataFrame) -> DataFrame:
    trigram_rows = spellings.withColumn(
        "trigram", F.explode(trigrams(F.col("spelling")))
    ).select(
        *spellings.columns,
        F.xxhash64("trigram").alias("trigram"),
        F.pmod(F.hash("trigram"), _FREQUENCY_BUCKETS).alias("counter"),
    )
    # Counting once per side also lets both uses of the spellings share one shuffle.
    frequencies = trigram_rows.groupBy("counter").agg(
        (F.count_if("is_left") + F.count_if("is_right")).alias("frequency")
    )
    sorted_trigrams = F.sort_array(F.collect_list(F.struct("frequency", "trigram")))[
        "trigram"
    ]
    return (
        trigram_rows.join(F.broadcast(frequencies), "counter")
        # The aggregation is sort-based, so it is only fast if the first grouping column has high cardinality.
        .groupBy("spelling", *spellings.drop("spelling").columns)
        .agg(sorted_trigrams.alias("trigrams"))
        .withColumn("parity", parity(F.col("trigrams")))
    )


def _build_prefix_join_keys(spellings: DataFrame) -> DataFrame:
    """Emit a block member for each spelling and each possible position of its first one or two shared trigrams."""
    size = F.array_size("trigrams")
    first = F.col("first")
    last = F.col("last")
    max_unshared = size - F.ceil(F.col("threshold") * size - _EPSILON).cast("int")
    # Every spelling has at least two trigrams, so sharing only one gives a similarity of at most 1/3.
    use_pair_keys = (F.col("threshold") > 0.34) & F.col("scope_is_large")
    prefix_extension = use_pair_keys.cast("int")
    first_positions = F.when(use_pair_keys, F.sequence(F.lit(0), last - 1)).otherwise(
        F.array(last)
    )
    return (
        spellings.withColumn(
            "last",
            F.explode(
                F.sequence(
                    prefix_extension, F.least(max_unshared + prefix_extension, size - 1)
                )
            ),
        )
        .withColumn("first", F.explode(first_positions))
        .select(
            F.xxhash64(
                "scope", F.get("trigrams", first), F.get("trigrams", last)
            ).alias("block"),
            F.col("spelling").alias("id"),
            "is_left",
            "is_right",
            (F.col("is_left") & F.col("is_right")).alias("on_both_sides"),
            "scope",
            "threshold",
            "parity",
            size.alias("size"),
            (size - last + prefix_extension).alias("most_shared"),
        )
    )


def _could_be_similar() -> Column:
    threshold = F.col("threshold_1")
    total_size = F.col("size_1") + F.col("size_2")
    min_unshared = F.bit_count(F.col("parity_1").bitwiseXOR(F.col("parity_2")))
    max_overlap = F.least(
        "most_shared_1", "most_shared_2", F.shiftright(total_size - min_unshared, 1)
    )
    return (max_overlap >= threshold / (1 + threshold) * total_size - _EPSILON) & (
        F.col("scope_1") == F.col("scope_2")
    )


def find_similar_spellings(values: DataFrame, *, many_scopes: bool) -> DataFrame:
    """Find pairs of distinct spellings within a scope whose similarity meets the scope's threshold.

    `values` has scope, threshold, spelling (the output of `words`), is_left and is_right, and may contain duplicates.
    Returns scope, spelling, near_spelling and similarity for each similar left/right pair, in both orders.
    With `many_scopes`, scope sizes are computed first, since small scopes need fewer join keys or none.
    """
    spellings = values.groupBy("scope", "threshold", "spelling").agg(
        F.max("is_left").alias("is_left"), F.max("is_right").alias("is_right")
    )
    if many_scopes:
        scope_sizes = spellings.groupBy("scope").count().filter(F.col("count") > 1)
        scopes = Lookup(
            scope_sizes.select(
                "scope", (F.col("count") > _SMALL_SCOPE_SIZE).alias("scope_is_large")
            ),
            "scope",
        )
        spellings = scopes.attach(spellings, "inner")
    else:
        spellings = spellings.withColumn("scope_is_large", F.lit(True))
    has_reverse_pair = F.col("on_both_sides_1") & F.col("on_both_sides_2")
    is_canonical_pair = (F.col("id_1") < F.col("id_2")) | (
        (F.col("id_1") > F.col("id_2")) & ~has_reverse_pair
    )
    lower, higher = F.col("lower"), F.col("higher")
    return (
        generate_block_pairs(
            _build_prefix_join_keys(checkpoint(_with_ordered_trigrams(spellings))),
            filtered=True,
        )
        .filter(_could_be_similar() & is_canonical_pair)
        .select(
            F.col("scope_1").alias("scope"),
            "threshold_1",
            F.least("id_1", "id_2").alias("lower"),
            F.greatest("id_1", "id_2").alias("higher"),
        )
        # Unlike distinct(), this stops the optimizer from pushing the expensive similarity filter below the deduplication.
        .groupBy("scope", "lower", "higher")
        .agg(F.max("threshold_1").alias("threshold"))
        .withColumn("similarity", spelling_similarity(lower, higher))
        .filter(F.col("similarity") >= F.col("threshold"))
        .select(
            "scope",
            inline_rows(
                [
                    {"spelling": lower, "near_spelling": higher},
                    {"spelling": higher, "near_spelling": lower},
                ]
            ),
            "similarity",
        )
    )
