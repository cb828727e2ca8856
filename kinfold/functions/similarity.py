"""Trigram similarity: the Jaccard similarity of two strings' character trigram sets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions.columns import bit_mask
from kinfold.functions.text import words

# The lookahead captures overlapping trigrams. Those ending in two spaces fall between words and are skipped.
_TRIGRAM_PATTERN = r"(?=(.[^ ].|  .))."


def trigrams(normalized_text: Column) -> Column:
    """Return the distinct trigrams of `words` output, padding each word with two spaces before and one after."""
    padded = F.concat(
        F.lit("  "), F.replace(normalized_text, F.lit(" "), F.lit("  ")), F.lit(" ")
    )
    return F.array_distinct(F.regexp_extract_all(padded, F.lit(_TRIGRAM_PATTERN), 1))


def _evaluate_once(
    left: Column, right: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to two expensive expressions, evaluating each once however often it is referenced."""
    return F.zip_with(F.array(left), F.array(right), func)[0]


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (intersection over union) of two non-empty sets."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return intersection_size / (
        F.array_size(left) + F.array_size(right) - intersection_size
    )


def parity(hashes: Column) -> Column:
    """Reduce a set of hashes to a 64-bit parity signature, in which each hash flips one bit.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    return F.aggregate(
        hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(bit_mask(x))
    )


def spelling_similarity(left: Column, right: Column) -> Column:
    """Return the trigram similarity of two strings normalized by `words`, or null if either is null."""

    def compute_similarity(a: Column, b: Column) -> Column:
        return F.when(a == b, 1.0).otherwise(
            _evaluate_once(trigrams(a), trigrams(b), jaccard)
        )

    return _evaluate_once(left, right, compute_similarity)


def similarity(left: Column, right: Column) -> Column:
    """Return the trigram similarity of two raw strings, or 0 if either is null or contains no words."""
    return F.coalesce(spelling_similarity(words(left), words(right)), F.lit(0.0))
