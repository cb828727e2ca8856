"""Quality filtering based on tokenizer fertility.

Public vocabularies are trained on natural text, so they need more tokens for anything else. Three metrics detect this:

- characters per token is low for symbol noise, encoded data and misspelled text;
- the byte-fallback share (the fraction of tokens that are raw bytes) is high for garbled or rare characters;
- token entropy is low for tables, lists and filler, and high for random strings.

Typical values vary by language and script, so each document is compared with the corpus-wide median for its language
and script, and rejected if it falls outside a tolerance band around that median.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.corpus import column_or_null, row_key, exclude_by_key
from kinfold.llm.ragged import (
    RaggedArray,
    build_character_table,
    all_unicode_characters,
)
from kinfold.llm.tasks import Columns, derive_columns
from kinfold.llm.vocabulary import Vocabulary
from kinfold.llm.word_counts import WORD_COUNT_COLUMNS, compute_word_counts
from kinfold.operators.lookup import Lookup
from kinfold.sources.scratch import checkpoint

# One vocabulary with byte fallback and one multilingual byte-level vocabulary.
DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Entropy is computed over windows of this many tokens so that it does not grow with document length.
ENTROPY_WINDOW = 128

# Recognized Unicode scripts. Letters in any other script count as "Other", and a text without letters as "None".
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)

QUALITY_METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")


@dataclass(frozen=True)
class ToleranceBand:
    """Accepted metric values. The two ranges are multiples of the median, and `extra_fallback` is added to the median.

    The last three thresholds are absolute, so they apply even when most documents in a group are low quality.
    """

    chars_per_token: tuple[float, float] = (0.75, 2.0)
    token_entropy: tuple[float, float] = (0.925, 1.15)
    extra_fallback: float = 0.15
    least_chars_per_token: float = 0.0
    least_entropy: float = 0.5
    most_fallback: float = 1.0

    def violation(self) -> Column:
        """Return the name of the first metric outside the band, or null if there is none."""
        chars, fallback, entropy = map(F.col, QUALITY_METRICS)
        median_chars, median_fallback, median_entropy = (
            F.col(f"median_{name}") for name in QUALITY_METRICS
        )
        chars_in_range = F.try_divide(chars, median_chars).between(
            *self.chars_per_token
        )
        entropy_in_range = F.try_divide(entropy, median_entropy).between(
            *self.token_entropy
        )
        return (
            F.when(
                fallback
                > F.least(
                    median_fallback + self.extra_fallback, F.lit(self.most_fallback)
                ),
                QUALITY_METRICS[1],
            )
            .when(
                ~chars_in_range | (chars < self.least_chars_per_token),
                QUALITY_METRICS[0],
            )
            .when(
                ~entropy_in_range | (entropy < self.least_entropy), QUALITY_METRICS[2]
            )
        )


def standard_bands() -> dict[str, ToleranceBand]:
    """Return absolute thresholds for scripts that public vocabularies cover well, and for texts without letters."""
    return {
        "Latin": ToleranceBand(least_chars_per_token=1.5, most_fallback=0.25),
        "Cyrillic": ToleranceBand(least_chars_per_token=1.2, most_fallback=0.25),
        "None": ToleranceBand(least_chars_per_token=2.0, most_fallback=0.25),
    }


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `bands` is looked up by language, then by script, with `default_band` as the fallback."""

    least_words: int = 50
    most_repeat_percent: int = 50
    bands: Mapping[str, ToleranceBand] = field(default_factory=standard_bands)
    default_band: ToleranceBand = ToleranceBand()

    def base_violation(self) -> Column:
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.most_repeat_percent * F.col("n_words")
        return F.when(F.col("n_words") < self.least_words, "n_words").when(
            is_repetitive, "n_repeat_words"
        )

    def band_violation(self) -> Column:
        violation = self.default_band.violation()
        for column in ("script", "lang"):
            for name, band in self.bands.items():
                violation = F.when(F.col(column) == name, band.violation()).otherwise(
                    violation
                )
        return violation


def load_default_vocabularies(folder: str | None = None) -> list[Vocabulary]:
    return [Vocabulary.load(name, folder) for name in DEFAULT_VOCABULARIES]


def assess_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return doc_id, word counts, base_failed, kept, rejected_by, lang, script and the three metrics for each row.

    Word counts come from `compute_word_counts`. A document fails the base rules if it has too few words or too many
    repeated words; the rest are checked against their tolerance band. Metrics are pooled across the vocabularies, and
    `rejected_by` names the column that caused the rejection.

    A null or empty text has all counts 0 and fails the base rules. Texts are never truncated. Documents with a null
    or missing `lang` are grouped by script alone. Duplicate rows each get a result but count only once towards the
    median, so they cannot skew it. Band limits are inclusive. Empty input returns no rows. Other columns are ignored.
    Only the metrics are shuffled, not the texts.
    """
    return _apply_quality_rules(
        docs, F.col("doc_id"), vocabularies, rules
    ).withColumnRenamed("key", "doc_id")


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `assess_quality` with all columns unchanged, even if ids are null or duplicated."""
    key = row_key("text", column_or_null(docs, "lang", "string"))
    return exclude_by_key(
        docs,
        key,
        _apply_quality_rules(docs, key, vocabularies, rules)
        .filter(~F.col("kept"))
        .select("key"),
    )


def _apply_quality_rules(
    docs: DataFrame,
    key: Column,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules,
) -> DataFrame:
    if not vocabularies:
        raise ValueError("fertility needs at least one vocabulary")
    schema = [
        *(f"{name} long" for name in WORD_COUNT_COLUMNS),
        "script string",
        *(f"{name} double" for name in QUALITY_METRICS),
    ]
    texts_df = docs.select(
        key.alias("key"), column_or_null(docs, "lang", "string"), "text"
    )
    metrics_df = derive_columns(
        texts_df,
        "text",
        lambda texts: [
            *compute_word_counts(texts),
            *_compute_metrics(texts, vocabularies),
        ],
        ",".join(schema),
    )
    metrics_df = checkpoint(metrics_df).withColumns(
        {
            "kind": F.struct("lang", "script"),
            "base_failed": rules.base_violation().isNotNull(),
        }
    )
    # Rounding reduces the exact median to a small histogram that tasks can partially aggregate.
    medians_df = (
        metrics_df.filter(~F.col("base_failed"))
        .select("kind", "word_chars", *QUALITY_METRICS)
        .distinct()
        .groupBy("kind")
        .agg(
            *(
                F.median(F.round(name, 3)).alias(f"median_{name}")
                for name in QUALITY_METRICS
            )
        )
    )
    rejected_by = F.coalesce(rules.base_violation(), rules.band_violation())
    result_columns = (
        "base_failed",
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )
    return (
        Lookup(medians_df, "kind")
        .attach(metrics_df)
        .select(
            "key",
            *WORD_COUNT_COLUMNS,
            *result_columns,
            "lang",
            "script",
            *QUALITY_METRICS,
        )
    )


def _compute_metrics(texts: pa.Array, vocabularies: Sequence[Vocabulary]) -> Columns:
    code_points = RaggedArray.of_code_points(texts)
    token_counts, fallback_counts, entropy = np.zeros((3, len(texts)))
    for vocabulary in vocabularies:
        token_ids = vocabulary.encode(texts)
        token_counts += token_ids.lengths
        fallback_counts += token_ids.count(vocabulary.byte_fallbacks[token_ids.values])
        entropy += _window_entropy(token_ids)
    token_counts = np.maximum(token_counts, 1)
    n_vocabularies = len(vocabularies)
    return (
        _detect_dominant_scripts(code_points),
        n_vocabularies * code_points.lengths / token_counts,
        fallback_counts / token_counts,
        entropy / n_vocabularies,
    )


def _window_entropy(token_ids: RaggedArray) -> np.ndarray:
    """Return the mean window entropy of each row, normalized from 0 (all tokens identical) to 1 (all distinct).

    The last window is shifted back to keep it full size; a row shorter than a window is treated as a single window.
    """
    window_indices = RaggedArray.counting(-(-token_ids.lengths // ENTROPY_WINDOW))
    window_sizes = np.minimum(token_ids.lengths, ENTROPY_WINDOW)
    rows = window_indices.row_numbers()
    starts = token_ids.offsets[rows] + np.minimum(
        window_indices.values * ENTROPY_WINDOW, (token_ids.lengths - window_sizes)[rows]
    )
    positions = RaggedArray.counting(window_sizes[rows])
    tokens = token_ids.values[positions.spread(starts) + positions.values]
    window_token_keys, counts = np.unique(
        positions.row_numbers() << 32 | tokens, return_counts=True
    )
    # For token counts c that sum to w, the window's entropy is log w - sum(c log c) / w.
    entropy_deficit = np.bincount(
        rows[window_token_keys >> 32], counts * np.log(counts), len(token_ids)
    )
    max_deficit = (
        window_indices.lengths * window_sizes * np.log(np.maximum(window_sizes, 1))
    )
    return 1 - np.divide(
        entropy_deficit, max_deficit, out=np.ones(len(token_ids)), where=max_deficit > 0
    )


def _detect_dominant_scripts(code_points: RaggedArray) -> np.ndarray:
    """Return the script with the most letters in each row. Ties go to the script listed first."""
    names = np.array(["None", "Other", *SCRIPTS], object)
    script_ids = _build_script_table()[code_points.values]
    letter_counts = np.zeros((len(code_points), len(names)), np.int64)
    for row, row_script_ids in enumerate(RaggedArray(script_ids, code_points.offsets)):
        letter_counts[row, 1:] = np.bincount(row_script_ids, minlength=len(names))[1:]
    return names[letter_counts.argmax(axis=1)]


@cache
def _build_script_table() -> np.ndarray:
    letters = regex.sub(r"\P{L}+", "", all_unicode_characters())
    return build_character_table(
        [
            letters,
            *(regex.sub(rf"\P{{Script={name}}}+", "", letters) for name in SCRIPTS),
        ]
    )
