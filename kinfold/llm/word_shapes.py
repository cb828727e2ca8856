"""Tokenize text into lines of word-shape features: case, digits, length, spacing and a few cue words.

A token is a run of letters and digits, or any other single non-whitespace character.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from kinfold.llm.crf import index_features
from kinfold.llm.ragged import (
    RaggedArray,
    build_character_table,
    all_unicode_characters,
)

# Words that introduce or form part of PII. The model learns weights per group, not per word.
CUE_WORDS = {
    "title": "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sra",
    "greeting": "dear hello regards signed sincerely thanks",
    "person": "author contact customer name named nom nombre patient",
    "given name": (
        "ahmed alice ana anna barbara carlos charles daniel david elizabeth emily emma hans james jane jean jennifer "
        "john jose joseph juan julia laura linda lisa luis maria marie mary michael mohammed olivia patricia paul "
        "peter pierre priya richard robert sarah sofia susan thomas wei william"
    ),
    "street": "ave avenue blvd boulevard drive lane rd road square st street terrace",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "identity": "iban passport ssn",
    "secret": "apikey bearer key passwd password pwd secret token",
    "key prefix": "ghp glpat sk xoxb",
    "catalog": "commit invoice isbn item order section serial version",
    "verb": "es est is ist was",
    "at": "at",
    "dot": "dot",
    "domain": "com edu gov info io net org",
}

# Number of context tokens on each side of the current token.
CONTEXT_RADIUS = 3

_UPPER, _LOWER, _DIGIT, _WHITE = 1, 2, 4, 8
_LENGTH_EDGES = (2, 3, 4, 5, 6, 9, 13, 20, 32)
# Shape 0 is line padding, 1-127 are punctuation, and the rest encode the classes of a word's first and later characters.
_SHAPES = 128 + 8 * (_DIGIT + 1)
_LENGTHS = len(_LENGTH_EDGES) + 1
_CUE_GROUPS = len(CUE_WORDS) + 1
_TOKEN_TYPE_DIMS = (_SHAPES, 2, _LENGTHS, _CUE_GROUPS)


@dataclass(frozen=True)
class Tokens:
    """The source row index and code point span of each token. `lines` holds the token types, grouped by line."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        code_points = RaggedArray.of_code_points(texts)
        flags = _build_character_flags()[code_points.values]
        line_starts = code_points.row_starts()
        in_token = flags != _WHITE
        in_word = in_token & (flags > 0)
        continues_word = in_word & np.roll(in_word, 1) & ~line_starts
        starts = np.flatnonzero(in_token & ~continues_word)
        ends = np.flatnonzero(in_token & ~np.roll(continues_word, -1)) + 1

        first_flags = flags[starts].astype(np.int64)
        word_shape = (
            128
            + 8 * first_flags
            + np.bitwise_or.reduceat(flags * continues_word, starts)
        )
        shape = np.where(
            first_flags > 0, word_shape, np.clip(code_points.values[starts], 1, 127)
        )
        no_space_before = in_token[starts - 1] & ~line_starts[starts]
        length_bucket = np.searchsorted(_LENGTH_EDGES, ends - starts, "right")
        # Cue words are Latin-1, so setting one bit is enough to lowercase them.
        lowercased = np.minimum(code_points.values[in_token] | 0x20, 255).astype(
            np.uint8
        )
        words, groups = _build_cue_word_lookup()
        cue = groups[
            pc.index_in(
                RaggedArray.of_lengths(lowercased, ends - starts).to_binary(), words
            )
            .fill_null(-1)
            .to_numpy()
        ]

        line_bounds = np.append(
            np.flatnonzero(line_starts | (code_points.values == ord("\n"))), len(flags)
        )
        lines = RaggedArray(
            np.ravel_multi_index(
                (shape, no_space_before, length_bucket, cue), _TOKEN_TYPE_DIMS
            ),
            np.unique(starts.searchsorted(line_bounds)),
        )
        rows = RaggedArray(
            starts, starts.searchsorted(code_points.offsets)
        ).row_numbers()
        return cls(
            rows,
            starts - code_points.offsets[rows],
            ends - code_points.offsets[rows],
            lines,
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct token types, the line-padded sequence of type indices, and each token's window start."""
        window_starts = (
            np.arange(len(self.rows)) + CONTEXT_RADIUS * self.lines.row_numbers()
        )
        padded = np.zeros(
            len(self.rows) + CONTEXT_RADIUS * (len(self.lines) + 1), np.int64
        )
        padded[window_starts + CONTEXT_RADIUS] = self.lines.values
        encoded = pc.dictionary_encode(padded)
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), window_starts


def build_window_features(token_types: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Return the feature indices of the token types at each window position, and the size of the feature space."""
    shape, no_space_before, length_bucket, cue = np.unravel_index(
        token_types, _TOKEN_TYPE_DIMS
    )
    features, num_features = index_features(
        (2 * shape + no_space_before, 2 * _SHAPES),
        (_LENGTHS * shape + length_bucket, _LENGTHS * _SHAPES),
        (2 * cue + (shape >> 3 == 16 + _UPPER), 2 * _CUE_GROUPS),
    )
    window_size = 2 * CONTEXT_RADIUS + 1
    return [
        features + position * num_features for position in range(window_size)
    ], window_size * num_features


@cache
def _build_character_flags() -> np.ndarray:
    classes = {
        _LOWER: r"\p{L}\p{M}",
        _UPPER: r"\p{Lu}\p{Lt}",
        _DIGIT: "0-9",
        _WHITE: r"\s",
    }
    class_indices = build_character_table(
        [
            regex.sub(f"[^{members}]+", "", all_unicode_characters())
            for members in classes.values()
        ]
    )
    return np.array([0, *classes], np.uint8)[class_indices]


@cache
def _build_cue_word_lookup() -> tuple[pa.Array, np.ndarray]:
    """Return the cue words and their 1-based group ids, with a trailing 0 for unmatched tokens."""
    groups = {
        word: group
        for group, words in enumerate(CUE_WORDS.values(), 1)
        for word in words.split()
    }
    return pa.array(
        [word.encode("latin-1") for word in groups], pa.large_binary()
    ), np.array([*groups.values(), 0])
