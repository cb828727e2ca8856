"""Exact counts of words, symbols and repetition for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinfold.llm.ragged import RaggedArray, split_words

WORD_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))
_WINDOW_WORDS = 3


def compute_word_counts(texts: pa.Array) -> list[np.ndarray]:
    """Return one array of per-text counts for each column in WORD_COUNT_COLUMNS.

    The columns count words (split on ASCII whitespace), code points in those words, symbols, non-blank lines that
    duplicate an earlier line, and words covered by a trigram that occurs more than once in the text.
    """
    words, row_indices = split_words(texts)
    text_bytes = RaggedArray.of_bytes(texts)
    return [
        np.bincount(row_indices, minlength=len(texts)),
        np.bincount(row_indices, pc.utf8_length(words).to_numpy(), len(texts)).astype(
            np.int64
        ),
        text_bytes.count(_IS_SYMBOL[text_bytes.values]),
        _count_duplicate_lines(texts),
        np.bincount(
            row_indices[_mark_repeated_ngrams(words, row_indices)], minlength=len(texts)
        ),
    ]


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Map values to dense integer codes, one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.not_equal(pc.binary_length(pc.ascii_ltrim_whitespace(lines)), 0)
    row_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    keys = np.sort(row_indices << 32 | _dictionary_encode(lines.filter(has_word)))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _mark_repeated_ngrams(words: pa.Array, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    N-grams are extended one word at a time, pruning prefixes that are unique within their text.
    """
    word_ids = _dictionary_encode(words)
    last_offset = _WINDOW_WORDS - 1
    starts = np.flatnonzero(row_indices[:-last_offset] == row_indices[last_offset:])
    ngram_ids = row_indices[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_ids = _dictionary_encode(ngram_ids << 32 | word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words), bool)
    mask[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return mask
