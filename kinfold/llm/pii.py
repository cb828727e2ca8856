"""PII detection and redaction with a linear-chain conditional random field (CRF) over word shapes.

Regex patterns detect PII with a fixed format. The CRF adds entities that depend on context: names, street addresses,
local phone numbers, spelled-out email addresses, identity numbers and secrets. It assigns a BIO label (beginning,
inside or outside a span) to every token of every line, decoding lines in batches with the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm import crf
from kinfold.llm.corpus import collect_training_sample, sanitize_text
from kinfold.llm.pii_patterns import PATTERNS, Span, is_plausible, find_pattern_spans
from kinfold.llm.ragged import RaggedArray, chunk_by_size
from kinfold.llm.tasks import derive_columns
from kinfold.llm.word_shapes import Tokens, build_window_features

PII_TYPES = (*PATTERNS, "name", "address", "identity", "secret")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, found_by: string>>"

# BIO encoding: label 0 is outside any span. PII type k uses 2k + 1 for beginning and 2k + 2 for inside.
_NUM_LABELS = 2 * len(PII_TYPES) + 1
_MAX_TOKENS_IN_MEMORY = 2**16


def train_tagger(
    labelled_df: DataFrame, sample_size: int = 5000, penalty: float = 0.3
) -> crf.CrfModel:
    """Train the PII tagger on short texts labelled with `spans`, an array of non-overlapping (kind, start, end).

    At most `sample_size` rows, sampled by hash, are collected to the driver for training.
    """
    examples = collect_training_sample(
        labelled_df.select(sanitize_text(), "spans"), sample_size
    )
    tokens = Tokens.of(pa.array([text for text, _ in examples], pa.string()))
    labels = np.zeros(len(tokens.rows), np.int64)
    token_keys = tokens.rows << 32 | tokens.starts
    depths = RaggedArray.counting(tokens.lines.lengths).values
    for row, (_, spans) in enumerate(examples):
        for span in spans or ():
            token_indices = np.arange(
                *token_keys.searchsorted(
                    [row << 32 | span["start"], row << 32 | span["end"]]
                )
            )
            labels[token_indices] = (
                2 * PII_TYPES.index(span["kind"])
                + 2
                - ((token_indices == token_indices[:1]) | (depths[token_indices] == 0))
            )

    token_types, type_ids, window_starts = tokens.windows()
    features_by_position, n_features = build_window_features(token_types)
    features = np.hstack(
        [
            type_features[type_ids[window_starts + position]]
            for position, type_features in enumerate(features_by_position)
        ]
    )
    chains = crf.Forest(np.where(depths > 0, np.arange(len(depths)) - 1, -1), depths)
    prev_label, label = np.ogrid[: _NUM_LABELS + 1, :_NUM_LABELS]
    allowed_transitions = (
        (label == 0)
        | (label % 2 == 1)
        | (prev_label == label)
        | (prev_label == label - 1)
    )
    return crf.fit(chains, features, n_features, labels, allowed_transitions, penalty)


def find_personal_data(docs: DataFrame, tagger: crf.CrfModel) -> DataFrame:
    """Replace `text` with its PII `spans` of (kind, start, end, found_by), sorted in PII_TYPES order and then by start.

    All pattern matches are included. A model prediction is added if it passes format validation, unless it is fully
    covered by pattern matches or overlaps one of the same type. Offsets are in code points.

    A null or empty text has no spans. Texts and lines of any length are scanned in full, in linear time. Ties between
    labellings resolve to the outside label. Rows are processed independently, so duplicates are preserved and empty
    input returns no rows. Other columns are preserved, except an existing `spans` column. No shuffle is required.
    """
    return derive_columns(
        docs,
        "text",
        lambda texts: [_detect_spans(texts, tagger)],
        f"spans {SPANS_TYPE}",
    )


def redact_personal_data(docs: DataFrame, tagger: crf.CrfModel) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its type, such as `<EMAIL>`.

    Overlapping spans are merged and take the type of the first. If present, `n_chars` is updated for redacted texts.
    Everything else is preserved, including null texts, duplicate rows and other columns of any name.
    """

    def mask_batch(texts: pa.Array) -> list[list[str | None]]:
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, _detect_spans(texts, tagger))
            ]
        ]

    masked_df = derive_columns(
        docs.select(F.struct("*").alias("row"), "text"),
        "text",
        mask_batch,
        "masked string",
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("masked").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(n_chars, "row.n_chars"))
    return masked_df.select(row.alias("row")).select("row.*")


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the most likely labels, given scores[node, label] for a batch of chains concatenated longest first.

    Each step is vectorized across chains. The backward pass recomputes each argmax, so no backpointers are stored.
    """
    chain_starts = np.cumsum(lengths) - lengths
    transition_scores = transitions[:-1].astype(scores.dtype)
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0)), "left"
    )
    best_scores = [
        (scores[chain_starts] + transitions[-1].astype(scores.dtype)).T.copy()
    ]
    for position, count in enumerate(active_counts[1:], 1):
        best_scores.append(
            (best_scores[-1][:, None, :count] + transition_scores[:, :, None]).max(
                axis=0
            )
        )
        best_scores[-1] += scores[chain_starts[:count] + position].T
    labels = np.zeros(len(scores), np.int64)
    next_labels = np.zeros(0, np.int64)
    for position, path_scores in reversed(list(enumerate(best_scores))):
        path_scores[:, : len(next_labels)] += transition_scores[:, next_labels]
        next_labels = path_scores.argmax(axis=0)
        labels[chain_starts[: len(next_labels)] + position] = next_labels
    return labels


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(segments) + text[cursor:]


def _detect_spans(column: pa.Array, tagger: crf.CrfModel) -> list[list[Span]]:
    texts = column.to_pylist()
    spans_by_row: list[list[Span]] = [[] for _ in texts]
    for pii_type, pattern in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern.sign)
        ).to_pylist():
            spans_by_row[row] += find_pattern_spans(pii_type, texts[row])
    for row, span in _predict_spans(column, tagger):
        if is_plausible(span.kind, texts[row][span.start : span.end]):
            spans_by_row[row].append(span)
    return [spans and _drop_redundant_spans(spans) for spans in spans_by_row]


def _drop_redundant_spans(spans: list[Span]) -> list[Span]:
    """Drop model spans made redundant by pattern matches, using a bitmask of the matched PII types per code point."""
    coverage = np.zeros(max(span.end for span in spans), np.uint8)
    retained_spans = []
    for span in spans:
        span_coverage = coverage[span.start : span.end]
        type_bit = 1 << PII_TYPES.index(span.kind)
        if span.found_by == "pattern":
            span_coverage |= type_bit
        elif span_coverage.all() or (span_coverage & type_bit).any():
            continue
        retained_spans.append(span)
    return sorted(
        retained_spans, key=lambda span: (PII_TYPES.index(span.kind), span.start)
    )


def _predict_spans(texts: pa.Array, tagger: crf.CrfModel) -> Iterator[tuple[int, Span]]:
    tokens = Tokens.of(texts)
    token_types, type_ids, window_starts = tokens.windows()
    # There are few distinct token types, so precompute their scores for each window position.
    scores_by_position = [
        tagger.scores(features) for features in build_window_features(token_types)[0]
    ]
    labels = np.zeros(len(window_starts) + 1, np.int64)
    lengths = tokens.lines.lengths
    longest_first = np.argsort(-lengths, kind="stable")
    for batch in chunk_by_size(lengths[longest_first], _MAX_TOKENS_IN_MEMORY):
        line_indices = longest_first[batch]
        positions = RaggedArray.counting(lengths[line_indices])
        token_indices = (
            positions.spread(tokens.lines.offsets[line_indices]) + positions.values
        )
        scores = np.zeros((len(token_indices), _NUM_LABELS), np.float32)
        starts = window_starts[token_indices]
        for position, type_scores in enumerate(scores_by_position):
            scores += type_scores.take(type_ids[starts + position], axis=0)
        labels[token_indices] = viterbi(
            scores, lengths[line_indices], tagger.transitions
        )

    span_starts = np.flatnonzero(labels % 2)
    boundaries = np.flatnonzero((labels == 0) | (labels % 2 == 1))
    for first, last in zip(
        span_starts, boundaries[boundaries.searchsorted(span_starts, "right")] - 1
    ):
        yield tokens.rows[first], Span(
            PII_TYPES[labels[first] // 2],
            int(tokens.starts[first]),
            int(tokens.ends[last]),
            "model",
        )
