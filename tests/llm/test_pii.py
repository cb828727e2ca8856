"""Tests for PII detection and redaction. All names, numbers, addresses and keys in this file are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from kinfold.llm.pii import (
    PII_TYPES,
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from kinfold.llm.queries import personal_data_spans
from kinfold.llm.starter_spans import generate_synthetic_spans
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, documents, stored, tables


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (pii_type, is_valid, match)
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (pii_type, *match.span())
        for pii_type, is_valid, match in matches
        if is_valid(match[0])
    ]


def format_spans(spans: list[tuple[str, int, int]]) -> str:
    sorted_spans = sorted(
        set(spans), key=lambda span: (PII_TYPES.index(span[0]), span[1])
    )
    return ",".join(":".join(map(str, span)) for span in sorted_spans)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_spans(spark))


def test_pattern_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(1)
    fragments = [
        *"a@..-+ _(é🙂\n",
        "a@b.c",
        "1.2",
        "0255.256.",
        "7.",
        "4111 1111",
        "11111111",
        "+49 30",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]
    detected = [
        [tuple(span.values()) for span in row["spans"]]
        for row in by_id(find_personal_data(documents(spark, texts), tagger))
    ]
    assert [
        [span[:3] for span in spans if span[3] == "pattern"] for spans in detected
    ] == list(map(fixed_forms, texts))
    assert {span[0] for spans in detected for span in spans} >= set(REFERENCE_PATTERNS)


def test_model_detects_context_dependent_pii(spark, tagger):
    cases = {
        "🙂 Please ask Dr. Okonkwo about it.": "🙂 Please ask Dr. <NAME> about it.",
        "We met Maria Lindqvist at 42 Willow Road last week.": "We met <NAME> at <ADDRESS> last week.",
        "Write to someone at example dot org or ring (555) 010-4477 today.": "Write to <EMAIL> or ring <PHONE> today.",
        "SSN: 900-12-3456\npassword: hunter22": "SSN: <IDENTITY>\npassword: <SECRET>",
        'use api_key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here': 'use api_key = "<SECRET>" here',
        "pay 4111111111111111 12/29 from 10.0.0.7, a@b.example": "pay <CARD> 12/29 from <IP>, <EMAIL>",
        "both at once: +4222222222222": "both at once: <PHONE>",
    }
    non_pii_texts = [
        "Released under the General Public License, version 3.",
        "On 2021-03-04 at 10:30 the Town Council paid $1,250.00 for order 88213377.",
        "The key to the door is lost. Call it a day.",
        "Neither 4111111111111112 nor 10.0.0.256 passes its check.",
    ]
    redacted = by_id(
        redact_personal_data(documents(spark, [*cases, *non_pii_texts]), tagger)
    )
    assert [row["text"] for row in redacted] == [*cases.values(), *non_pii_texts]


def test_exact_span_precision_and_recall_on_held_out_data(spark, tagger):
    rows = find_personal_data(
        generate_synthetic_spans(spark, 1500, seed=1).withColumnRenamed(
            "spans", "true"
        ),
        tagger,
    ).collect()
    expected, detected = (
        {(index, *span[:3]) for index, row in enumerate(rows) for span in row[column]}
        for column in ("true", "spans")
    )
    # Exclude card numbers and IP addresses, since randomly generated ones mostly fail validation.
    expected, detected = (
        {span for span in spans if span[1] not in ("card", "ip")}
        for spans in (expected, detected)
    )
    assert len(expected & detected) > 0.92 * max(len(expected), len(detected))


def test_edge_case_and_long_texts_are_fully_scanned_without_false_positives(
    spark, tagger
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 200_000 + "@",
        "1" * 200_000 + ".2",
        "word " * 30_000 + "from 10.0.0.7",
    ]
    expected = [*texts[:-1], texts[-1].replace("10.0.0.7", "<IP>")]
    assert [
        row["text"]
        for row in by_id(redact_personal_data(documents(spark, texts), tagger))
    ] == expected
    assert find_personal_data(documents(spark, [None]), tagger).first().spans == []


def test_redaction_preserves_rows_and_schema(spark, tagger):
    schema = (
        "doc_id long, text string, n_chars int, spans string, row string, `a.b` int"
    )
    docs_df = spark.createDataFrame(
        [(None, "to someone@example.org", 22, "x", None, 1)] * 2
        + [(1, None, None, None, "y", 2)],
        schema,
    )
    redacted_df = redact_personal_data(docs_df, tagger)
    assert redacted_df.dtypes == docs_df.dtypes
    assert redacted_df.collect() == [(None, "to <EMAIL>", 10, "x", None, 1)] * 2 + [
        (1, None, None, None, "y", 2)
    ]
    assert redact_personal_data(docs_df.limit(0), tagger).collect() == []


def test_job_reports_only_structured_pii_and_secrets(spark):
    for row, doc in zip(
        by_id(personal_data_spans(spark, tables("sf0.01"))),
        stored("documents", "sf0.01"),
        strict=True,
    ):
        pattern_spans = fixed_forms(doc["text"])
        secrets = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', doc["text"])
        ]
        # When a card number is adjacent to another number, the regex match is too long, so the model must detect it.
        cards = [
            ("card", *match.span())
            for match in re.finditer(r"\b[0-9]{16}\b", doc["text"])
            if is_card(match[0])
        ]
        counts = [
            sum(span[0] == pii_type for span in pattern_spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        checksum = sha256(format_spans(pattern_spans).encode()).hexdigest()
        assert list(row.values()) == [
            doc["doc_id"],
            *counts,
            checksum,
            format_spans(pattern_spans + secrets + cards),
        ]
