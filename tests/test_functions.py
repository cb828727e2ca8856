"""Tests for column expressions on synthetic edge-case strings."""

import pytest
from pyspark.sql import functions as F

from kinfold.functions import text
from kinfold.functions.similarity import similarity, trigrams
from tests import by_hand


def check(spark, transform, cases: dict) -> None:
    df = spark.range(1).select(F.explode(F.lit([*cases, None])).alias("value"))
    assert dict(df.select("value", transform(F.col("value"))).collect()) == {
        **cases,
        None: None,
    }


def test_cleansing_trims_before_collapsing_whitespace(spark):
    cases = {
        "  a   b ": "a b",
        "\n a \t b ": " a b",
        "\n": " ",
        "   ": None,
        "": None,
        "a\v\f\u00a0": "a \u00a0",
    }
    check(spark, text.cleansed, cases)


def test_validation_requires_full_regex_match(spark):
    emails = {
        "a@b.example": True,
        "a@b.c|": True,
        "a@b.c": False,
        "a@b.example\n": False,
        "é@b.example": False,
    }
    check(spark, lambda value: text.is_full_match(value, text.EMAIL_PATTERN), emails)
    phones = {
        "+15550100": True,
        "12": True,
        "1": False,
        "0155": False,
        "555 0100": False,
        "1" * 16: False,
    }
    check(spark, lambda value: text.is_full_match(value, text.PHONE_PATTERN), phones)


@pytest.mark.parametrize(
    ("form", "cases"),
    [
        (text.words, {"  O'Neil--ÉLAN_2 ": "o neil élan 2", "?!": None, "İz": "i z"}),
        (
            text.standard_address,
            {"1 First St., St Ave": "1 first street street avenue", "-": None},
        ),
        (text.standard_email, {" A@B.Example ": "a@b.example", "a@@b.example": None}),
        (
            text.standard_phone,
            {
                "00 1 (555) 0100 X7\n8": "+15550100",
                "000-000": None,
                "7x77": None,
                "٣12": "+12",
            },
        ),
    ],
)
def test_standardization_is_idempotent(spark, form, cases):
    check(spark, form, cases)
    check(spark, lambda value: form(form(value)), cases)


def test_trigrams_use_unicode_code_points(spark):
    samples = [
        "Word",
        "two words",
        "a",
        "aaaa a",
        "𝒜𝒜b 𝒜",
        "Zoe\u0308y",
        "ΟΔΟΣ",
        "½ x²",
        "a🌻b",
    ]
    expected = {sample: sorted(by_hand.trigrams(sample)) for sample in samples}
    check(spark, lambda value: F.sort_array(trigrams(text.words(value))), expected)


def test_similarity_ignores_case_order_and_separators(spark):
    cases = {"b-ANNA": 1.0, "anna": 5 / 7, "ánna b": 4 / 10, "": 0.0, "...": 0.0}
    df = spark.range(1).select(F.explode(F.lit([*cases, None])).alias("value"))
    assert dict(
        df.select("value", similarity(F.col("value"), F.lit("Anna B"))).collect()
    ) == {**cases, None: 0}


def test_composite_keys_do_not_collide(spark):
    parts = [
        ("a", "b"),
        ("", "ab"),
        ("ab", ""),
        ("a1:", "b"),
        ("a", "1:b"),
        ("a", None),
    ]
    keys = (
        spark.range(1)
        .select(*(text.composite_key("k", F.lit(a), F.lit(b)) for a, b in parts))
        .first()
    )
    assert len(set(keys)) == len(parts) and keys[-1] is None
