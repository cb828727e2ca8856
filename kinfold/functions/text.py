"""Text cleansing, validation and standardization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that a valid email address or phone number must match in full.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"
PHONE_PATTERN = r"\+?[1-9][0-9]{1,14}"

# Street suffix abbreviations and their expansions.
STREET_ABBREVIATIONS = {
    "st": "street",
    "rd": "road",
    "ln": "lane",
    "ave": "avenue",
    "cres": "crescent",
    "sq": "square",
}


def cleansed(text: Column) -> Column:
    """Trim spaces, collapse consecutive whitespace to one space, and convert empty strings to null.

    Trimming runs first and only removes spaces, so a leading or trailing tab or newline becomes a space.
    """
    return F.nullif(F.regexp_replace(F.trim(text), r"\s+", " "), F.lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def words(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric tokens joined by single spaces, or null if there are none."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit("")
    )


def standard_address(text: Column) -> Column:
    """Normalize an address with `words` and expand street suffix abbreviations."""
    abbreviation_map = F.create_map(
        *(F.lit(word) for entry in STREET_ABBREVIATIONS.items() for word in entry)
    )
    expanded_words = F.transform(
        F.split(words(text), " "),
        lambda word: F.coalesce(F.try_element_at(abbreviation_map, word), word),
    )
    return F.array_join(expanded_words, " ")


def standard_email(text: Column) -> Column:
    """Trim and lowercase an email address, returning null if the result is invalid."""
    email = F.lower(F.trim(text))
    return F.when(is_full_match(email, EMAIL_PATTERN), email)


def standard_phone(text: Column) -> Column:
    """Normalize to '+' and digits, dropping any extension and leading zeros; null unless 2 to 15 digits remain."""
    digits = F.ltrim(F.regexp_replace(text, r"(?s)[xX].*|[^0-9]", ""), F.lit("0"))
    return F.when(F.length(digits).between(2, 15), F.concat(F.lit("+"), digits))


def composite_key(prefix: str, *parts: Column) -> Column:
    """Build a string key that uniquely encodes the prefix and all parts, or null if any part is null.

    Each part is length-prefixed, so values containing a separator cannot cause collisions.
    """
    segments = [F.lit(f"{prefix}|")]
    for part in parts:
        value = part.cast("string")
        segments += [F.octet_length(value).cast("string"), F.lit(":"), value]
    return F.concat(*segments)
