"""Regex-based PII detection: finds the leftmost non-overlapping matches of a pattern and keeps those that validate."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span over the code point range [`start`, `end`). `found_by` is either 'pattern' or 'model'."""

    kind: str
    start: int
    end: int
    found_by: str


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]+", "", text)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _extract_digits(text)) <= 19 and _passes_luhn(digits)


class Pattern(NamedTuple):
    """A PII regex (`form`), its validator (`check`) and a much faster prefilter (`sign`) that every match contains."""

    sign: str
    form: regex.Pattern
    check: Callable[[str], bool]

    def accepts(self, text: str) -> bool:
        return bool(self.form.fullmatch(text)) and self.check(text)


# An email or IP match can only start at the beginning of a run of its leading characters, or at the end of the
# previous match. Anchoring the patterns accordingly keeps the search linear on long runs.
PATTERNS = {
    "email": Pattern(
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": Pattern(
        r"[0-9]\.[0-9]", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip
    ),
    "card": Pattern(
        "[0-9][ -]?[0-9]", regex.compile("[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    "phone": Pattern(
        r"\+[0-9]",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(kind: str, text: str) -> Iterator[Span]:
    _, pattern, is_valid = PATTERNS[kind]
    return (
        Span(kind, *match.span(), "pattern")
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


def is_plausible(kind: str, text: str) -> bool:
    """Return whether a span detected from context meets the minimum requirements for its kind."""
    match kind:
        case "ip" | "card":
            return PATTERNS[kind].accepts(text)
        case "phone":
            return 7 <= len(_extract_digits(text)) <= 15
        case "email":
            return all(
                regex.search(pattern, text)
                for pattern in (r"(?i)@|\bat\b", r"(?i)\.\w|\bdot\b")
            )
        case "name":
            return len(text.split()) <= 4 and not _extract_digits(text)
        case _:
            return kind == "secret" or bool(_extract_digits(text))
