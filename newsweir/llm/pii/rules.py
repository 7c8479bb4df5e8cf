"""Rule-based PII detection using regular expressions and validators."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A PII span in code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _has_card_length(found: str) -> bool:
    return 16 <= len(_extract_digits(found)) <= 19


def _has_phone_length(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


def _passes_luhn(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(found))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Maps each PII kind to a regex (group 1 is the candidate) and a validator. If a run of characters cannot start a match,
# neither can its suffixes, so a second alternative consumes the whole run to keep the search linear in text length.
_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+"), _is_ip_address),
    "card": (re.compile(r"([0-9](?:[\x20-]?[0-9])+)"), _has_card_length),
    "phone": (re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"), _has_phone_length),
}
KINDS = tuple(_RULES)


def match_candidates(text: str) -> list[Span]:
    """Return candidate PII spans ordered by kind and start, including card numbers that fail the Luhn check."""
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_plausible) in _RULES.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if match[1] and is_plausible(match[1])
    ]


def match_rules(text: str) -> list[Span]:
    """Return the spans from :func:`match_candidates`, excluding card numbers that fail the Luhn check."""
    return [
        span
        for span in match_candidates(text)
        if span.kind != "card" or _passes_luhn(text[span.start : span.end])
    ]
