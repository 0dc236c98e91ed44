"""Regex detection and validation of PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re

PATTERN_KINDS = ("email", "ip", "card", "phone")

# Each regex scans in linear time. _EMAIL consumes a run of address characters even if no domain
# follows, and _IP only starts matching at the first digit of a run.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)``, in code points, for leftmost matches that pass validation."""
    matches_by_kind = (
        [match for match in _EMAIL.finditer(text) if match[1]] if "@" in text else [],
        [
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ],
        [
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ],
        [
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ],
    )
    return [
        (kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind)
        for match in matches
    ]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(part: str) -> bool:
    return int(part.lstrip("0")[:4] or 0) <= 255


def _is_card(digits: list[int]) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
