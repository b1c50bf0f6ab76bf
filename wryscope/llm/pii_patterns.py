"""Regex detection and validation of high-confidence PII: email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

DIGIT = re.compile(r"[0-9]")
# Only matches with the optional domain group are emails. Consuming the rest too avoids rescans and keeps the search linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, end exclusive."""

    kind: str
    start: int
    end: int


def find_validated_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, sorted by start and then kind. Kinds may overlap."""
    return sorted(_iter_valid_matches(text), key=lambda span: span.start)


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text`` as one string."""
    return "".join(DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def _iter_valid_matches(text: str) -> Iterator[Span]:
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if not DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())
