"""PII detection for email addresses, IP addresses, card numbers and phone numbers in a text."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of a text, in code points."""

    kind: str
    start: int
    end: int

    def entity(self, text: str) -> str:
        """Return the span's entity key, normalized for separators and case."""
        value = text[self.start : self.end]
        return f"{self.kind}:{_extract_digits(value) if self.kind in ('card', 'phone') else value.lower()}"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# Maps each kind to (trigger characters, pattern, validator). A text must contain at least one
# trigger character, and a match counts only if group 1 matched. Where that group is optional, a
# long non-matching run is consumed in one step instead of being retried from every character.
_DETECTORS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        bool,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ip_address),
    "card": ("0123456789", re.compile(r"([0-9])(?:[ -]?[0-9])+"), _is_card_number),
    "phone": ("+", re.compile(r"(\+)[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def find_entities(text: str) -> list[Span]:
    """Return the entity spans, sorted by start offset and then in ``KINDS`` order.

    For each kind, the leftmost non-overlapping matches are found and invalid ones are dropped.
    Spans of different kinds may overlap.
    """
    spans = [
        Span(kind, *match.span())
        for kind, (trigger_chars, pattern, is_valid) in _DETECTORS.items()
        if any(char in text for char in trigger_chars)
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
