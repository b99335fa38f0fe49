"""High-confidence PII detection using regex patterns with checksum or range validation."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points (end exclusive) and the kind of PII it contains."""

    start: int
    end: int
    kind: str


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in text.split("."))
    )


def _is_card(text: str) -> bool:
    return 14 <= len(_extract_digits(text)) <= 19 and passes_luhn(_extract_digits(text))


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# Maps each kind to (required character, regex, validator). Group 1 captures the candidate. When no match can start
# within a run of characters, the second alternative consumes the whole run, which keeps the search linear.
_RULES: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (
        ".",
        re.compile(r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+"),
        _is_ip_address,
    ),
    "card": ("", re.compile(r"([0-9](?:[\x20-]?[0-9])+)"), _is_card),
    "phone": ("+", re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"), _is_phone),
}
PATTERN_KINDS = tuple(_RULES)
# Every pattern span contains at least one of these bytes.
PATTERN_TRIGGERS = b"0123456789@"


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches. Matches that fail validation are dropped, not shortened."""
    for kind, (required_char, pattern, is_valid) in _RULES.items():
        if required_char in text:
            yield from (
                Span(*match.span(), kind)
                for match in pattern.finditer(text)
                if match[1] and is_valid(match[1])
            )
