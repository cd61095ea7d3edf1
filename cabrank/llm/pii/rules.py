"""Rules for PII identifiable by format alone. These spans are always redacted, regardless of model predictions."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

# Each pattern runs in linear time on any input.
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile("[^0-9]")


class Span(NamedTuple):
    """A text span with zero-based code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return _NON_DIGIT.sub("", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


_VALIDATED_PATTERNS = (
    ("ip", _DOTTED_QUAD, _is_ip),
    ("card", _DIGIT_RUN, _is_card),
    ("phone", _INTERNATIONAL_NUMBER, _is_phone),
)


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by scanning backwards from each @, since a forward search is quadratic on long words."""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def find_rule_spans(text: str) -> list[Span]:
    """Return each kind's non-overlapping leftmost-longest matches. Invalid matches are discarded entirely."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in _VALIDATED_PATTERNS:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
