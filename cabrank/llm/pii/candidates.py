"""High-recall generators of candidate PII spans. Candidates may overlap, and most are false positives."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabrank.llm.pii.rules import Span

MODEL_KINDS = (
    "other_email",
    "ipv6",
    "account_number",
    "other_phone",
    "iban",
    "national_id",
    "birth_date",
    "street_address",
    "name",
    "secret",
)
MAX_DIGIT_GROUPS = 6

_NUMBER = re.compile(r"[+(]?[0-9]+(?:(?:\) ?| \(|[ ./-])[0-9]+)*")
_DIGIT_GROUP = re.compile(r"[+(]?([0-9]+)")
_DATE_SHAPES = {(4, 2, 2), (2, 2, 4), (1, 2, 4), (2, 1, 4), (1, 1, 4)}

_CAPITALIZED = r"[A-ZÀ-Ý][a-zß-ÿ'-]{1,24}"
_AT = r"(?: ?[(\[{](?:at|AT)[)\]}] ?| AT )"
_DOT = r"(?: ?[(\[{](?:dot|DOT)[)\]}] ?| (?:dot|DOT) |\.)"
_TITLE = r"(?:\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra|Dear)\.?|[Nn]ame(?: is|:)) "
_STREET = r" (?:Street|Avenue|Road|Lane|Drive|Boulevard|Way|Ave|Blvd)\b"
_ASSIGNMENT = r"""(?i:password|passwd|passwort|pwd|secret|token|api[_ -]?key)["']?(?: ?[:=] ?| is )["']?"""


class CandidateGenerator(NamedTuple):
    """`propose` runs only on texts matching `trigger`, an RE2 prefilter that any text with a candidate must match."""

    trigger: str
    propose: Callable[[str], Iterator[Span]]


def _matches(kind: str, pattern: str) -> Callable[[str], Iterator[Span]]:
    """Return a function that yields a span for the first capture group of each match."""
    regex = re.compile(pattern)
    return lambda text: (Span(kind, *match.span(1)) for match in regex.finditer(text))


def _classify_number(group_lengths: tuple[int, ...]) -> str | None:
    num_digits = sum(group_lengths)
    if group_lengths in _DATE_SHAPES:
        return "birth_date"
    if group_lengths in {(3, 2, 4), (9,)}:
        return "national_id"
    if 13 <= num_digits <= 19:
        return "account_number"
    return "other_phone" if 7 <= num_digits <= 12 else None


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield candidates from each window of up to `MAX_DIGIT_GROUPS` digit groups, as numbers may be adjacent."""
    for number in _NUMBER.finditer(text):
        groups = list(_DIGIT_GROUP.finditer(text, *number.span()))
        group_lengths = tuple(len(group[1]) for group in groups)
        for first in range(len(groups)):
            for last in range(first, min(first + MAX_DIGIT_GROUPS, len(groups))):
                if kind := _classify_number(group_lengths[first : last + 1]):
                    yield Span(kind, groups[first].start(), groups[last].end())


GENERATORS = (
    CandidateGenerator("[0-9]", _find_number_candidates),
    CandidateGenerator(
        "@", _matches("other_email", r"(?<![\w.%+-])([\w.%+-]++@[\w-]++(?:\.[\w-]+)*)")
    ),
    CandidateGenerator(
        _AT,
        _matches(
            "other_email", rf"(?<![\w.+-])([\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]+)*)"
        ),
    ),
    CandidateGenerator(
        ":[0-9A-Fa-f]{0,4}:",
        _matches("ipv6", r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})\b"),
    ),
    CandidateGenerator(
        "[A-Z]{2}[0-9]{2}",
        _matches(
            "iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"
        ),
    ),
    CandidateGenerator(
        _STREET,
        _matches(
            "street_address", rf"\b([0-9]{{1,5}}(?: {_CAPITALIZED}){{1,3}}{_STREET})"
        ),
    ),
    CandidateGenerator(
        _TITLE, _matches("name", rf"{_TITLE}({_CAPITALIZED}(?: {_CAPITALIZED})?)")
    ),
    CandidateGenerator(
        _ASSIGNMENT,
        _matches("secret", rf"""{_ASSIGNMENT}([^\s"',;]{{4,}}[^\s"',;.])"""),
    ),
    CandidateGenerator(
        "[0-9]",
        _matches(
            "secret", r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([\w+/-]{20,}+={0,2})"
        ),
    ),
)


def find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    ).tolist()


def propose(texts: pa.Array) -> dict[int, list[Span]]:
    """Return the distinct candidates for each text that matches a generator's trigger, keyed by row index."""
    spans_by_row: dict[int, set[Span]] = {}
    for generator in GENERATORS:
        for row in find_matching_rows(texts, generator.trigger):
            spans_by_row.setdefault(row, set()).update(
                generator.propose(texts[row].as_py())
            )
    return {row: sorted(spans) for row, spans in spans_by_row.items()}
