"""Extract format and context features for candidate PII spans."""

import math
import re
import string
from collections import Counter

from cabrank.llm.pii.candidates import MODEL_KINDS
from cabrank.llm.pii.rules import Span, passes_luhn

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4

# Context keywords that indicate the kind of value that follows, in English, German, French and Spanish.
CUES = {
    "contact": "call phone tel mobile cell fax contact reach mail email write telefon handy téléphone teléfono",
    "payment": "card visa mastercard amex account iban pay transfer karte konto carte compte tarjeta cuenta",
    "identity": "ssn social security passport taxpayer national ausweis passeport pasaporte",
    "birth": "born birth birthday dob geboren geburtsdatum née naissance nacido nacimiento",
    "home": "lives live address ship deliver home wohnt adresse domicilio",
    "network": "ip ipv6 host client login connected",
    "credential": "password passwd passwort pwd secret token key bearer authorization contraseña",
    "reference": "order invoice isbn sku part serial tracking ticket ref doi patent bestellung commande pedido",
    "software": "version build release commit sha checksum hash md uuid file timestamp mac",
    "quantity": "total sum population price cost about approximately score summe",
    "event": "published updated released posted since until founded",
    "greeting": "dear",
}
# Units that mark the preceding number as a measurement.
UNITS = "usd eur dollars euros km miles kg bytes ms seconds people views units points"

_CUE_GROUP = {
    word: group_index
    for group_index, words in enumerate(CUES.values())
    for word in words.split()
}
_UNITS = frozenset(UNITS.split())
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile("[0-9]+")
_NUMBER_BEFORE = re.compile(r"(?:\+|[0-9]\)?[ ./-]?)\Z")
_NUMBER_AFTER = re.compile(r"\)?[ ./-]?\(?[0-9]")
_SYMBOLS = " .-/:(@_+"


def passes_mod97(value: str) -> bool:
    """Return whether the value passes the IBAN mod-97 checksum."""
    normalized = value.replace(" ", "")
    if not (normalized.isascii() and normalized.isalnum() and len(normalized) <= 34):
        return False
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
        == 1
    )


def _extract_format_features(value: str) -> list[float]:
    groups = _DIGITS.findall(value)
    group_lengths = [len(group) for group in groups] or [0]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        len(groups),
        sum(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        sum(group_lengths) / len(value),
        sum(map(str.isupper, value)) / len(value),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        value.startswith("0"),
        value.isascii(),
        not value.strip(string.hexdigits),
        value.count("(") == value.count(")"),
        "dot" in value.lower(),
        passes_luhn("".join(groups)),
        passes_mod97(value),
        *map(value.count, _SYMBOLS),
    ]


def _extract_context_features(left_context: str, right_context: str) -> list[float]:
    cue_distances = [CONTEXT_WORDS] * len(CUES)
    words = _LETTERS.findall(left_context.lower())[-CONTEXT_WORDS:]
    for position, word in enumerate(words, 1):
        if word in _CUE_GROUP:
            cue_distances[_CUE_GROUP[word]] = len(words) - position
    next_word = _LETTERS.match(right_context.lstrip())
    return [
        *cue_distances,
        bool(next_word) and next_word[0].lower() in _UNITS,
        left_context[-1:].isalnum() or right_context[:1].isalnum(),
        bool(_NUMBER_BEFORE.search(left_context[-3:])),
        bool(_NUMBER_AFTER.match(right_context)),
        left_context.endswith(("$", "€", "£", "#", "/")),
        left_context.endswith(('"', "'")),
        left_context.rstrip("\"' ").endswith((":", "=")),
    ]


def features(text: str, span: Span) -> list[float]:
    left_context = text[max(0, span.start - CONTEXT_CHARACTERS) : span.start]
    right_context = text[span.end : span.end + CONTEXT_CHARACTERS]
    kind_one_hot = [span.kind == kind for kind in MODEL_KINDS]
    return [
        *kind_one_hot,
        *_extract_format_features(text[span.start : span.end]),
        *_extract_context_features(left_context, right_context),
    ]
