"""Synthetic annotated sentences for the starter model. All values are randomly generated, not real PII.

Positive and negative examples share the same formats, so the model must also learn from context.
"""

import random
import re
import string
from typing import NamedTuple

from cabrank.llm.pii.features import CUES, UNITS, passes_mod97
from cabrank.llm.pii.rules import Span, passes_luhn

Example = tuple[str, list[Span]]

# Format placeholders: each of these symbols expands to one random character, <w> to a word and <W> to a name.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
    "~": "äöüéèñç",
}
_SYLLABLES = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeiou"]


class Template(NamedTuple):
    """Value formats for one `kind` (None for non-PII) and their prefixes: a cue group, literal text or empty."""

    kind: str | None
    formats: tuple[str, ...]
    leads: tuple[str, ...]


_PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
    "0# ## ## ## ##",
    "0###/#######",
)
_PLAIN_NUMBERS = (
    "#######",
    "########",
    "##########",
    "###########",
    "###-####",
    "### ### ###",
    "#### ######",
)
_CARDS = ("#" * 16, "#### #### #### ####", "####-####-####-####", "#### ###### #####")
_LONG_NUMBERS = ("#" * 13, "#" * 14, "#" * 15, "#" * 17, "#" * 18, "#" * 19)
_DATES = ("19##-0#-1#", "2#.0#.19##", "0#/1#/19##", "#/#/200#", "#.1#.19##")
_HEX = ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%")
_ACCOUNTS = (
    "DE" + "#" * 20,
    "FR## #### #### #### #### #### ###",
    "GB## ^^^^ #### #### #### ##",
    "ES" + "#" * 22,
)
_ASSIGNMENTS = (
    "password: ",
    "pwd=",
    'token = "',
    "api_key='",
    'secret: "',
    "the password is ",
)

TEMPLATES = (
    Template("other_phone", _PHONES, ("contact", "")),
    Template(
        "other_phone",
        ("+# (###) ###-####", "+## ## #### ####", "+## ### #######"),
        ("contact", ""),
    ),
    Template("other_phone", _PLAIN_NUMBERS, ("contact",)),
    Template(None, _PHONES + _CARDS + ("###-##-####",), ("reference",)),
    Template(
        None,
        _PLAIN_NUMBERS + _LONG_NUMBERS + ("#" * 9,),
        ("reference", "software", "quantity", "$", "", ""),
    ),
    Template(
        None,
        ("19##-20##", "#.######", "##.#######", "#.##.####.##", "978-#-###-#####-#"),
        ("software", ""),
    ),
    Template(
        None,
        (
            "## # ### ## ####",
            "19## 19## 20##",
            "### ## # ##### # ## ##",
            "9##.###.###.###",
        ),
        ("",),
    ),
    Template("account_number", _CARDS, ("payment", "", "")),
    Template("account_number", _LONG_NUMBERS, ("payment",)),
    Template("national_id", ("###-##-####",), ("identity", "")),
    Template("national_id", ("#" * 9, "### ## ####"), ("identity",)),
    Template("birth_date", _DATES, ("birth",)),
    Template(None, _DATES, ("event", "", "")),
    Template("iban", _ACCOUNTS, ("payment", "")),
    Template(None, _ACCOUNTS + ("^^##^^^^####", "^^## #### ####"), ("reference", "")),
    Template(
        "ipv6",
        ("2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%", "2001:db8::%%%%:%%%", "fe80::%%%%"),
        ("network", ""),
    ),
    Template(
        None, ("1#:##:##", "#:##:##", "1#:##:##:##", "::1", "a::b"), ("event", "")
    ),
    Template(
        "other_email",
        ("<w>~<w>@<w>.example", "<w>~.##@<w>#.example.com", "<w>@<w>~.example"),
        ("contact", ""),
    ),
    Template(
        "other_email",
        ("<w> [at] <w> [dot] test", "<w>.<w>(at)<w>.test", "<w> AT <w> DOT test"),
        ("contact", ""),
    ),
    Template(
        None, ("<w>@<w>", "<w>@#.#.#", "<w>@#x", "<W> AT <W>", "<w> (at) <w>"), ("",)
    ),
    Template(
        "street_address",
        ("### <W> Street", "#### <W> <W> Avenue", "## <W> Road", "# <W> Lane"),
        ("home", ""),
    ),
    Template(
        "name",
        ("<W>", "<W> <W>"),
        ("Mr. ", "Ms ", "Dr. ", "Frau ", "Mme ", "my name is ", "Name: "),
    ),
    Template(None, ("Sir", "Customer", "Reader", "Team", "All", "Friends"), ("Dear ",)),
    Template("name", ("<W> <W>",), ("Dear ",)),
    Template("secret", _HEX + ("*" * 10, "*" * 24, "<W>##!", "<w>_####"), _ASSIGNMENTS),
    Template("secret", _HEX + ("*" * 32,), ("credential",)),
    Template(
        "secret", ("<w>_" + "*" * 36, "*" * 40, "^^^^" + "^#" * 8), ("credential", "")
    ),
    Template(None, _HEX, ("software", "reference", "")),
    Template(None, ("<w>", "<W>", "${<w>}", "xxxxxxxx", "<w>.<w>()"), _ASSIGNMENTS),
    Template(
        None,
        ("<w>-<w>-<w>-<w>-20##", "<w>/<w>/v#/<w>_<w>", "<W><W><W>##<W>", "#" * 24),
        ("software", ""),
    ),
)


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate sentences with two values each, annotated with the spans of any PII values."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    text, spans = "", []
    for template in rng.choices(TEMPLATES, k=2):
        num_filler_words = rng.choice((0, 0, 1, 2, 4, 6))
        text += "".join(
            f"{_word(rng)} " for _ in range(num_filler_words)
        ) + _generate_prefix(rng, template)
        value = _generate_value(rng, template)
        if template.kind:
            spans.append(Span(template.kind, len(text), len(text) + len(value)))
        closing_quote = text[-1:] if text.endswith(("'", '"')) else ""
        unit = (
            f" {rng.choice(UNITS.split())}"
            if value.isdigit() and not template.kind and rng.random() < 0.3
            else ""
        )
        text += value + closing_quote + unit + rng.choice((" ", " ", ". ", ", ", "\n"))
    return text, spans


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def _generate_prefix(rng: random.Random, template: Template) -> str:
    prefix = rng.choice(template.leads)
    if prefix not in CUES:
        return prefix
    return rng.choice(CUES[prefix].split()) + rng.choice(
        (" ", ": ", " is ", " no. ", " me on ")
    )


def _generate_value(rng: random.Random, template: Template) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        return _word(rng).title() if match[0] == "<W>" else _word(rng)

    value = re.sub(r"[#%^*~]|<[wW]>", expand_placeholder, rng.choice(template.formats))
    if template.kind == "iban":
        return next(
            filter(
                passes_mod97,
                (
                    f"{value[:2]}{check_digits:02}{value[4:]}"
                    for check_digits in range(2, 99)
                ),
            )
        )
    # A mistyped card number is still PII, so only half of them get a valid check digit.
    if template.kind == "account_number" and rng.random() < 0.5:
        digits = re.sub(r"\D", "", value[:-1])
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return (
        value.upper()
        if value.isalnum() and template.kind != "name" and rng.random() < 0.15
        else value
    )
