"""Parse CSS style sheets and selectors, evaluating media queries for a desktop screen."""

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from cabrank.llm.html.tree import Element

SCREEN_WIDTH_PIXELS = 1280
PIXELS_PER_EM = 16

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SELECTOR = re.compile(r"(?:[^,(\[]++|\([^)]*+\)?|\[[^\]]*+\]?)++")
_SELECTOR_PART = re.compile(
    r"""(?P<combinator> \s*+[>+~]\s*+ | \s++ )
      | (?P<sign>[.\#]?) (?P<name>(?: [\w-] | \\. )++)
      | \[ \s*+ (?P<attribute>[\w-]++) \s*+ (?: (?P<test>[~^$*]?=) \s*+ (?P<value>[^\]]*+) )? \]
      | (?P<pseudo>::?[\w-]++) (?: \( [^)]*+ \)++ )?
      | \*""",
    re.VERBOSE,
)
_MEDIA_WIDTH = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]+(?:\.[0-9]+)?)(px|r?em)\s*\)"
)
_ATTRIBUTE_OPERATORS = {
    None: lambda actual, expected: True,
    "=": operator.eq,
    "~=": lambda actual, expected: expected in actual.split(),
    "^=": str.startswith,
    "$=": str.endswith,
    "*=": operator.contains,
}
# Pseudo-classes that require user interaction, and pseudo-elements that contain none of the element's text.
_NEVER_MATCHING_PSEUDOS = frozenset(
    ":active :after :before :focus :focus-visible :focus-within :hover :target".split()
)
_TAG_SPECIFICITY = 1
_CLASS_SPECIFICITY = 1 << 10
_ID_SPECIFICITY = 1 << 20


@dataclass(slots=True, eq=False)
class Compound:
    """A compound selector for one element. `outer` must match its parent if `is_child`, otherwise any ancestor."""

    outer: "Compound | None" = None
    is_child: bool = False
    tag: str = ""
    tests: list[tuple[str, str | None, str]] = field(default_factory=list)
    # Lookup key: a tag, `.class` or `#id` that every matching element has.
    key: str = ""

    def matches(self, element: Element) -> bool:
        attrs = element.attributes
        checks = (
            name in attrs and _ATTRIBUTE_OPERATORS[op](attrs[name], value)
            for name, op, value in self.tests
        )
        return self.tag in ("", element.tag) and all(checks)


@dataclass(slots=True)
class Selector:
    """A parsed selector. Unless `is_exact`, sibling or pseudo-class conditions were dropped and it may overmatch."""

    compounds: list[Compound]
    specificity: int = 0
    is_exact: bool = True


def parse_selector_list(text: str) -> Iterator[Selector]:
    """Parse a comma-separated selector list, skipping selectors that are malformed or can never match."""
    return filter(
        None,
        (
            _parse_selector(source.strip())
            for source in _SELECTOR.findall(text)
            if source.strip()
        ),
    )


def iter_screen_rules(sheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield the selector list and body of each rule that may apply on screen, and whether it definitely applies."""
    tokens = re.split("([{}])", _COMMENT.sub("", sheet))
    stack: list[tuple[str, bool | None]] = [("@", True)]
    for text, brace in zip(tokens[::2], tokens[1::2], strict=False):
        if brace == "{":
            (parent, parent_applies), prelude = (
                stack[-1],
                text.rpartition(";")[2].strip(),
            )
            stack.append(
                (
                    prelude,
                    _three_valued_and(
                        [
                            parent_applies,
                            parent.startswith("@"),
                            _evaluate_at_rule(prelude.lower()),
                        ]
                    ),
                )
            )
        elif len(stack) > 1:
            prelude, applies = stack.pop()
            if applies is not False and not prelude.startswith("@"):
                yield prelude, text, bool(applies)


def _parse_selector(source: str) -> Selector | None:
    selector, pos = Selector([Compound()]), 0
    while part := _SELECTOR_PART.match(source, pos):
        compound, pos = selector.compounds[-1], part.end()
        if part["combinator"] and part["combinator"].strip() in ("+", "~"):
            selector.compounds[-1], selector.is_exact = (
                Compound(compound.outer, compound.is_child),
                False,
            )
        elif part["combinator"]:
            selector.compounds.append(Compound(compound, ">" in part["combinator"]))
        elif part["sign"]:
            name, is_id = part["name"].replace("\\", ""), part["sign"] == "#"
            compound.tests.append(("id", "=", name) if is_id else ("class", "~=", name))
            compound.key = part["sign"] + name
            selector.specificity += _ID_SPECIFICITY if is_id else _CLASS_SPECIFICITY
        elif part["name"]:
            compound.key = compound.tag = part["name"].lower()
            selector.specificity += _TAG_SPECIFICITY
        elif part["attribute"]:
            compound.tests.append(
                (
                    part["attribute"].lower(),
                    part["test"],
                    (part["value"] or "").strip().strip("\"'"),
                )
            )
            selector.specificity += _CLASS_SPECIFICITY
        elif part["pseudo"]:
            if (
                part["pseudo"].startswith("::")
                or part["pseudo"].lower() in _NEVER_MATCHING_PSEUDOS
            ):
                return None
            selector.specificity += _CLASS_SPECIFICITY
            selector.is_exact = False
    is_well_formed = pos == len(source) and source[-1] not in ">+~"
    # A selector with only unsupported conditions would match, and could unhide, every element.
    is_supported = selector.is_exact or any(
        compound.tag or compound.tests for compound in selector.compounds
    )
    return selector if is_well_formed and is_supported else None


def _evaluate_at_rule(prelude: str) -> bool | None:
    """Return whether a block's contents apply on screen, or None if unknown."""
    if not prelude.startswith("@media"):
        return (
            True
            if prelude.startswith("@layer") or not prelude.startswith("@")
            else None
        )
    queries = prelude.removeprefix("@media").split(",")
    results = {
        _three_valued_and(
            [_evaluate_media_term(term.strip()) for term in re.split(r"\band\b", query)]
        )
        for query in queries
    }
    return (
        True
        if True in results
        else None if None in results or "not" in prelude.split() else False
    )


def _evaluate_media_term(term: str) -> bool | None:
    if match := _MEDIA_WIDTH.fullmatch(term):
        pixels = float(match[2]) * (1 if match[3] == "px" else PIXELS_PER_EM)
        return (
            SCREEN_WIDTH_PIXELS >= pixels
            if match[1] == "min"
            else SCREEN_WIDTH_PIXELS <= pixels
        )
    return {"all": True, "screen": True, "print": False, "speech": False}.get(
        term.removeprefix("only ")
    )


def _three_valued_and(values: list[bool | None]) -> bool | None:
    return False if False in values else None if None in values else True
