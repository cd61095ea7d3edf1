"""Resolve the CSS cascade for an element from browser defaults, page style sheets and inline styles."""

import re
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from cabrank.llm.html import tags
from cabrank.llm.html.selectors import Compound, iter_screen_rules, parse_selector_list
from cabrank.llm.html.tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([a-z-]+)(\s*!\s*important)?"
)
_HIDDEN_VALUES = ("none", "hidden", "collapse")
_INLINE_SPECIFICITY = 1 << 40


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort in cascade order, with the highest precedence last."""

    is_important: bool
    specificity: int
    order: int
    is_certain: bool
    name: str
    value: str


class AncestorMatches(NamedTuple):
    """The compound selectors matched by an element's parent, and those matched by any ancestor.

    These are propagated down the tree so that matching never has to traverse an element's ancestors.
    """

    parent: frozenset[Compound] = frozenset()
    ancestors: frozenset[Compound] = frozenset()

    def admits(self, compound: Compound) -> bool:
        return not compound.outer or compound.outer in (
            self.parent if compound.is_child else self.ancestors
        )


class Styles:
    """Applies desktop CSS rules that select on the tag, class, ID or attributes of an element and its ancestors.

    Rules with unsupported conditions can only unhide elements, so text is dropped only if it is definitely hidden.
    """

    def __init__(self, sheets: Sequence[str]):
        self._compounds: dict[str, list[Compound]] = {}
        self._declared: dict[Compound, list[_Declaration]] = {}
        self._order = count()
        for selector_list, body, is_certain in (
            rule for sheet in sheets for rule in iter_screen_rules(sheet)
        ):
            for selector in (
                parse_selector_list(selector_list)
                if _DECLARATION.search(body.lower())
                else ()
            ):
                declarations = self._declarations(
                    body, selector.specificity, is_certain and selector.is_exact
                )
                self._declared[selector.compounds[-1]] = declarations
                for compound in selector.compounds:
                    self._compounds.setdefault(compound.key, []).append(compound)

    def of(
        self, element: Element, ancestry: AncestorMatches
    ) -> tuple[dict[str, str], AncestorMatches]:
        """Return the element's resolved style and the ancestor matches for its children.

        The style always includes `display`. It omits `visibility` and `white-space` unless set on this element.
        """
        tag, attributes = element.tag, element.attributes
        if tag in tags.NON_RENDERED:
            return {"display": "none"}, ancestry
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        style = {
            "display": (
                "none"
                if is_hidden
                else "block" if tag in tags.LINE_BREAKING else "inline"
            )
        }
        if tag in tags.PREFORMATTED:
            style["white-space"] = "pre"

        declarations = (
            self._declarations(attributes["style"], _INLINE_SPECIFICITY)
            if "style" in attributes
            else []
        )
        if self._compounds:
            matches = self._matched(element, ancestry)
            declarations += [
                entry
                for compound in matches
                for entry in self._declared.get(compound, ())
            ]
            prefixes = frozenset(
                compound for compound in matches if compound not in self._declared
            )
            inherited = ancestry.ancestors
            ancestry = AncestorMatches(
                prefixes, inherited if prefixes <= inherited else inherited | prefixes
            )
        for *_, is_certain, name, value in sorted(declarations):
            makes_visible = value not in _HIDDEN_VALUES and (
                name == "visibility" or style.get(name) == "none"
            )
            if is_certain or makes_visible:
                style[name] = value
        return style, ancestry

    def _matched(self, element: Element, ancestry: AncestorMatches) -> list[Compound]:
        class_keys = (
            f".{name}" for name in element.attributes.get("class", "").split()
        )
        keys = {"", element.tag, f"#{element.attributes.get('id', '')}", *class_keys}
        candidates = (
            compound for key in keys for compound in self._compounds.get(key, ())
        )
        return [
            compound
            for compound in candidates
            if ancestry.admits(compound) and compound.matches(element)
        ]

    def _declarations(
        self, body: str, specificity: int, is_certain: bool = True
    ) -> list[_Declaration]:
        return [
            _Declaration(
                bool(important), specificity, next(self._order), is_certain, name, value
            )
            for name, value, important in _DECLARATION.findall(body.lower())
        ]
