"""Parse HTML into an element tree, inferring omitted optional tags."""

import html
import re
from collections.abc import Set
from dataclasses import dataclass, field

from cabrank.llm.html import tags

_MARKUP = re.compile(
    r"""<(?: (?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE | re.ASCII)
    for tag in tags.RAW_TEXT
}
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")

# Scope boundaries: a tag cannot close an element outside the nearest enclosing one of these.
_SCOPES = tags.CELLS | {"caption", "object", "table", "template"}
# Start tag -> (tags it implicitly closes, scope boundaries). The innermost match is closed if it is in scope.
_CLOSED_BY_START = {
    "li": ({"li"}, tags.LISTS | _SCOPES),
    "dd": ({"dd", "dt"}, _SCOPES | {"dl"}),
    "dt": ({"dd", "dt"}, _SCOPES | {"dl"}),
    "option": ({"option"}, _SCOPES | {"select"}),
    "optgroup": ({"optgroup"}, _SCOPES | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPES | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPES | {"ruby"}),
    "a": ({"a"}, _SCOPES | tags.BLOCKS),
    "button": ({"button"}, _SCOPES),
    "table": ({"table"}, _SCOPES),
}
_INLINE_SCOPES = _SCOPES | tags.BLOCKS
_CLOSE_ACROSS_BLOCKS = _INLINE_SCOPES | tags.NON_RENDERED | {"button", "select"}


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


@dataclass
class Page:
    root: Element = field(default_factory=lambda: Element("html"))
    body: Element = field(default_factory=lambda: Element("body"))
    title: str | None = None
    style_sheets: list[str] = field(default_factory=list)


def parse(source: str) -> Page:
    """Parse HTML into a tree in linear time. Accepts any string, including malformed markup."""
    builder, pos = _TreeBuilder(), 0
    while token := _MARKUP.search(source, pos):
        builder.text(_decode_entities(source[pos : token.start()]))
        pos = token.end()
        tag = (token["tag"] or "").lower()
        if tag in ("html", "body") and not token["closing"]:
            builder.describe_page(tag, token["attributes"])
        if not tag or tag in tags.IMPLIED:
            continue
        if token["closing"]:
            builder.end(tag)
        elif builder.start(tag, token["attributes"]) and tag in tags.RAW_TEXT:
            end_tag = _RAW_TEXT_ENDS[tag].search(source, pos)
            content = source[pos : end_tag.start() if end_tag else None]
            builder.raw_text(tag, content)
            pos += len(content)
    builder.text(_decode_entities(source[pos:]))
    return builder.page


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }


class _TreeBuilder:
    """Builds the tree using a stack of open elements. Depths are indexed by tag to avoid scanning a deep stack."""

    def __init__(self):
        self.page = Page()
        self._open = [self.page.body]
        self._depths: dict[str, list[int]] = {}
        # Inline elements whose end tag appeared inside a nested block. Closing is deferred until that block closes.
        self._overdue: set[Element] = set()

    def describe_page(self, tag: str, attributes: str) -> None:
        """Add any attributes not yet set on the implied `html` or `body` element, since selectors may match on them."""
        element = self.page.root if tag == "html" else self.page.body
        for name, value in _parse_attributes(attributes).items():
            element.attributes.setdefault(name, value)

    def start(self, tag: str, attributes: str) -> bool:
        """Handle a start tag and return whether its element remains open."""
        if tag in tags.TABLE_PARTS:
            if self._innermost({"table"}) <= self._innermost({"template"}):
                return False
            self._make_room_in_table(tag)
        if tag in _CLOSED_BY_START:
            self._close(*_CLOSED_BY_START[tag])
        if tag in tags.BLOCKS:
            self._close({"p"}, _SCOPES)
        if tag in tags.HEADINGS and self._open[-1].tag in tags.HEADINGS:
            self._close_from(len(self._open) - 1)

        self._push(Element(tag, _parse_attributes(attributes)))
        is_self_closing = tag in tags.VOID or (
            attributes.endswith("/") and self._innermost(tags.FOREIGN)
        )
        if is_self_closing:
            self._close_from(len(self._open) - 1)
        return not is_self_closing

    def end(self, tag: str) -> None:
        if tag in tags.HEADINGS:
            self._close(tags.HEADINGS, _SCOPES)
        elif tag in tags.TABLE_PARTS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag == "br":
            self.start(tag, "")
        elif tag in _CLOSE_ACROSS_BLOCKS:
            if not self._close({tag}, _SCOPES) and tag == "p":
                self._attach(Element("p"))
        elif not self._close({tag}, _INLINE_SCOPES) and self._innermost(
            {tag}
        ) > self._innermost(_SCOPES):
            self._overdue.add(self._open[self._innermost({tag})])

    def text(self, text: str) -> None:
        if text and not (self._open[-1].tag in tags.TABLE_STRUCTURE and text.isspace()):
            self._attach(text)

    def raw_text(self, tag: str, content: str) -> None:
        if tag == "style" and not self._innermost({"template"}):
            media = self._open[-1].attributes.get("media")
            self.page.style_sheets.append(
                f"@media {media} {{{content}}}" if media else content
            )
        if (
            tag == "title"
            and self.page.title is None
            and not self._innermost(tags.FOREIGN)
        ):
            self.page.title = " ".join(_decode_entities(content).split())
        self.text(_decode_entities(content) if tag == "textarea" else content)

    def _make_room_in_table(self, tag: str) -> None:
        """Close open elements inside this table part's parent, then open any missing `tbody` or `tr`."""
        parents = (
            tags.TABLE_STRUCTURE
            if tag in tags.CELLS
            else tags.TABLE_STRUCTURE - {"tr"} if tag == "tr" else {"table"}
        )
        self._close_from(self._innermost(parents) + 1)
        if "tbody" in parents and self._open[-1].tag == "table":
            self._push(Element("tbody"))
        if "tr" in parents and self._open[-1].tag != "tr":
            self._push(Element("tr"))

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element. Table content outside cells moves before the table (foster parenting)."""
        if self._open[-1].tag in tags.TABLE_STRUCTURE and (
            isinstance(node, str) or node.tag not in tags.TABLE_PARTS
        ):
            self._open[self._innermost({"table"}) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _push(self, element: Element) -> None:
        self._attach(element)
        self._depths.setdefault(element.tag, []).append(len(self._open))
        self._open.append(element)

    def _innermost(self, tag_names: Set[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tag_names],
            default=0,
        )

    def _close(self, tag_names: Set[str], scope_tags: Set[str]) -> bool:
        depth = self._innermost(tag_names)
        if not depth or (
            depth < len(self._open) - 1 and depth < self._innermost(scope_tags)
        ):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] in self._overdue:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
