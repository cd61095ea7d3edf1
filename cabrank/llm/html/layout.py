"""Render a parsed HTML tree as lines of plain text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from cabrank.llm.html import tags
from cabrank.llm.html.grid import Cell, render_grid
from cabrank.llm.html.styles import AncestorMatches, Styles
from cabrank.llm.html.tree import Element, Page

# Cap indentation so deep nesting can't make the output size quadratic in the page size.
MAX_INDENT = 40

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")
_INDENTS = {"blockquote": "> ", "dd": "  "}
_SECTION_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}

# Rendering is trampolined: each element's generator yields its children's, so deep trees need no recursion.
Step = Iterator["Step"]


class _TextFlow:
    """Line buffer for a page or table cell. Line breaks and spaces are deferred until more text is written."""

    def __init__(self):
        self.indent = ""
        self.marker = ""
        self._lines: list[list[str]] = []
        self._breaks = 1
        self._space = False

    def new_block(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def new_line(self) -> None:
        self._breaks += 1

    def write(self, text: str) -> None:
        """Append inline text, collapsing each run of whitespace to a single space."""
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write_verbatim(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += bool(index)
            if not line:
                continue
            if self._breaks:
                self._lines += [[]] * (self._breaks - 1 if self._lines else 0)
                self._lines.append([self.marker + self.indent[len(self.marker) :]])
            elif self._space:
                self._lines[-1].append(" ")
            self._lines[-1].append(line)
            self.marker, self._breaks, self._space = "", 0, False

    def lines(self) -> tuple[str, ...]:
        return tuple(
            "".join(parts).replace("\xa0", " ").rstrip() for parts in self._lines
        )


@dataclass
class _ListCounter:
    """Tracks the next item number of an ordered list. `number` is None for an unordered list."""

    number: int | None = None
    step: int = 1

    def next_marker(self, item: Element) -> str:
        if self.number is None:
            return "- "
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{number}. "


class _Context(NamedTuple):
    styles: Styles
    ancestry: AncestorMatches
    flow: _TextFlow
    visibility: str = "visible"
    white_space: str = "normal"
    numbering: _ListCounter | None = None

    def enter(self, element: Element) -> tuple[str, "_Context"]:
        """Return the element's `display` value and the rendering context for its children."""
        style, ancestry = self.styles.of(element, self.ancestry)
        display = style.pop("display")
        changes = {
            name.replace("-", "_"): value
            for name, value in style.items()
            if value != "inherit"
        }
        return display, (
            self._replace(ancestry=ancestry, **changes)
            if changes or ancestry != self.ancestry
            else self
        )


def render(page: Page) -> str:
    """Render a page as text. A hidden `html` or `body` is still rendered, assuming a script would reveal it on load."""
    flow = _TextFlow()
    styles = Styles(page.style_sheets)
    ancestry = AncestorMatches()
    for element in (page.root, page.body):
        _, ancestry = styles.of(element, ancestry)
    stack = [_render_children(page.body, _Context(styles, ancestry, flow))]
    while stack:
        if step := next(stack[-1], None):
            stack.append(step)
        else:
            stack.pop()
    return "\n".join(flow.lines()).strip("\n")


def _render_children(element: Element, context: _Context) -> Step:
    is_collapsed = element.tag == "details" and "open" not in element.attributes
    for index, child in enumerate(
        _find_children(element, "summary")[:1] if is_collapsed else element.children
    ):
        if isinstance(child, Element):
            yield _render_element(child, context)
        elif context.visibility in ("hidden", "collapse"):
            context.flow.write(" ")
        elif context.white_space.startswith("pre"):
            text = child.replace("\r\n", "\n").replace("\r", "\n")
            is_block_start = index == 0 and element.tag in tags.PREFORMATTED
            context.flow.write_verbatim(
                text.removeprefix("\n") if is_block_start else text
            )
        else:
            context.flow.write(child)


def _render_element(element: Element, context: _Context) -> Step:
    display, context = context.enter(element)
    tag, flow = element.tag, context.flow
    if display == "none":
        return
    if tag == "br":
        flow.new_line()
    has_margin = tag in tags.PARAGRAPHS and not (
        tag in tags.LISTS and context.numbering
    )
    num_breaks = (
        0
        if display.startswith(("inline", "contents")) and tag != "li"
        else 1 + has_margin
    )
    flow.new_block(num_breaks)

    parent_indent = flow.indent
    if tag == "li":
        marker = (context.numbering or _ListCounter()).next_marker(element)
        flow.marker = (flow.marker + flow.indent[len(flow.marker) :])[
            :MAX_INDENT
        ] + marker
        flow.indent = flow.indent[:MAX_INDENT] + " " * len(marker)
    elif tag in _INDENTS:
        flow.indent = flow.indent[:MAX_INDENT] + _INDENTS[tag]
    elif tag in tags.LISTS:
        context = context._replace(numbering=_create_list_counter(element))

    yield (
        _table(element, context)
        if tag == "table"
        else _render_children(element, context)
    )

    flow.indent = parent_indent
    if tag == "li":
        flow.marker = ""
    flow.new_block(num_breaks)


def _table(table: Element, context: _Context) -> Step:
    grid: list[list[Cell]] = []
    for section, section_context in sorted(
        _iter_visible_children(table, context),
        key=lambda entry: _SECTION_ORDER.get(entry[0].tag, 0),
    ):
        if section.tag not in tags.TABLE_SECTIONS:
            yield _render_element(section, context)
            continue
        for row, row_context in _iter_visible_children(section, section_context):
            grid.append([])
            for cell, cell_context in _iter_visible_children(row, row_context):
                flow = _TextFlow()
                yield _render_children(
                    cell, cell_context._replace(flow=flow, numbering=None)
                )
                grid[-1].append(
                    Cell(
                        flow.lines(),
                        _get_int_attribute(cell, "colspan", 1),
                        _get_int_attribute(cell, "rowspan", 1),
                    )
                )
    context.flow.write_verbatim("\n".join(render_grid(grid)))


def _iter_visible_children(
    parent: Element, context: _Context
) -> Iterator[tuple[Element, _Context]]:
    for child in parent.children:
        if isinstance(child, Element):
            display, child_context = context.enter(child)
            if display != "none":
                yield child, child_context


def _create_list_counter(list_element: Element) -> _ListCounter:
    if list_element.tag != "ol":
        return _ListCounter()
    if "reversed" in list_element.attributes:
        return _ListCounter(
            _get_int_attribute(
                list_element, "start", len(_find_children(list_element, "li"))
            ),
            -1,
        )
    return _ListCounter(_get_int_attribute(list_element, "start", 1))


def _find_children(parent: Element, tag: str) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag == tag
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
