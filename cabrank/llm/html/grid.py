"""Render table cells as aligned plain-text columns."""

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, zip_longest
from typing import NamedTuple

SEPARATOR = " | "
# Longer lines overflow their column. Without this cap, pages that use tables for layout would be mostly padding.
MAX_COLUMN_WIDTH = 48
MAX_COLSPAN = 100


class Cell(NamedTuple):
    lines: tuple[str, ...]
    columns: int = 1
    rows: int = 1


def display_width(text: str) -> int:
    """Return the width in terminal columns, counting combining marks as 0 and wide East Asian characters as 2."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def render_grid(rows: Sequence[Sequence[Cell]]) -> Iterator[str]:
    placed_rows = list(_place_cells(rows))
    widths = Counter()
    distinct_cells = dict.fromkeys(entry for row in placed_rows for entry in row)
    for column, cell in sorted(distinct_cells, key=lambda entry: entry[1].columns):
        min_width = max(
            (display_width(line[:MAX_COLUMN_WIDTH]) for line in cell.lines), default=0
        ) + len(SEPARATOR)
        spanned_columns = range(column, column + cell.columns)
        widths[spanned_columns[-1]] += max(
            0, min_width - sum(widths[index] for index in spanned_columns)
        )
    offsets = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0) + 1)),
    ]

    for row in placed_rows:
        cell_widths = [
            offsets[column + cell.columns] - offsets[column] - len(SEPARATOR)
            for column, cell in row
        ]
        for texts in zip_longest(*(cell.lines for _, cell in row), fillvalue=""):
            num_cells = max(
                (index for index, text in enumerate(texts, 1) if text), default=0
            )
            padded = (
                text + " " * (width - display_width(text))
                for text, width in zip(texts, cell_widths[:num_cells])
            )
            yield SEPARATOR.join(padded).rstrip()


def _place_cells(rows: Sequence[Sequence[Cell]]) -> Iterator[list[tuple[int, Cell]]]:
    """Yield each row as (start column, cell) pairs, with empty placeholders for rowspans from earlier rows."""
    rowspans_by_column: dict[int, tuple[int, Cell]] = {}
    for row_index, row in enumerate(rows):
        column, entries = 0, []
        for cell in row:
            while (rowspan := rowspans_by_column.get(column)) and rowspan[
                0
            ] >= row_index:
                entries.append((column, rowspan[1]))
                column += rowspan[1].columns
            colspan = min(max(cell.columns, 1), MAX_COLSPAN)
            entries.append((column, cell._replace(columns=colspan)))
            rowspans_by_column[column] = row_index + cell.rows - 1, Cell((), colspan)
            column += colspan
        yield entries
