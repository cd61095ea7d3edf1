"""Extract text from a DataFrame of HTML pages in a single scan with no shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame

from cabrank.llm.common.batches import Columns, with_computed_columns
from cabrank.llm.html.layout import render
from cabrank.llm.html.tree import parse


def visible_text(html: str) -> str:
    return render(parse(html))


def with_visible_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add each page's `title` and full visible `text`, including navigation and footers.

    Block elements get their own lines, and paragraphs are separated by blank lines. List items get markers and
    indentation, and table cells are padded into aligned columns.

    Null or empty HTML yields empty text, and a missing title yields null. Malformed markup is repaired, and there
    is no limit on page length or nesting depth. Rows are processed independently, so duplicates and nulls in other
    columns are preserved. Existing `title` and `text` columns are overwritten. Empty input yields an empty DataFrame.
    """

    def extract_title_and_text(html_batch: pa.Array) -> Columns:
        parsed_pages = [parse(source) for source in html_batch.to_pylist()]
        return [page.title for page in parsed_pages], [
            render(page) for page in parsed_pages
        ]

    return with_computed_columns(
        pages, html, extract_title_and_text, "title string, text string"
    )
