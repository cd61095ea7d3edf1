"""Extract the visible text from HTML pages, preserving layout."""

from cabrank.llm.html.extraction import visible_text, with_visible_text

__all__ = ["visible_text", "with_visible_text"]
