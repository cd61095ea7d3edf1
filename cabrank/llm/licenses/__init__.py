"""Detect license texts and notices in documents using a word-level generalized suffix automaton."""

from cabrank.llm.licenses.scan import Scanner, with_licenses
from cabrank.llm.licenses.templates import PHRASES, TEMPLATES

__all__ = ["PHRASES", "TEMPLATES", "Scanner", "with_licenses"]
