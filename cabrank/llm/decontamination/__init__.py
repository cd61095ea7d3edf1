"""Detect benchmark contamination in a corpus using SimHash windows, a Hamming index and weighted shingles."""

from cabrank.llm.decontamination.index import Matching
from cabrank.llm.decontamination.leaks import drop_contaminated, find_leaks

__all__ = ["Matching", "drop_contaminated", "find_leaks"]
