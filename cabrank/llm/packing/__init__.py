"""Pack tokenized documents, in order, into training sequences of a fixed capacity."""

from cabrank.llm.packing.cuts import CutCosts
from cabrank.llm.packing.sequences import assemble_sequences, pack

__all__ = ["CutCosts", "assemble_sequences", "pack"]
