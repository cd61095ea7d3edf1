"""Detect near-duplicate vectors using a forest of random-projection spill trees."""

from cabrank.llm.embeddings.dedup import group_similar_vectors
from cabrank.llm.embeddings.forest import Forest

__all__ = ["Forest", "group_similar_vectors"]
