"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-graph candidate generation."""

from cabrank.llm.minhash.dedup import drop_near_duplicates, group_near_duplicates
from cabrank.llm.minhash.sketches import Likeness

__all__ = ["Likeness", "drop_near_duplicates", "group_near_duplicates"]
