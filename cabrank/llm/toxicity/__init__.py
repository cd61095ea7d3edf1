"""Toxicity scoring with a learned lexicon, fuzzy matching and context-dependent term weights."""

from cabrank.llm.toxicity.model import ToxicityModel, with_toxicity
from cabrank.llm.toxicity.training import SEED_TERMS, fit_toxicity

__all__ = ["SEED_TERMS", "ToxicityModel", "fit_toxicity", "with_toxicity"]
