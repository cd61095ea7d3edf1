"""Shared utilities for corpus operators: batching, tokenization, hashing, sampling, tiling and connected components."""
