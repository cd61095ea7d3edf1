"""Operators that turn a raw text corpus into training data for language models.

Nothing else in cabrank depends on this package. `queries` applies each operator to the tables in a data directory.
"""
