"""Readers and writers for files, the data lake, catalog tables and SQL databases."""
