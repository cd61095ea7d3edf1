"""Ingest downloaded CSV files into a database, the data lake and the warehouse."""
