"""Taxi and for-hire trip analytics on Apache Spark, from raw files to reports, models and streams."""

__version__ = "0.1.0"
