"""Batch jobs, with one package per subject area.

In each package, `queries.py` runs the jobs end to end on a directory of source tables, and
`equivalent_sql.py` defines the equivalent DuckDB SQL that the tests compare against.
"""
