"""Audits of the raw sources: duplicates, orphan keys, freshness, failing rows and reconciliation."""
