"""Revenue reports and user-defined enrichment of the raw trips."""
