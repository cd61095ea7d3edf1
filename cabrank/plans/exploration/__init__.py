"""Exploratory queries on raw trips: lookups, daily metrics, rankings and estimates."""
