"""Warehouse models: staging views, zone dimension, trip facts, revenue mart and their data tests."""
