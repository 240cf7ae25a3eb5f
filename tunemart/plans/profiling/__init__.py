"""Queries that profile the raw event logs and run data quality checks."""
