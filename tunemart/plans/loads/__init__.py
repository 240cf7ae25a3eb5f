"""Queries that load the star schema and return the loaded data."""
