"""Queries that maintain live tables from the event streams."""
