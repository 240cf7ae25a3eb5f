"""Queries that move events between messages, CSV files and databases."""
