"""Queries that run graph algorithms and train models."""
