"""Queries for the listening dashboard."""
