"""Queries on keys, facts and SCD Type 2 history."""
