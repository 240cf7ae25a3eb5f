"""Readers and writers for event logs, message topics, CSV archives and table stores."""
