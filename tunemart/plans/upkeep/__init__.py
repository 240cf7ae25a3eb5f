"""Publishing, erasure and reconciliation."""
