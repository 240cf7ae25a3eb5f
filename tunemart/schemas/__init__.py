"""Schema definitions for the event topics and the star schema."""
