"""Build, load, read and audit the star schema."""
