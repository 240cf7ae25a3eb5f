"""Reports over plays and events. Each takes DataFrames and returns a DataFrame."""
