"""Models of listener behaviour, trained on Spark."""
