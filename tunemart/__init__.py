"""A dimensional warehouse and analytics for music-streaming events, built on PySpark."""

__version__ = "0.1.0"
