"""A music-streaming warehouse on Spark: raw JSON to a star schema, reports and models."""

__version__ = "0.1.0"
