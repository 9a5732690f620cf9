"""Data sources: readers for Parquet tables and raw JSON, and parsing of raw records."""
