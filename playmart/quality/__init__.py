"""Data quality checks for the raw log, staging tables, catalog matching and star schema."""
