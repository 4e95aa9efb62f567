"""Data quality checks for every layer."""
