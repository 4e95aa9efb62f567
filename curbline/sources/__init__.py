"""Data sources and sinks: the portal, JSON and CSV files, bronze folders and databases."""
