"""Data sources: declared schemas, input tables and CSV files."""
