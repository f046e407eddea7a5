"""Data sources and sinks: input tables, CSV files and stored tables."""
