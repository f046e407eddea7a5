"""General-purpose operators that take and return DataFrames without reading source tables."""
