"""Spark execution helpers for skew handling, lineage, file layout and concurrency."""
