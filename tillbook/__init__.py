"""Tillbook: PySpark jobs and DataFrame transformations for e-commerce data."""

__version__ = "0.1.0"
