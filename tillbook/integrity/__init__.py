"""Validation of rows against the declared constraints."""
