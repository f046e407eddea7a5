"""Validated, atomic changes to the shop database."""
