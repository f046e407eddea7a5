"""Helpers for joining narrow filter results to wide document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64

from tillbook.plans.lineage import materialize_counted

# Tens of megabytes for rows with a few fixed-width columns.
MAX_BROADCAST_ROWS = 500_000


def document_key(docs: DataFrame, *extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, since ids may be null or duplicated."""
    content_hash = xxhash64(docs["text"], *(docs[name] for name in extra_cols))
    return struct(docs["doc_id"].alias("doc_id"), content_hash.alias("content"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if within ``MAX_BROADCAST_ROWS``.

    Broadcasting avoids shuffling document text. Larger inputs fall back to a regular shuffle join.
    """
    materialized, n_rows = materialize_counted(df)
    return broadcast(materialized) if n_rows <= MAX_BROADCAST_ROWS else materialized


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`document_key` matches a ``key`` in ``rejected``."""
    keys = broadcast_if_small(rejected.select("key").distinct())
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")
