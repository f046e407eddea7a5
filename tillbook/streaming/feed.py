"""Streaming data cleaning for the product feed."""

from pyspark.sql import DataFrame

from tillbook.functions.text import digest
from tillbook.operators.cleaning import drop_missing, with_constant, with_total_amount
from tillbook.streaming.repeats import deduplicate_stream
from tillbook.streaming.sinks import FolderStream


def build_cleaning_stream(feed_df: DataFrame, location: str) -> FolderStream:
    """Append complete, deduplicated records to ``cleaned``, adding quantity and total columns.

    The deduplication key is a SHA-256 digest, as a description can have thousands of characters.
    """
    payload_df = feed_df.drop("record_no")
    complete_df = drop_missing(payload_df).withColumn(
        "digest", digest(*payload_df.columns)
    )
    deduped_df = deduplicate_stream(complete_df, "digest")
    cleaned_df = with_total_amount(with_constant(deduped_df.drop("digest")))
    return FolderStream(cleaned_df, location, "cleaned")
