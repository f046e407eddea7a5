"""Detect exact and near-duplicate listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from tillbook.functions.cells import parse_price
from tillbook.functions.text import digest, lower_trim
from tillbook.operators.cleaning import replace_missing_with_null
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import skew_aware_lookup


def find_duplicate_records(feed: DataFrame) -> DataFrame:
    """Return each duplicate of an earlier record, with its ``original_no`` and ``is_exact`` flag.

    Records are duplicates if their values differ only in case, whitespace, missing-value tokens
    or price formatting. Only hashes are shuffled, not the full text.
    """
    records = replace_missing_with_null(feed)
    columns = records.drop("record_no").columns
    normalized = {
        name: lower_trim(expr(rf"regexp_replace({name}, r'[ \t\r\n]+', ' ')"))
        for name in columns
    }
    price = parse_price("final_price").cast("string")
    normalized["final_price"] = coalesce(price, normalized["final_price"])
    digests = materialize(
        records.select(
            "record_no",
            digest(*normalized.values()).alias("meaning"),
            digest(*columns).alias("spelling"),
        )
    )
    originals = materialize(
        digests.groupBy("meaning")
        .agg(
            expr("min(struct(record_no, spelling)) AS original"), count("*").alias("n")
        )
        .filter("n > 1")
    )
    return (
        skew_aware_lookup(digests, originals, "meaning", "n")
        .filter("record_no > original.record_no")
        .selectExpr(
            "record_no",
            "original.record_no AS original_no",
            "spelling = original.spelling AS is_exact",
        )
    )
