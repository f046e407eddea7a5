"""Fuzzy-match listings with a missing or unknown product ID to catalog products."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import word_set
from tillbook.operators.cleaning import drop_missing
from tillbook.operators.similarity import find_best_matches
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup


def match_by_name(
    feed: DataFrame, products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Match each record with a name but no known product ID to the most similarly named product.

    Names are compared by the Jaccard similarity of their word sets. Below ``threshold``,
    ``matched_product_id`` and ``similarity`` are null. Each distinct name is matched only once.
    """
    words = word_set("product_name").alias("words")
    named_records = drop_missing(feed, ["product_name"])
    unmatched = lookup(
        named_records, products.select("product_id"), "product_id", "left_anti"
    )
    records = materialize(unmatched.select("record_no", words))
    catalog = materialize(products.groupBy(words).agg(F.min("product_id").alias("id")))
    matches = find_best_matches(records.select("words").distinct(), catalog, threshold)
    return lookup(records, matches, "words", "left").selectExpr(
        "record_no", "id AS matched_product_id", "similarity"
    )
