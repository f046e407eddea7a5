"""Standardize sellers' brand spellings to one canonical name per brand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    regexp_replace,
    translate,
    trim,
    when,
    xxhash64,
)

from tillbook.functions.text import fold_case_and_accents
from tillbook.operators.cleaning import drop_missing
from tillbook.operators.relational import last_per_key, union_all
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import anti_join, lookup

# Legal entity suffixes that sellers append to a brand.
LEGAL_SUFFIXES = (
    "co",
    "corp",
    "gmbh",
    "inc",
    "limited",
    "llc",
    "ltd",
    "plc",
    "private",
    "pvt",
)

# Placeholder values for "no brand", after normalizing case and punctuation.
NO_BRAND = ("", "na", "nan", "none", "null")

# A typo changes at most this fraction of the longer name, so Boat is not a typo of Bolt.
MAX_CHANGED_SHARE = 0.2

# A typo is corrected to a non-catalog name only if that name is at least this many times as common.
TYPO_FREQUENCY_RATIO = 5


def build_brand_mapping(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Map each brand spelling in the feed to its ``standard_brand``, ``method`` and ``n_records``.

    Spellings that differ only in case, accents, punctuation or legal suffix share a normalized
    name. Its standard brand is the most frequent catalog spelling, falling back to the most
    frequent feed spelling. The ``method`` is one of:

    * ``catalog``: the name is a catalog brand.
    * ``typo``: it is one edit away from a catalog brand or a far more frequent feed name.
    * ``feed``: it is a brand that appears only in the feed.
    * ``placeholder``: it means "no brand", or it is used for catalog products of many brands, as
      ``generic`` would be. It has no standard brand.
    """
    listings = drop_missing(feed, ["brand"])
    counts = union_all(
        [
            listings.selectExpr("brand", "1 AS n_records", "0 AS n_products"),
            products.selectExpr("brand", "0 AS n_records", "1 AS n_products"),
        ]
    )
    totals = [F.sum(name).alias(name) for name in ("n_records", "n_products")]
    spellings = materialize(
        counts.groupBy("brand")
        .agg(*totals)
        .withColumn("name", _normalize_brand(col("brand")))
    )
    canonical_spelling = expr(
        "max_by(brand, struct(n_products, n_records, brand)) AS usual"
    )
    names = materialize(spellings.groupBy("name").agg(canonical_spelling, *totals))

    resolved = (
        lookup(names, _find_typos(names), "name", "left")
        .transform(
            lookup, _flag_placeholders(listings, products, spellings), "name", "left"
        )
        .withColumn(
            "method",
            when((col("n_products") > 0) & (col("name") != ""), "catalog")
            .when(col("name").isin(*NO_BRAND), "placeholder")
            .when(isnotnull("meant"), "typo")
            .when(col("is_placeholder"), "placeholder")
            .otherwise("feed"),
        )
        .selectExpr(
            "name",
            "method",
            "IF(method = 'placeholder', NULL, coalesce(meant, usual)) AS standard_brand",
        )
    )
    return lookup(spellings.filter("n_records > 0"), resolved, "name").select(
        "brand", "standard_brand", "method", "n_records"
    )


def with_standard_brands(feed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each brand in the feed with its standard brand, or null if it has none."""
    mapped = lookup(feed, mapping.select("brand", "standard_brand"), "brand", "left")
    return mapped.withColumn("brand", col("standard_brand")).select(feed.columns)


def _normalize_brand(brand: Column) -> Column:
    words = trim(
        regexp_replace(fold_case_and_accents(brand), r"[^\p{L}\p{M}\p{N}]+", " ")
    )
    return translate(
        regexp_replace(words, f"( ({'|'.join(LEGAL_SUFFIXES)}))+$", ""), " ", ""
    )


def _find_typos(names: DataFrame) -> DataFrame:
    """Return each misspelled ``name`` with its corrected spelling in ``meant``.

    Uses symmetric delete matching: names one edit apart become equal after deleting at most one
    character from each, so these variants serve as join keys. Keeping only the top-ranked name per
    variant makes the search a many-to-one join. Names and variants are shuffled as hashes, so row
    size is independent of name length.
    """
    names = names.withColumn("id", xxhash64("name"))
    variants = names.withColumn(
        "at", expr("explode(sequence(1, length(name) + 1))")
    ).selectExpr(
        "id",
        "n_products",
        "n_records",
        "xxhash64(overlay(name PLACING '' FROM at FOR 1)) AS form",
    )
    top_ranked = expr("max(struct(n_products, n_records, id)) AS leader")
    pairs = (
        lookup(
            variants.filter("n_products = 0"),
            variants.groupBy("form").agg(top_ranked),
            "form",
        )
        .filter(
            f"leader.n_products > 0 OR leader.n_records >= {TYPO_FREQUENCY_RATIO} * n_records"
        )
        .selectExpr("id", "leader.id AS best_id")
        .distinct()
    )
    targets = names.selectExpr(
        "id AS best_id", "struct(n_products, n_records, name, usual) AS best"
    )
    is_one_edit = "levenshtein(name, best.name, 1) = 1"
    is_anagram = "sort_array(split(name, '')) = sort_array(split(best.name, ''))"
    candidates = (
        lookup(pairs.join(names.select("id", "name"), "id"), targets, "best_id")
        .filter(f"{MAX_CHANGED_SHARE} * greatest(length(name), length(best.name)) >= 1")
        .filter(f"{is_one_edit} OR {is_anagram}")
        .filter(~col("best.name").isin(*NO_BRAND))
        .selectExpr("name", "best", "best.name AS target")
    )
    # Exclude corrections whose target is itself a typo.
    corrections = anti_join(
        candidates, candidates.selectExpr("name AS target"), "target"
    )
    return last_per_key(corrections, ["name"], ["best"]).selectExpr(
        "name", "best.usual AS meant"
    )


def _flag_placeholders(
    listings: DataFrame, products: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Flag each ``name`` for which no catalog brand covers at least half of its listed products."""
    brand_products = listings.select("brand", "product_id").distinct()
    catalog_brands = products.selectExpr("product_id", "brand AS actual_brand")
    return (
        lookup(
            lookup(brand_products, catalog_brands, "product_id"),
            spellings.select("brand", "name"),
            "brand",
        )
        .groupBy("name", "actual_brand")
        .count()
        .groupBy("name")
        .agg(expr("2 * max(count) < sum(count) AS is_placeholder"))
    )
