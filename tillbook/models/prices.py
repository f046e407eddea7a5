"""Estimate a listing's price from the prices of similar listings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, get, lit, when, xxhash64

from tillbook.functions.cells import parse_date, parse_price
from tillbook.functions.text import lower_trim, word_set
from tillbook.operators.cleaning import replace_missing_with_null
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup

# Grouping keys in priority order, mapped to the minimum sample size. Smaller groups fall back to
# the next level, and the last level is global. product_id is never used alone because it could be
# a placeholder.
PEER_GROUPS = {
    ("product_id", "words"): 1,
    ("words",): 1,
    ("product_id", "category"): 1,
    ("category", "brand"): 20,
    ("category",): 1,
    (): 1,
}


def estimate_prices(feed: DataFrame, cutoff: date) -> DataFrame:
    """Return an ``estimated_price`` for every record outside the training set.

    The training set consists of priced records listed before ``cutoff``. The estimate is the median
    training price in the record's first eligible peer group. The median is robust to outliers, such
    as prices that are 100x too high. ``listed_price`` is the record's own price, if any, for
    comparison.
    """
    price = parse_price("final_price")
    normalized = replace_missing_with_null(feed).withColumns(
        {
            "words": word_set("product_name"),
            "category": lower_trim("category"),
            "brand": lower_trim("brand"),
        }
    )
    records = materialize(
        normalized.select(
            "record_no",
            when(price > 0, price).alias("listed_price"),
            (parse_date("listed_on") < cutoff).alias("is_early"),
            array([_group_id(columns) for columns in PEER_GROUPS]).alias("groups"),
        )
    )
    is_training = expr("is_early IS TRUE AND listed_price IS NOT NULL")
    members = records.selectExpr("*", "posexplode(groups) AS (level, peers)").dropna(
        subset="peers"
    )
    # Bucket prices in 0.1% steps so the percentile tracks at most about 23,000 values per group.
    price_bucket = "rint(1000 * ln(listed_price))"
    median = expr(
        f"exp(percentile_disc(0.5) WITHIN GROUP (ORDER BY {price_bucket}) / 1000) AS median"
    )
    medians = (
        members.filter(is_training)
        .groupBy("level", "peers")
        .agg(median, count("*").alias("n"))
        .filter(col("n") >= get(lit(list(PEER_GROUPS.values())), "level"))
    )
    return (
        lookup(members.filter(~is_training), medians, ["level", "peers"], "left")
        .groupBy("record_no", "listed_price")
        .agg(
            expr(
                "min_by(median, level) FILTER (WHERE median IS NOT NULL) AS estimated_price"
            )
        )
    )


def _group_id(columns: tuple[str, ...]) -> Column:
    """Hash ``columns`` into a group id, or return null if any of them is null."""
    if not columns:
        return lit(0)
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return when(expr(all_not_null), xxhash64(*columns))
