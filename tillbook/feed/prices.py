"""Price history and price checks for seller listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, max_by, when

from tillbook.functions.cells import null_if_missing, parse_date, parse_price
from tillbook.functions.money import round_to_cents
from tillbook.operators.asof import as_of_join
from tillbook.plans.skew import lookup


def get_valid_listings(feed: DataFrame) -> DataFrame:
    """Parse the feed and return records with a product ID, a valid date and a positive price."""
    return feed.select(
        "record_no",
        "product_id",
        null_if_missing(feed.schema["seller"]).alias("seller"),
        parse_date("listed_on").alias("listed_on"),
        parse_price("final_price").alias("price"),
    ).filter("product_id IS NOT NULL AND listed_on IS NOT NULL AND price > 0")


def find_price_outliers(feed: DataFrame, products: DataFrame, factor: int) -> DataFrame:
    """Return records priced above or below the list price by a ratio of at least ``factor``.

    A price of roughly 100 times the list price is probably missing its decimal point, so the
    record gets a ``suggested_price``.
    """
    feed_prices = feed.select(
        "record_no", "product_id", parse_price("final_price").alias("price")
    )
    is_in_cents = expr("price BETWEEN 50 * list_price AND 200 * list_price")
    return (
        lookup(
            feed_prices,
            products.selectExpr("product_id", "unit_price AS list_price"),
            "product_id",
        )
        .filter("price > 0 AND list_price > 0")
        .filter(f"greatest(price, list_price) >= {factor} * least(price, list_price)")
        .withColumn(
            "suggested_price", when(is_in_cents, round_to_cents(col("price") / 100, 10))
        )
    )


def price_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each product and seller.

    Each period ends when the next begins; the current one has a null ``valid_to``. Same-day
    listings are deduplicated to the last in the file, so each window partition has at most one
    row per calendar day.
    """
    history_window = Window.partitionBy("product_id", "seller").orderBy("valid_from")
    return (
        listings.filter("seller IS NOT NULL")
        .groupBy("product_id", "seller", col("listed_on").alias("valid_from"))
        .agg(max_by("price", "record_no").alias("price"))
        .withColumn("previous_price", lag("price").over(history_window))
        .filter("price IS DISTINCT FROM previous_price")
        .withColumn("valid_to", lead("valid_from").over(history_window))
        .select("product_id", "seller", "valid_from", "valid_to", "price")
    )


def compare_sold_to_listed_prices(
    items: DataFrame, orders: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compare each order line to its product's latest daily minimum price as of the order date."""
    # Product and price are correlated, so keeping them adjacent improves shuffle compression.
    order_lines = lookup(items, orders, "order_id").select(
        "item_id", "order_date", "product_id", "unit_price"
    )
    daily_min_prices = listings.groupBy("product_id", "listed_on").agg(
        F.min("price").alias("feed_price")
    )
    joined = as_of_join(
        order_lines,
        daily_min_prices,
        "product_id",
        on="order_date",
        since="listed_on",
        days=orders,
    )
    return joined.select(
        "item_id", "product_id", "order_date", "unit_price", "listed_on", "feed_price"
    ).withColumn("price_gap", expr("unit_price - feed_price"))
