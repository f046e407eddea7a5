"""Entry points for the prediction jobs. Each trains only on data before its prediction period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.sales import get_sold_lines
from tillbook.models import (
    cancellation,
    categories,
    demand,
    prices,
    recommendations,
    segments,
)
from tillbook.sources.shop import Shop
from tillbook.sources.tables import load_table


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Score the cancellation risk of orders placed on or after ``cutoff``."""
    shop = Shop(spark, data_dir)
    return cancellation.predict_cancellation_risk(shop.orders, shop.customers, cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1), n: int = 5
) -> DataFrame:
    """Recommend the top ``n`` products that each buyer has not yet purchased."""
    shop = Shop(spark, data_dir)
    return recommendations.recommend(
        shop.order_items, shop.orders, shop.products, cutoff, n
    )


def segment_customers(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM)."""
    shop = Shop(spark, data_dir)
    return segments.segment_buyers(shop.orders, shop.customers, n_segments)


def impute_feed_prices(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Impute product feed prices so that records with a missing price can be retained."""
    return prices.estimate_prices(load_table(spark, data_dir, "product_feed"), cutoff)


def suggest_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each incoming product, to fill in or validate the submitted value."""
    incoming = load_table(spark, data_dir, "incoming_products").filter(
        "product_name IS NOT NULL"
    )
    return categories.suggest_categories(
        Shop(spark, data_dir).products, incoming
    ).selectExpr("row_id", "category AS sent_category", "suggested_category")


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    last_day: date = date(2025, 3, 3),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily unit sales per category for inventory planning."""
    shop = Shop(spark, data_dir)
    lines = get_sold_lines(shop.order_items, shop.orders, shop.products)
    return demand.forecast_demand(lines, last_day, horizon_days)
