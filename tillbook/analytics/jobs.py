"""Analytics job entry points. ``data_dir`` is the path to an export or a shop database."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    accounts,
    affinity,
    customers,
    estimates,
    facts,
    sales,
    shipping,
    stock,
)
from tillbook.plans.lineage import new_checkpoint_path
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore
from tillbook.sources.tables import load_table


def build_order_line_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Write the order line fact table partitioned by month, or rebuild only the given months."""
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "facts"))
    return facts.write_facts(store, Shop(spark, data_dir), months)


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that have no items or whose total differs from the sum of their items."""
    shop = Shop(spark, data_dir)
    return sales.find_unreconciled_orders(shop.orders, shop.order_items)


def delivery_times_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to ship and transit time by state."""
    shop = Shop(spark, data_dir)
    status_changes = load_table(spark, data_dir, "order_status_changes")
    return shipping.compute_delivery_times(status_changes, shop.orders, shop.customers)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net sales by state, category and month, with subtotals and a grand total."""
    shop = Shop(spark, data_dir)
    return sales.revenue_rollup(
        shop.order_items, shop.orders, shop.customers, shop.products
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with rolling 7-day and month-to-date totals."""
    return sales.compute_daily_revenue_trend(Shop(spark, data_dir).orders)


def top_products_by_category(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """List each category's best sellers by net sales."""
    shop = Shop(spark, data_dir)
    return sales.get_top_products(shop.order_items, shop.orders, shop.products, n)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by their contribution to sales."""
    shop = Shop(spark, data_dir)
    return sales.assign_abc_classes(shop.order_items, shop.orders, shop.products)


def discounts_by_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discounts by price tier for premium and non-premium customers."""
    shop = Shop(spark, data_dir)
    return sales.aggregate_discounts_by_tier(
        shop.order_items, shop.orders, shop.customers, shop.products
    )


def customers_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by state and city, ignoring case and accents."""
    return customers.count_customers_by_location(Shop(spark, data_dir).customers)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shop = Shop(spark, data_dir)
    return customers.compute_rfm_scores(shop.orders, shop.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup month cohort."""
    shop = Shop(spark, data_dir)
    return customers.cohort_retention(shop.orders, shop.customers)


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between consecutive order dates for each repeat customer."""
    shop = Shop(spark, data_dir)
    return customers.compute_purchase_intervals(shop.orders, shop.customers)


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link duplicate customer accounts by normalized email, or by name and location."""
    return accounts.link_accounts(Shop(spark, data_dir).customers)


def daily_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock adjustments into daily movements and running balances per product."""
    adjustments = load_table(spark, data_dir, "stock_adjustments")
    return stock.build_daily_ledger(Shop(spark, data_dir).products, adjustments)


def stock_cover(
    spark: SparkSession, data_dir: str, report_day: date = date(2025, 3, 31)
) -> DataFrame:
    """Compute days of stock cover per product and identify products that are not selling."""
    shop = Shop(spark, data_dir)
    return stock.compute_days_of_cover(
        shop.products, shop.order_items, shop.orders, report_day
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find co-purchased product pairs and compute their lift."""
    return affinity.find_copurchase_pairs(
        Shop(spark, data_dir).order_items, min_baskets
    )


def copurchase_rank(
    spark: SparkSession, data_dir: str, min_baskets: int = 2, iterations: int = 10
) -> DataFrame:
    """Score products by PageRank centrality in the co-purchase graph."""
    return affinity.compute_pagerank(
        Shop(spark, data_dir).order_items, min_baskets, iterations
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return affinity.find_frequent_itemsets(
        Shop(spark, data_dir).order_items, min_baskets, min_share
    )


def approx_buyers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers for each category, per month and overall."""
    shop = Shop(spark, data_dir)
    order_lines = sales.get_sold_lines(shop.order_items, shop.orders, shop.products)
    return estimates.estimate_buyers_by_category(order_lines)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order totals per status."""
    return estimates.estimate_order_value_percentiles(Shop(spark, data_dir).orders)


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate heavy-hitter products by share of order lines in a single pass."""
    return estimates.estimate_best_sellers(Shop(spark, data_dir).order_items, min_share)
