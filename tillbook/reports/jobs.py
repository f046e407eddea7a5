"""Entry points of the standard reports.

``data_dir`` is an export or a shop database, or a :class:`Shop` that several reports are to share.
Text compares exactly; ``ignore_case`` makes a report disregard case and accents.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillbook.functions.money import price_tier
from tillbook.operators import profiling, relational
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.lineage import new_checkpoint_path
from tillbook.reports import aggregation, filtering, joins, order_lookup
from tillbook.schema import DELIVERED
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore
from tillbook.sources.tables import load_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer with all columns."""
    return Shop.open(spark, data_dir).customers


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and city of every customer."""
    return Shop.open(spark, data_dir).customers.select(
        "first_name", "last_name", "city"
    )


def distinct_categories(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """List the categories of the catalog, each spelling once."""
    return aggregation.categories(Shop.open(spark, data_dir).products, ignore_case)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the four shop tables, to confirm a load."""
    return profiling.row_counts(Shop.open(spark, data_dir).tables)


def filter_status(
    spark: SparkSession,
    data_dir: str,
    status: str = DELIVERED,
    ignore_case: bool = False,
) -> DataFrame:
    """List the orders of one status."""
    return filtering.orders_with_status(
        Shop.open(spark, data_dir).orders, status, ignore_case
    )


def filter_category_price(
    spark: SparkSession,
    data_dir: str,
    category: str = "Electronics",
    price: Decimal = Decimal(2000),
    ignore_case: bool = False,
) -> DataFrame:
    """List the products of one category that cost more than a given price."""
    products = Shop.open(spark, data_dir).products
    return filtering.products_above(products, category, price, ignore_case)


def filter_state_joined(
    spark: SparkSession,
    data_dir: str,
    state: str = "Maharashtra",
    year: int = 2024,
    ignore_case: bool = False,
) -> DataFrame:
    """List the customers of one state who joined in a given year."""
    customers = Shop.open(spark, data_dir).customers
    return filtering.customers_joined(customers, year, state, ignore_case)


def filter_dates_excluding(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 8, 10),
    end: date = date(2024, 8, 25),
    ignore_case: bool = False,
) -> DataFrame:
    """List the orders of a period, leaving out the cancelled ones."""
    orders = filtering.orders_between(Shop.open(spark, data_dir).orders, start, end)
    return filtering.exclude_cancelled(orders, ignore_case)


def filter_since(
    spark: SparkSession, data_dir: str, start: date = date(2024, 8, 15)
) -> DataFrame:
    """List the orders from a given day on."""
    return filtering.orders_since(Shop.open(spark, data_dir).orders, start)


def filter_year_range(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """List the customers who joined in a given year, skipping files of other years."""
    return filtering.customers_joined(Shop.open(spark, data_dir).customers, year)


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that incoming order items ask for."""
    wanted = load_table(spark, data_dir, "incoming_order_items")
    return filtering.filter_in(
        Shop.open(spark, data_dir).products, "product_id", wanted
    )


def count_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders of all statuses."""
    return aggregation.count_orders(Shop.open(spark, data_dir).orders)


def delivered_revenue(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Add up what delivered orders brought in."""
    return aggregation.delivered_revenue(Shop.open(spark, data_dir).orders, ignore_case)


def avg_price_by_category(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Show each category's mean list price."""
    return aggregation.average_prices(Shop.open(spark, data_dir).products, ignore_case)


def revenue_by_status(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Show orders and revenue per status, highest revenue first."""
    return aggregation.revenue_by_status(Shop.open(spark, data_dir).orders, ignore_case)


def price_range_by_category(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Show each category's highest and lowest list price."""
    return aggregation.price_ranges(Shop.open(spark, data_dir).products, ignore_case)


def having_avg_price(
    spark: SparkSession,
    data_dir: str,
    price: Decimal = Decimal(2000),
    ignore_case: bool = False,
) -> DataFrame:
    """Show the categories whose mean list price is above a given price."""
    return aggregation.categories_above(
        Shop.open(spark, data_dir).products, price, ignore_case
    )


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every buyer by revenue, highest first."""
    return aggregation.customer_ranking(Shop.open(spark, data_dir).orders)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with the name of their customer."""
    shop = Shop.open(spark, data_dir)
    return joins.orders_with_customers(shop.orders, shop.customers)


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer with their orders, also those who have none."""
    shop = Shop.open(spark, data_dir)
    return joins.customer_orders(shop.customers, shop.orders, "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every order with its customer, also where the customer is not stored."""
    shop = Shop.open(spark, data_dir)
    return joins.customer_orders(shop.customers, shop.orders, "right")


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer and every order, side by side where they belong together."""
    shop = Shop.open(spark, data_dir)
    return joins.customer_orders(shop.customers, shop.orders, "full")


def join_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines with product name, quantity, price at sale and discount."""
    shop = Shop.open(spark, data_dir)
    return joins.order_lines(shop.orders, shop.order_items, shop.products)


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make one contact list, free of repeats, from stored and incoming customers."""
    contact = ["first_name", "last_name", "email", "city", "state"]
    return relational.union_distinct(
        Shop.open(spark, data_dir).customers.select(contact),
        load_table(spark, data_dir, "incoming_customers").select(contact),
    )


def price_tiers(
    spark: SparkSession, data_dir: str, low: int = 1000, high: int = 3000
) -> DataFrame:
    """Label each product Budget, Mid-Range or Premium by its list price."""
    tier = price_tier(col("unit_price"), low, high).alias("price_tier")
    return Shop.open(spark, data_dir).products.select(
        "product_name", "unit_price", tier
    )


def delivery_split(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Count delivered orders and all others in one row."""
    return aggregation.delivery_split(Shop.open(spark, data_dir).orders, ignore_case)


def clustered_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    status: str = DELIVERED,
    start: date = date(2024, 8, 15),
) -> DataFrame:
    """Copy the orders into a layout for lookups by status and date, and answer one from it."""
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "orders"))
    order_lookup.write_orders(store, Shop.open(spark, data_dir).orders)
    return order_lookup.find_orders(store, status, start)


REPORT_SECTIONS = {
    "basics": (table_scan, select_columns, distinct_categories),
    "filtering": (
        filter_status,
        filter_category_price,
        filter_state_joined,
        filter_dates_excluding,
        filter_since,
        filter_year_range,
    ),
    "aggregation": (
        count_orders,
        delivered_revenue,
        avg_price_by_category,
        revenue_by_status,
        price_range_by_category,
        having_avg_price,
    ),
    "joins": (join_inner, join_left, join_order_lines),
    "advanced": (price_tiers, delivery_split),
}

# The reports that compare text, each with SQL for the key and the main figure of one of its rows.
TEXT_REPORTS = {
    distinct_categories: ("category", "NULL"),
    filter_status: ("order_id", "total_amount"),
    filter_category_price: ("product_id", "unit_price"),
    filter_state_joined: ("customer_id", "NULL"),
    filter_dates_excluding: ("order_id", "total_amount"),
    delivered_revenue: ("'all'", "delivered_revenue"),
    avg_price_by_category: ("category", "avg_price"),
    revenue_by_status: ("status", "total_revenue"),
    price_range_by_category: ("category", "max_price - min_price"),
    having_avg_price: ("category", "avg_price"),
    delivery_split: ("'all'", "delivered_orders"),
}


def run_shop_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] = tuple(REPORT_SECTIONS),
    ignore_case: bool = False,
) -> DataFrame:
    """Run the standard reports of some or all sections, save them and list their sizes.

    Each report gets its own folder. A rerun replaces the reports of its sections all at once
    and leaves those of other sections as they are.
    """
    if not sections or set(sections) - set(REPORT_SECTIONS):
        raise ValueError(
            f"Choose sections from {list(REPORT_SECTIONS)}, not {list(sections)}"
        )
    section_of = {
        report: section for section in sections for report in REPORT_SECTIONS[section]
    }
    store = _save_reports(spark, data_dir, output_dir, section_of, ignore_case)
    return relational.union_all(
        store.read(report.__name__).agg(
            lit(report.__name__).alias("report"),
            lit(section).alias("section"),
            count("*").alias("row_count"),
        )
        for report, section in section_of.items()
    )


def run_reports_ignoring_case(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the reports that compare text, ignoring case and accents, and list their figures."""
    store = _save_reports(spark, data_dir, output_dir, TEXT_REPORTS, ignore_case=True)
    return relational.union_all(
        store.read(report.__name__).selectExpr(
            f"'{report.__name__}' AS report",
            f"string({key}) AS row_key",
            f"CAST({figure} AS decimal(28,6)) AS value",
        )
        for report, (key, figure) in TEXT_REPORTS.items()
    )


def _save_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    reports: Iterable[Callable[..., DataFrame]],
    ignore_case: bool,
) -> TableStore:
    """Run the reports on one version of the shop, and commit their results together."""
    shop = Shop.open(spark, data_dir)
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "reports"))

    def save(report: Callable[..., DataFrame]) -> None:
        options = {"ignore_case": ignore_case} if report in TEXT_REPORTS else {}
        store.replace(report.__name__, report(spark, shop, **options))

    run_concurrently(spark, *(partial(save, report) for report in reports))
    store.commit()
    return store
