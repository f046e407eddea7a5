"""Entry points for jobs that modify the shop database.

``data_dir`` contains the input data. ``output_dir`` is the database path and defaults to a new
database in the shared directory. Jobs are idempotent for the same input and database.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.changes import (
    archive,
    catalog,
    inserts,
    loading,
    order_status,
    placement,
    restocking,
)
from tillbook.changes.delivery import Delivery
from tillbook.feed.prices import get_valid_listings
from tillbook.plans.lineage import new_checkpoint_path
from tillbook.plans.skew import flag_match
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TABLES, TableSpec
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore
from tillbook.sources.tables import load_table

DEFAULT_RUN_DATE = date(2025, 5, 1)


def build_shop_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "shop",
) -> DataFrame:
    """Create the shop database from an export, keeping only rows that satisfy the constraints.

    The tables are also registered in the Spark catalog under ``database`` for SQL queries.
    """
    input_names = {spec.name: spec.export_name for spec in TABLES.values()}
    delivery = Delivery.open(
        spark, "build", data_dir, output_dir, *input_names.values()
    )
    export = {
        table: load_table(spark, data_dir, name) for table, name in input_names.items()
    }
    counts = loading.load_export(delivery, export)
    delivery.shop.register(database)
    return counts


def load_incoming_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming rows into all four tables with per-row validation, and count the outcomes."""
    input_names = {spec.name: spec.incoming_name for spec in TABLES.values()}
    delivery = Delivery.open(spark, "load", data_dir, output_dir, *input_names.values())
    incoming = {
        table: load_table(spark, data_dir, name) for table, name in input_names.items()
    }
    return loading.load_incoming(delivery, incoming)


def insert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid customer batches and return all customers with an ``is_new`` flag."""
    shop, result = _insert(spark, data_dir, output_dir, CUSTOMERS)
    return flag_match(shop.customers, result.inserted, "customer_id", "is_new")


def insert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid product batches and return the result for each incoming row."""
    _, result = _insert(spark, data_dir, output_dir, PRODUCTS)
    return result.verdicts


def insert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid order batches and return the inserted orders."""
    _, result = _insert(spark, data_dir, output_dir, ORDERS)
    return result.inserted


def insert_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid item batches for existing orders and return the result for each incoming row."""
    _, result = _insert(spark, data_dir, output_dir, ORDER_ITEMS, "extra_order_items")
    return result.verdicts


def place_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    instalments: int = 1,
) -> DataFrame:
    """Place incoming orders transactionally without overselling, and report which ones committed.

    If an earlier placement was interrupted, its remaining instalments are committed first.
    """
    if output_dir:
        placement.finish_placement(Shop(spark, output_dir, data_dir))
    delivery, outcomes = _plan_placement(
        spark, data_dir, output_dir, run_date, instalments
    )
    placement.finish_placement(delivery.shop)
    return outcomes.drop("reason")


def resume_order_placement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Simulate a failure during order placement, recover and return the stock movements.

    The first of two instalments commits. The second is interrupted after writing its orders but
    before writing its items and stock. Recovery reopens the database and resumes from its
    persisted state.
    """
    interrupted_delivery, _ = _plan_placement(
        spark, data_dir, output_dir, run_date, instalments=2
    )
    placement.apply_instalment(interrupted_delivery)
    for write_orders in placement.instalment_writes(interrupted_delivery)[:1]:
        write_orders()

    reopened_shop = Shop(spark, interrupted_delivery.shop.location, data_dir)
    placement.finish_placement(reopened_shop)
    return placement.get_stock_movements(
        Delivery(reopened_shop, interrupted_delivery.label)
    )


def update_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Decrement stock by one for each product in the incoming items, unless it is out of stock.

    Reprocessing the same rows is a no-op unless a new ``delivery_id`` is provided.
    """
    input_name = ORDER_ITEMS.incoming_name
    delivery = Delivery.open(
        spark, "update_stock", data_dir, output_dir, input_name, delivery_id=delivery_id
    )
    items = load_table(spark, data_dir, input_name)
    decremented_stock = col("stock_qty").cast("bigint") - 1
    return catalog.update_by_keys(
        delivery, PRODUCTS, items, {"stock_qty": decremented_stock}
    )


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each incoming product into the catalog."""
    delivery = Delivery.open(
        spark, "upsert", data_dir, output_dir, PRODUCTS.incoming_name
    )
    return catalog.upsert_products(
        delivery, load_table(spark, data_dir, PRODUCTS.incoming_name)
    )


def sync_catalog_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update catalog list prices from the latest seller listings in the product feed."""
    delivery = Delivery.open(spark, "sync_prices", data_dir, output_dir, "product_feed")
    feed = load_table(spark, data_dir, "product_feed")
    return catalog.sync_prices(delivery, get_valid_listings(feed))


def merge_order_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the status change log into the orders table."""
    delivery = Delivery.open(
        spark, "merge_status", data_dir, output_dir, "order_status_changes"
    )
    changes = load_table(spark, data_dir, "order_status_changes")
    return order_status.merge_status_changes(delivery, changes)


def restock_cancelled_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order cancellations from the status change log and restock the cancelled units.

    Run this before ``merge_order_status``, which updates order status without adjusting stock.
    """
    delivery = Delivery.open(
        spark, "restock", data_dir, output_dir, "order_status_changes"
    )
    return restocking.restock(
        delivery, load_table(spark, data_dir, "order_status_changes")
    )


def archive_closed_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Archive delivered and cancelled orders dated before ``cutoff``, along with their items."""
    delivery = Delivery.open(
        spark, "archive", data_dir, output_dir, delivery_id=str(cutoff)
    )
    archive.archive_orders(delivery, cutoff)
    return archive.count_live_and_archived(delivery.shop)


def refresh_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Incrementally refresh order counts and revenue by day and status from the change log."""
    store = TableStore(spark, output_dir or new_checkpoint_path(spark, "daily_revenue"))
    orders = Shop(spark, data_dir).orders
    summary = order_status.RevenueSummary(
        store, "daily_revenue", orders, per=["order_date"]
    )
    summary.catch_up(load_table(spark, data_dir, "order_status_changes"), increments)
    return summary.read()


def _insert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: TableSpec,
    input_name: str | None = None,
) -> tuple[Shop, inserts.InsertResult]:
    input_name = input_name or spec.incoming_name
    delivery = Delivery.open(
        spark, f"insert_{spec.name}", data_dir, output_dir, input_name
    )
    incoming = load_table(spark, data_dir, input_name)
    return delivery.shop, inserts.insert_batches(delivery, spec, incoming)


def _plan_placement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_date: date,
    instalments: int,
) -> tuple[Delivery, DataFrame]:
    input_names = (ORDERS.incoming_name, ORDER_ITEMS.incoming_name)
    delivery = Delivery.open(spark, "place_orders", data_dir, output_dir, *input_names)
    orders, items = (load_table(spark, data_dir, name) for name in input_names)
    return delivery, placement.plan_placement(
        delivery, orders, items, run_date, instalments
    )
