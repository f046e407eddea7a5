"""Return the units of cancelled orders to stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, when

from tillbook.changes.delivery import Delivery
from tillbook.changes.order_status import LATEST_CHANGES, get_newer_changes
from tillbook.operators.relational import upsert
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.skew import lookup
from tillbook.schema import CANCELLED, ORDERS, PRODUCTS


def restock(delivery: Delivery, changes: DataFrame) -> DataFrame:
    """Cancel and restock the orders whose latest change is a cancellation, in a single commit.

    Orders that are already cancelled are skipped, so no change log can restock a unit twice. Lines
    with a non-positive quantity or an unknown product are written to the ``unreturned_lines`` log
    with a ``reason``.

    Returns:
        One row per product with ``stock_before``, ``n_orders`` (the orders returning it),
        ``units_returned`` and the ``stock_qty`` of the updated table.
    """
    shop = delivery.shop
    if not delivery.applied:
        orders = shop.orders
        updates = get_newer_changes(shop, LATEST_CHANGES, orders, changes)
        is_newly_cancelled = (col("status") == CANCELLED) & (
            col("previous_status") != CANCELLED
        )
        cancelled = delivery.write_log("cancelled", updates.filter(is_newly_cancelled))
        lines = _lines_with_reason(shop.order_items, cancelled, shop.products)
        run_concurrently(
            shop.spark,
            lambda: _restock_units(delivery, lines.filter("reason IS NULL")),
            lambda: delivery.write_log(
                "unreturned_lines", lines.filter("reason IS NOT NULL")
            ),
            lambda: shop.upsert(LATEST_CHANGES, cancelled, "order_id"),
            lambda: shop.rewrite(ORDERS, upsert(orders, cancelled, "order_id")),
        )
        delivery.commit()
    stock = shop.products.select("product_id", col("stock_qty").cast("bigint"))
    return delivery.log("returns").join(stock, "product_id")


def _lines_with_reason(
    items: DataFrame, cancelled: DataFrame, products: DataFrame
) -> DataFrame:
    lines = lookup(items, cancelled.select("order_id"), "order_id", "left_semi")
    known_products = products.selectExpr("product_id", "true AS is_known")
    reason = when(isnull("is_known"), "unknown_product").when(
        lines.quantity <= 0, "no_units"
    )
    return lookup(lines, known_products, "product_id", "left").select(
        *items.columns, reason.alias("reason")
    )


def _restock_units(delivery: Delivery, lines: DataFrame) -> None:
    products = delivery.shop.products
    totals = lines.groupBy("product_id").agg(
        count_distinct("order_id").alias("n_orders"),
        F.sum("quantity").alias("units_returned"),
    )
    opening_stock = products.selectExpr("product_id", "stock_qty AS stock_before")
    returns = delivery.write_log(
        "returns", opening_stock.join(totals, "product_id", "left").fillna(0)
    )
    new_stock = col("stock_before") + col("units_returned")
    # If any value overflows the declared int type, widen the column to avoid losing units.
    if returns.filter(new_stock.try_cast("int").isNull()).isEmpty():
        new_stock = new_stock.cast("int")
    restocked = products.join(returns, "product_id").withColumn("stock_qty", new_stock)
    delivery.shop.rewrite(PRODUCTS, restocked)
