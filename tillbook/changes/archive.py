"""Move closed orders from the live tables to archive tables partitioned by month."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc

from tillbook.changes.delivery import Delivery
from tillbook.operators.relational import union_all
from tillbook.plans.concurrency import run_concurrently
from tillbook.plans.skew import lookup
from tillbook.schema import CANCELLED, DELIVERED, ORDER_ITEMS, ORDERS
from tillbook.sources.shop import Shop

_MONTH = "order_month"


def archive_orders(delivery: Delivery, cutoff: date) -> None:
    """Atomically archive delivered and cancelled orders dated before ``cutoff``, with their items.

    Archived rows are deleted from the live tables, so a rerun moves only newly closed orders.
    """
    shop = delivery.shop
    orders = _with_month(shop.orders)
    items = shop.order_items
    is_closed = (col("order_date") < cutoff) & col("status").isin(DELIVERED, CANCELLED)
    closed_orders = orders.filter(is_closed)
    if ORDERS.archive_name in shop.names and closed_orders.isEmpty():
        return
    order_months = closed_orders.select("order_id", _MONTH)

    def append_to_archive(table_name: str, df: DataFrame) -> None:
        shop.append(table_name, df.hint("rebalance", _MONTH), partition_by=[_MONTH])

    run_concurrently(
        shop.spark,
        partial(append_to_archive, ORDERS.archive_name, closed_orders),
        partial(
            append_to_archive,
            ORDER_ITEMS.archive_name,
            lookup(items, order_months, "order_id"),
        ),
        partial(shop.rewrite, ORDERS, orders.filter(~is_closed.eqNullSafe(True))),
        partial(
            shop.rewrite,
            ORDER_ITEMS,
            lookup(items, order_months, "order_id", "left_anti"),
        ),
    )
    delivery.commit()


def count_live_and_archived(shop: Shop) -> DataFrame:
    """Aggregate order and item totals by ``place`` (live or archive) and ``order_month``.

    Live items with no matching order have a null month.
    """
    live_orders = _with_month(shop.orders)
    live_items = lookup(
        shop.order_items, live_orders["order_id", _MONTH], "order_id", "left"
    )
    sources = {
        "live": (live_orders, live_items),
        "archive": (
            shop.read(ORDERS.archive_name),
            shop.read(ORDER_ITEMS.archive_name),
        ),
    }
    dfs = []
    for source, (orders, items) in sources.items():
        group_exprs = [f"'{source}' AS place", _MONTH]
        dfs.append(orders.selectExpr(*group_exprs, "true AS is_order", "total_amount"))
        dfs.append(items.selectExpr(*group_exprs, "false AS is_order", "quantity"))
    return (
        union_all(dfs)
        .groupBy("place", _MONTH)
        .agg(
            expr("count_if(is_order) AS n_orders"),
            expr("zeroifnull(sum(total_amount))::decimal(22,2) AS total_amount"),
            expr("count_if(NOT is_order) AS n_items"),
            expr("zeroifnull(sum(quantity)) AS units"),
        )
    )


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(_MONTH, trunc("order_date", "month"))
