"""Denormalized order line fact table, partitioned by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last_day, lit, trunc

from tillbook.functions.money import gross_amount, net_amount, round_to_cents
from tillbook.plans.labels import encode_labels
from tillbook.plans.skew import lookup
from tillbook.sources.shop import Shop
from tillbook.sources.store import TableStore

TABLE = "order_line_facts"


def order_line_facts(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join order lines to orders, with customer and product attributes where available.

    Rows are rebalanced by month to reduce the number of output files. To keep shuffles small,
    repeated strings are dictionary-encoded until after the rebalance, when amounts are computed.
    """
    orders, status = encode_labels(orders, "status")
    customers, state = encode_labels(customers, "state")
    products, category = encode_labels(products, "category")
    customer_dim = customers.select("customer_id", "state", "is_premium")
    order_lines = lookup(
        items, lookup(orders, customer_dim, "customer_id", "left"), "order_id"
    )
    product_dim = products.select("product_id", "category", "brand")
    return _rebalance_by_month(
        lookup(order_lines, product_dim, "product_id", "left")
    ).select(
        "item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "order_month",
        status,
        state,
        "is_premium",
        category,
        "brand",
        "quantity",
        round_to_cents(gross_amount(), 22).alias("gross_amount"),
        round_to_cents(net_amount(), 22).alias("net_amount"),
    )


def write_facts(
    store: TableStore, shop: Shop, months: Sequence[date] = ()
) -> DataFrame:
    """Rebuild the whole table, or only the given month partitions, and return the updated table."""
    months = sorted({day.replace(day=1) for day in months})
    orders = shop.orders
    if months:
        orders = orders.filter(
            col("order_date").between(months[0], last_day(lit(months[-1])))
        )
    facts = order_line_facts(shop.order_items, orders, shop.customers, shop.products)
    if months:
        store.replace_partitions(TABLE, facts, "order_month", months)
    else:
        store.replace(TABLE, facts, partition_by=["order_month"])
    store.commit()
    return store.read(TABLE)


def _rebalance_by_month(order_lines: DataFrame) -> DataFrame:
    month = trunc("order_date", "month").alias("order_month")
    # Keep correlated columns adjacent for better compression.
    order_cols = [
        "order_id",
        "customer_id",
        "order_date",
        "state",
        "status",
        "is_premium",
    ]
    product_cols = ["product_id", "unit_price", "category", "brand"]
    return (
        order_lines.select(
            month, "item_id", *order_cols, "quantity", "discount_pct", *product_cols
        )
        # Unlike a repartition, a rebalance splits a skewed month across tasks.
        .hint("rebalance", "order_month")
        # The writer requires this ordering and would otherwise sort the wider, decoded rows.
        .sortWithinPartitions("order_month")
    )
