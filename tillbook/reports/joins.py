"""Reports that join the shop's tables on their foreign keys."""

from pyspark.sql import DataFrame

from tillbook.operators.relational import join_children
from tillbook.plans.skew import lookup


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers to add the customer's name."""
    return lookup(orders, customers, "customer_id").select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def customer_orders(
    customers: DataFrame, orders: DataFrame, how: str = "left"
) -> DataFrame:
    """Join customers to their orders.

    ``left`` keeps customers with no orders, ``right`` keeps orders with no matching customer,
    and ``full`` keeps both.
    """
    return join_children(
        customers.select("customer_id", "first_name"),
        orders.select("customer_id", "order_id", "total_amount"),
        "customer_id",
        how,
    )


def order_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return order lines with a matching order and product, using the price at time of sale."""
    matched_items = lookup(items, orders.select("order_id"), "order_id", "left_semi")
    return lookup(
        matched_items, products.select("product_id", "product_name"), "product_id"
    ).select("order_id", "product_name", "quantity", "unit_price", "discount_pct")
