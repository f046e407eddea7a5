"""Exact money arithmetic on order lines, and price tiers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def gross_amount() -> Column:
    """Return the order line amount before discount."""
    return expr("quantity * unit_price")


def discount_amount() -> Column:
    """Return the exact order line discount, treating a null percentage as zero."""
    return gross_amount() * expr("coalesce(discount_pct, 0.00) * 0.01")


def net_amount() -> Column:
    """Return the exact order line amount after discount, with six decimal places."""
    return gross_amount() * expr("(100 - coalesce(discount_pct, 0.00)) * 0.01")


def round_to_cents(amount: Column, precision: int = 30) -> Column:
    """Round to cents, with ties away from zero. Apply once, after summing."""
    return amount.cast(f"decimal({precision},2)")


def price_tier(price: Column, low: int = 1000, high: int = 3000) -> Column:
    """Classify a price as Budget (below ``low``), Premium (above ``high``) or Mid-Range."""
    return (
        when(price < low, "Budget")
        .when(price <= high, "Mid-Range")
        .otherwise("Premium")
    )
