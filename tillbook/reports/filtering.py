"""Row filters. Each compares plain columns with literals to allow Parquet predicate pushdown.

Strings match exactly by default. With ``ignore_case``, comparisons are case- and
accent-insensitive and run after the scan.
"""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.text import equals
from tillbook.plans.skew import semi_join
from tillbook.schema import CANCELLED


def orders_with_status(
    orders: DataFrame, status: str, ignore_case: bool = False
) -> DataFrame:
    """Return orders with the given status."""
    return orders.filter(equals(orders, "status", status, ignore_case))


def exclude_cancelled(orders: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return orders that count as sales: those with any status except Cancelled."""
    return orders.filter(~equals(orders, "status", CANCELLED, ignore_case))


def orders_between(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Return orders placed between ``start`` and ``end``, inclusive."""
    return orders.filter(col("order_date").between(start, end))


def orders_since(orders: DataFrame, start: date) -> DataFrame:
    """Return orders placed on or after ``start``."""
    return orders.filter(col("order_date") >= start)


def products_above(
    products: DataFrame, category: str, price: Decimal, ignore_case: bool = False
) -> DataFrame:
    """Return products in ``category`` whose list price is strictly above ``price``."""
    above_price_df = products.filter(col("unit_price") > price)
    return above_price_df.filter(
        equals(above_price_df, "category", category, ignore_case)
    )


def customers_joined(
    customers: DataFrame, year: int, state: str | None = None, ignore_case: bool = False
) -> DataFrame:
    """Return customers who joined in a calendar year, optionally filtered by state.

    The year is expressed as a date range because ``year(join_date)`` cannot use file statistics
    for data skipping and would force a full scan.
    """
    cohort = customers.filter(
        col("join_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    return (
        cohort
        if state is None
        else cohort.filter(equals(cohort, "state", state, ignore_case))
    )


def filter_in(
    df: DataFrame, column: str, values: DataFrame | Iterable[object]
) -> DataFrame:
    """Return rows whose ``column`` is in ``values``: literals or a DataFrame with that column."""
    if isinstance(values, DataFrame):
        return semi_join(df, values, column)
    return df.filter(col(column).isin(list(values)))
