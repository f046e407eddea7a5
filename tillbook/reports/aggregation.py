"""Counts, sums and averages over orders and products. Monetary values stay decimal throughout.

With ``ignore_case``, strings that differ only in case or accents are treated as equal, and groups
are labeled with the normalized value.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tillbook.functions.text import equals, fold_case_and_accents
from tillbook.operators.running import rank_descending
from tillbook.plans.lineage import materialize
from tillbook.reports.filtering import orders_with_status
from tillbook.schema import DELIVERED


def count_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the order count."""
    return orders.agg(count("*").alias("total_orders"))


def delivered_revenue(orders: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return one row summing ``total_amount`` over delivered orders; null if there are none."""
    delivered_orders = orders_with_status(orders, DELIVERED, ignore_case)
    return delivered_orders.agg(F.sum("total_amount").alias("delivered_revenue"))


def delivery_split(orders: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return one row counting delivered and undelivered orders; both are null for empty input."""
    is_delivered = col("delivered")
    return orders.select(
        equals(orders, "status", DELIVERED, ignore_case).alias("delivered")
    ).agg(
        F.sum(when(is_delivered, 1).otherwise(0)).alias("delivered_orders"),
        F.sum(when(~is_delivered, 1).otherwise(0)).alias("not_delivered_orders"),
    )


def revenue_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Return ``order_count`` and ``total_revenue`` grouped by ``keys``."""
    return orders.groupBy(*keys).agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("total_revenue")
    )


def revenue_by_status(orders: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the order count and revenue per status, highest revenue first."""
    totals = revenue_by(orders, "status")
    if ignore_case:
        totals = _merge_normalized_groups(totals, F.sum, F.sum)
    return totals.orderBy(desc("total_revenue"), "status")


def customer_ranking(orders: DataFrame) -> DataFrame:
    """Rank customers by revenue, highest first. Ties share a ``revenue_rank`` and leave a gap."""
    totals = materialize(revenue_by(orders, "customer_id"))
    ranked_df = rank_descending(totals, "total_revenue", "revenue_rank")
    return ranked_df.orderBy(desc("total_revenue"), "customer_id")


def categories(products: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the distinct product categories."""
    categories_df = products.select("category").distinct()
    if ignore_case:
        return categories_df.select(
            fold_case_and_accents(col("category")).alias("category")
        ).distinct()
    return categories_df


def average_prices(products: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the mean list price per category, to six decimal places."""
    # Spark computes avg() of a low-precision decimal in floating point, so ties can round either way.
    totals = products.groupBy("category").agg(
        F.sum("unit_price").alias("total"), count("unit_price").alias("n")
    )
    if ignore_case:
        totals = _merge_normalized_groups(totals, F.sum, F.sum)
    return totals.selectExpr(
        "category", "try_divide(total, n)::decimal(14,6) AS avg_price"
    )


def categories_above(
    products: DataFrame, price: Decimal, ignore_case: bool = False
) -> DataFrame:
    """Return categories whose mean list price is strictly above ``price``."""
    return average_prices(products, ignore_case).filter(col("avg_price") > price)


def price_ranges(products: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the maximum and minimum list price per category."""
    ranges = products.groupBy("category").agg(
        F.max("unit_price").alias("max_price"), F.min("unit_price").alias("min_price")
    )
    return _merge_normalized_groups(ranges, F.max, F.min) if ignore_case else ranges


def _merge_normalized_groups(
    df: DataFrame, *agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Regroup by the normalized first column, applying one aggregate per remaining column."""
    key_field, *measures = df.schema
    agg_exprs = [
        agg(m.name).cast(m.dataType).alias(m.name)
        for agg, m in zip(agg_funcs, measures)
    ]
    return (
        df.withColumn(key_field.name, fold_case_and_accents(col(key_field.name)))
        .groupBy(key_field.name)
        .agg(*agg_exprs)
    )
