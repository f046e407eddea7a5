"""Inventory analytics: stock movements and days of cover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from tillbook.analytics.sales import get_non_cancelled_lines
from tillbook.operators.running import running_total


def build_daily_ledger(products: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Compute units in, units out, closing stock and minimum stock per product and day.

    Adjustments are deduplicated and applied in event-time order, even if they arrive late. The
    running balance starts from the product's ``stock_qty`` and may be negative.
    """
    movements = (
        adjustments.select("product_id", "adjusted_at", "adjustment_id", "qty_change")
        .dropna()
        .distinct()
    )
    sort_columns = ["adjusted_at", "adjustment_id"]
    return (
        running_total(movements, "qty_change", sort_columns, "change", per="product_id")
        .groupBy("product_id", col("adjusted_at").cast("date").alias("stock_date"))
        .agg(
            expr("sum(greatest(qty_change, 0)) AS units_in"),
            expr("-sum(least(qty_change, 0)) AS units_out"),
            max_by("change", struct(*sort_columns)).alias("closing_change"),
            F.min("change").alias("lowest_change"),
        )
        .join(products, "product_id")
        .selectExpr(
            "product_id",
            "stock_date",
            "units_in",
            "units_out",
            "stock_qty + closing_change AS closing_stock",
            "stock_qty + lowest_change AS lowest_stock",
        )
    )


def compute_days_of_cover(
    products: DataFrame, items: DataFrame, orders: DataFrame, report_date: date
) -> DataFrame:
    """Compute days of cover per product from its sales rate in the 90 days to ``report_date``.

    ``days_of_cover`` is null for products with no sales in that window.
    """
    is_recent = col("order_date") > report_date - timedelta(days=90)
    sales = (
        get_non_cancelled_lines(items, orders.filter(col("order_date") <= report_date))
        .groupBy("product_id")
        .agg(
            F.max("order_date").alias("last_sold"),
            F.sum(when(is_recent, col("quantity"))).alias("units"),
        )
    )
    return products.join(sales, "product_id", "left").selectExpr(
        "product_id",
        "stock_qty",
        "last_sold",
        "zeroifnull(units) AS units_90d",
        "IF(units > 0, 90L * stock_qty / units, NULL) AS days_of_cover",
    )
