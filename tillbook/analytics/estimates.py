"""Approximate aggregations using mergeable sketches, so each task emits a fixed-size summary."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from tillbook.operators.profiling import SKETCH_BITS

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# With this many counters, the error in an estimated line count is below 0.03% of all lines.
TRACKED_PRODUCTS = 10_000


def estimate_buyers_by_category(order_lines: DataFrame) -> DataFrame:
    """Count sold lines and estimate distinct buyers by category and month (null for all time)."""
    monthly_sketches = order_lines.groupBy(
        "category", trunc("order_date", "month").alias("order_month")
    ).agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    grouping_sets = [["category", "order_month"], ["category"]]
    return monthly_sketches.groupingSets(grouping_sets, "category", "order_month").agg(
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )


def estimate_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the :data:`PERCENTILES` of order totals for each status."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    amounts = percentile_approx("total_amount", probabilities, PERCENTILE_ACCURACY)
    amount_by_percentile = map_from_arrays(lit(list(PERCENTILES)), "amounts")
    return (
        orders.groupBy("status")
        .agg(count("*").alias("order_count"), amounts.alias("amounts"))
        .select("*", explode(amount_by_percentile).alias("percentile", "amount"))
        .select("status", "percentile", "order_count", "amount")
    )


def estimate_best_sellers(items: DataFrame, min_share: float) -> DataFrame:
    """Return products on at least ``min_share`` of all order lines, with estimated ``n_lines``.

    The threshold is 90% of ``min_share`` to avoid false negatives from underestimated counts.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    max_items_tracked = max(TRACKED_PRODUCTS, 40 * top_k)
    return (
        items.agg(
            count("*").alias("n_all"),
            expr(f"approx_top_k(product_id, {top_k}, {max_items_tracked}) AS top"),
        )
        .selectExpr("n_all", "inline(top) AS (product_id, n_lines)")
        .filter(col("n_lines") >= threshold * col("n_all"))
        .select("product_id", "n_lines")
    )
