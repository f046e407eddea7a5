"""Shipping and delivery time metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from tillbook.operators.running import exact_median
from tillbook.plans.lineage import materialize
from tillbook.plans.skew import lookup
from tillbook.schema import DELIVERED, SHIPPED


def get_shipment_milestones(changes: DataFrame) -> DataFrame:
    """Return each shipped order's first ``shipped_at`` and first ``delivered_at`` at or after it."""
    shipped = (
        changes.filter((col("status") == SHIPPED) & isnotnull("changed_at"))
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("shipped_at"))
    )
    delivered = (
        lookup(changes.filter(col("status") == DELIVERED), shipped, "order_id")
        .filter("changed_at >= shipped_at")
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("delivered_at"))
    )
    return shipped.join(delivered, "order_id", "left")


def compute_delivery_times(
    changes: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate days to ship and hours in transit by customer ``state``.

    Orders with no matching customer are grouped under a null state.
    """
    shipped = get_shipment_milestones(changes).join(orders, "order_id")
    durations = materialize(
        lookup(
            shipped, customers.select("customer_id", "state"), "customer_id", "left"
        ).selectExpr(
            "struct(state) AS place",
            "datediff(date(shipped_at), order_date) AS days",
            "double((delivered_at - shipped_at)::decimal(20,6)) / 3600 AS hours",
        )
    )
    metrics = durations.groupBy("place").agg(
        count("*").alias("n_shipped"),
        count("hours").alias("n_delivered"),
        avg("days").alias("avg_days_to_ship"),
        F.max("hours").alias("max_transit_hours"),
    )
    return metrics.join(
        exact_median(durations, "hours", per="place"), "place", "left"
    ).selectExpr(
        "place.state",
        "n_shipped",
        "n_delivered",
        "avg_days_to_ship",
        "median AS median_transit_hours",
        "max_transit_hours",
    )
